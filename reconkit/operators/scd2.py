"""Type 2 slowly changing dimension (SCD2) operations.

A history table has the columns of a change record plus ``is_current``, ``valid_from`` and
``valid_to`` (exclusive). A merge updates only the current rows of changed keys; all other rows
pass through unchanged, so no history is lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from reconkit.functions.conditions import differs, all_not_null, first_matching_label
from reconkit.operators.dedupe import keep_last
from reconkit.operators.joins import salted_lookup
from reconkit.operators.shaping import unpivot_metrics, labelled, union_all


@dataclass(frozen=True)
class Dimension:
    """An SCD2 dimension: its business key and the tracked columns that trigger a new version.

    A *batch* is a table of changes with one row per key. A *dated batch* has one row per key and
    ``valid_from`` date, so it can hold a backlog of several deliveries.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]

    def batch(self, changes: DataFrame, order_by: str) -> DataFrame:
        """Deduplicate to the latest change for each non-null key."""
        return keep_last(
            changes.filter(all_not_null(*self.keys)), self.keys, order_by
        ).drop(order_by)

    def daily_batches(self, changes: DataFrame, order_by: str) -> DataFrame:
        """Build a dated batch with the latest change per non-null key and ``order_by`` date."""
        valid_df = changes.filter(all_not_null(*self.keys, order_by))
        dated_df = valid_df.withColumn("valid_from", col(order_by).cast("date"))
        return keep_last(dated_df, [*self.keys, "valid_from"], order_by).drop(order_by)

    def classify(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the batch with ``old_<column>`` for each tracked column and a ``change_type``."""
        old_values = [
            col("_newest")[name].alias(f"old_{name}") for name in self.tracked
        ]
        joined_df = self._beside_current(history, batch)
        return joined_df.select(*batch.columns, *old_values, self._change_type())

    def changes(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the NEW and CHANGED rows, with the number of ``current_rows`` each expires."""
        classified_df = self._beside_current(history, batch).select(
            *batch.columns,
            zeroifnull("_current_rows").alias("current_rows"),
            self._change_type(),
        )
        return classified_df.filter(col("change_type") != "UNCHANGED")

    def opened_on(self, changes: DataFrame, effective_date: date) -> DataFrame:
        """Return the new versions to insert for one batch of ``changes``."""
        validity_columns = {
            "is_current": lit(True),
            "valid_from": lit(effective_date),
            "valid_to": lit(None).cast("date"),
        }
        return changes.drop("current_rows", "change_type").withColumns(validity_columns)

    def build(self, dated_batch: DataFrame) -> DataFrame:
        """Build an initial history table from a dated batch."""
        return self._versions(dated_batch, opens_at_first=lit(True))

    def opened_by_backlog(
        self, history: DataFrame, dated_batch: DataFrame
    ) -> DataFrame:
        """Return the versions that merging a dated batch one day at a time would insert.

        Once a change is merged, the key's current row has that change's tracked values, whether or
        not it created a version. So only a key's first change is compared with the history table;
        later ones are compared with the previous change, and any backlog takes a single pass.
        """
        joined_df = self._beside_current(history, dated_batch)
        opens_at_first = self._change_type() != "UNCHANGED"
        return self._versions(joined_df, opens_at_first).select(history.columns)

    def merge_actions(self, history: DataFrame, new_versions: DataFrame) -> DataFrame:
        """Merge in ``new_versions`` and prepend a ``merge_action`` of INSERT, EXPIRE or KEEP.

        Closed rows, usually most of the table, are passed through without a shuffle.
        """
        end_dates = new_versions.groupBy(*self.keys).agg(
            F.min("valid_from").alias("_ends_on")
        )
        expires = col("_ends_on").isNotNull()
        current_df = (
            salted_lookup(history.filter("is_current"), end_dates, self.keys)
            .withColumn(
                "merge_action", first_matching_label(EXPIRE=expires, otherwise="KEEP")
            )
            .withColumns(
                {"is_current": ~expires, "valid_to": coalesce("_ends_on", "valid_to")}
            )
            .drop("_ends_on")
        )
        closed_df = history.filter(differs("is_current", lit(True)))
        return union_all(
            [
                labelled(closed_df, merge_action="KEEP"),
                current_df,
                labelled(new_versions.select(history.columns), merge_action="INSERT"),
            ]
        )

    def merge_figures(self, history: DataFrame, changes: DataFrame) -> DataFrame:
        """Compute merge metrics for ``changes`` without performing the merge."""
        existing_df = history.select(lit(True).alias("stored"))
        new_count = count_if(col("change_type") == "NEW")
        changed_count = count_if(col("change_type") == "CHANGED")
        expired_count = zeroifnull(F.sum("current_rows"))
        metrics_df = changes.unionByName(existing_df, allowMissingColumns=True).agg(
            new_count.alias("new_records"),
            changed_count.alias("changed_records"),
            expired_count.alias("expired_records"),
            (count("stored") - expired_count).alias("preserved_records"),
            (count("stored") + new_count + changed_count).alias("total_final_rows"),
        )
        return unpivot_metrics(metrics_df)

    def _beside_current(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        """Left join a summary of each key's current rows; a corrupt table may have any number."""
        tracked_values = struct(*self.tracked)
        summary_df = (
            history.filter("is_current")
            .groupBy(*self.keys)
            .agg(
                count("*").alias("_current_rows"),
                F.min(tracked_values).alias("_lowest"),
                F.max(tracked_values).alias("_highest"),
                F.max(struct("valid_from", *self.tracked)).alias("_newest"),
            )
        )
        return batch.join(summary_df, list(self.keys), "left")

    def _change_type(self) -> Column:
        tracked_values = struct(*self.tracked)
        return first_matching_label(
            NEW=col("_current_rows").isNull(),
            CHANGED=differs(tracked_values, "_lowest")
            | differs(tracked_values, "_highest"),
            otherwise="UNCHANGED",
        ).alias("change_type")

    def _versions(self, dated_batch: DataFrame, opens_at_first: Column) -> DataFrame:
        # With one row per key and day, each window partition is bounded by the number of days.
        window = Window.partitionBy(*self.keys).orderBy("valid_from")
        current = struct(*self.tracked)
        previous = col("_before")
        return (
            dated_batch.withColumn("_before", lag(current).over(window))
            .filter(
                when(previous.isNull(), opens_at_first).otherwise(
                    differs(current, previous)
                )
            )
            .withColumn("valid_to", lead("valid_from").over(window))
            .select(
                *[name for name in dated_batch.columns if name != "valid_from"],
                col("valid_to").isNull().alias("is_current"),
                "valid_from",
                "valid_to",
            )
        )


# A trade gets a new version when its amount or status changes, not for a new desk or reference.
TRADES = Dimension(keys=("trade_id",), tracked=("amount", "status"))
