"""Table-level validation. Each report is one query plan, so Spark reads its tables in parallel."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from reconkit.functions.conditions import differs, all_not_null, pass_or_fail
from reconkit.functions.money import TOTAL, total
from reconkit.functions.text_values import format_value
from reconkit.operators.dedupe import to_sortable_struct
from reconkit.operators.joins import aggregate_both_sides
from reconkit.operators.shaping import labelled, union_all


class TablePair(NamedTuple):
    name: str
    source: DataFrame
    target: DataFrame


def compare_row_counts(pairs: Iterable[TablePair]) -> DataFrame:
    """Report both row counts of each table, their signed ``difference``, and PASS if it is 0."""
    counts = union_all(
        labelled(aggregate_both_sides(source, target, []), table_name=name)
        for name, source, target in pairs
    )
    difference = col("source_rows") - col("target_rows")
    return counts.withColumns(
        {"difference": difference, "status": pass_or_fail(difference == 0)}
    )


def compare_content(
    pairs: Iterable[TablePair], ignored_cols: Collection[str] = ()
) -> DataFrame:
    """Count the matched, source-only and target-only rows of each table.

    Rows are compared on all columns except ``ignored_cols``. Duplicates are matched one to one.
    """
    matched_count = least("source_rows", "target_rows")

    def compare_table(name: str, source: DataFrame, target: DataFrame) -> DataFrame:
        metrics_df = _count_rows_per_side(source, target, ignored_cols).agg(
            zeroifnull(F.sum(matched_count)).alias("matched_rows"),
            zeroifnull(F.sum(col("source_rows") - matched_count)).alias(
                "only_in_source"
            ),
            zeroifnull(F.sum(col("target_rows") - matched_count)).alias(
                "only_in_target"
            ),
        )
        return labelled(metrics_df, table_name=name)

    report = union_all(compare_table(*pair) for pair in pairs)
    unmatched_count = col("only_in_source") + col("only_in_target")
    return report.withColumn("status", pass_or_fail(unmatched_count == 0))


def unmatched_rows(
    source: DataFrame, target: DataFrame, ignored_cols: Collection[str] = ()
) -> DataFrame:
    """Return the distinct rows whose source and target counts differ, with both counts."""
    counts = _count_rows_per_side(source, target, ignored_cols)
    return counts.filter(col("source_rows") != col("target_rows"))


def _count_rows_per_side(
    source: DataFrame, target: DataFrame, ignored_cols: Collection[str]
) -> DataFrame:
    return aggregate_both_sides(
        source, target, [name for name in source.columns if name not in ignored_cols]
    )


def run_sign_off_checks(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: str,
    amount_col: str,
    max_failure_rate: Decimal,
) -> DataFrame:
    """Return one row per check, with PASS if at most ``max_failure_rate`` of the keys fail it.

    Each key is compared using its first row by ``order_by``. Target rows with a null key are
    counted individually.
    """
    first_row_agg = (F.min, to_sortable_struct(source, keys, order_by, [amount_col]))
    per_key_df = aggregate_both_sides(
        source, target, keys, first=first_row_agg, gross=(total, F.abs(amount_col))
    )
    source_amount = col("source_first")[amount_col]
    target_amount = col("target_first")[amount_col]
    source_count = col("source_rows")
    target_count = col("target_rows")
    has_key = all_not_null(*keys)

    def get_duplicate_amount(side: str) -> Column:
        return col(f"{side}_gross") - zeroifnull(
            F.abs(col(f"{side}_first")[amount_col])
        )

    def flag_keys(condition: Column) -> Column:
        return (has_key & condition).cast("long")

    amount_diff = F.abs(zeroifnull(target_amount) - zeroifnull(source_amount))
    excess_amount = greatest(
        get_duplicate_amount("target") - get_duplicate_amount("source"), lit(0)
    )
    checks = {
        "MISSING": (flag_keys(target_count == 0), amount_diff),
        "UNEXPECTED": (flag_keys(source_count == 0), amount_diff),
        "MISMATCH": (
            flag_keys(
                (source_count > 0)
                & (target_count > 0)
                & differs(source_amount, target_amount)
            ),
            amount_diff,
        ),
        "DOUBLED": (
            flag_keys(target_count > greatest(source_count, lit(1))),
            excess_amount,
        ),
        "WITHOUT_ID": (when(~has_key, target_count), col("target_gross")),
    }
    metrics = [
        struct(
            lit(name).alias("fault"),
            count_if(has_key).alias("checked_keys"),
            zeroifnull(F.sum(failures)).alias("faulty_keys"),
            zeroifnull(F.sum(when(failures > 0, amount)))
            .cast(TOTAL)
            .alias("amount_at_stake"),
        )
        for name, (failures, amount) in checks.items()
    ]
    within_tolerance = col("faulty_keys") <= col("checked_keys") * lit(max_failure_rate)
    report = per_key_df.agg(array(metrics).alias("figures")).select(inline("figures"))
    return report.withColumn("status", pass_or_fail(within_tolerance))


def filter_failures(report: DataFrame) -> DataFrame:
    return report.filter(col("status") == "FAIL")


def count_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row counting the non-null foreign keys that have no match in ``parent``."""
    child_keys = child.select(col(foreign_key).alias("value")).filter(
        all_not_null("value")
    )
    parent_keys = parent.select(col(parent_key).alias("value")).filter(
        all_not_null("value")
    )
    is_orphan = col("target_rows") == 0
    return aggregate_both_sides(child_keys, parent_keys, ["value"]).agg(
        zeroifnull(F.sum("source_rows")).alias("checked_rows"),
        zeroifnull(F.sum(when(is_orphan, col("source_rows")))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, minimum and maximum of every column.

    Each column is scanned and grouped by value separately. This reads every byte of a Parquet table
    once and shuffles only single-column values.
    """

    def profile_column(field: StructField) -> DataFrame:
        value_counts = df.groupBy(col(field.name).alias("value")).count()
        metrics_df = value_counts.agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(isnull("value"), col("count")))).alias("null_count"),
            count("value").alias("distinct_count"),
            format_value(F.min("value"), field.dataType).alias("min_value"),
            format_value(F.max("value"), field.dataType).alias("max_value"),
        )
        return labelled(metrics_df, column_name=field.name)

    return union_all(map(profile_column, df.schema))
