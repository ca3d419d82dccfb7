"""Deduplicate rows by key and report the removed rows and duplicate counts.

The first or last row per key is selected with a min or max over a struct. Unlike a ranking window,
this allows partial aggregation before the shuffle, so even a key with a billion rows shuffles at
most one row per task. Row counts can be computed in the same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, zeroifnull

from reconkit.errors import DataCheckError
from reconkit.functions.conditions import differs
from reconkit.operators.joins import salted_lookup
from reconkit.operators.skew import repeat_rows
from reconkit.scratch import materialize

OCCURRENCE_COUNT_COL = "occurrence_count"


class DeduplicationResult(NamedTuple):
    """The input split into ``kept`` and ``removed`` rows, with duplicate keys in ``repeats``."""

    kept: DataFrame
    removed: DataFrame
    repeats: DataFrame


def to_sortable_struct(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str] | None = None,
) -> Column:
    """Build a struct that sorts by ``order_by``, then by the other non-key columns, nulls first.

    Tie-breakers after the last of the requested ``columns`` cannot affect the result, so they are
    pruned and never read.
    """
    sort_cols = [
        order_by,
        *(name for name in rows.columns if name != order_by and name not in keys),
    ]
    if columns is not None:
        sort_cols = sort_cols[: max(map(sort_cols.index, columns)) + 1]
    return struct(*sort_cols)


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``, breaking ties by the other columns ascending.

    ``columns`` limits the non-key output columns, and ``count_as`` names an optional column for the
    row count per key. Null keys form one group. Also supports streaming DataFrames.
    """
    return _keep_one_per_key(F.min, rows, keys, order_by, columns, count_as)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key, using the same ordering and options as ``keep_first``."""
    return _keep_one_per_key(F.max, rows, keys, order_by, columns, count_as)


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str] | None,
    count_as: str | None,
) -> DataFrame:
    agg_exprs = [agg_func("_row").alias("_row")]
    output_cols = [
        col(name) if name in keys else col("_row")[name].alias(name)
        for name in (rows.columns if columns is None else [*keys, *columns])
    ]
    if count_as:
        agg_exprs.append(count("*").alias(count_as))
        output_cols.append(col(count_as))
    struct_df = rows.select(
        *keys, to_sortable_struct(rows, keys, order_by, columns).alias("_row")
    )
    return struct_df.groupBy(*keys).agg(*agg_exprs).select(output_cols)


def count_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key with its ``occurrence_count``."""
    return rows.groupBy(*keys).agg(count("*").alias(OCCURRENCE_COUNT_COL))


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``occurrence_count``."""
    return count_by_key(rows, keys).filter(col(OCCURRENCE_COUNT_COL) > 1)


def get_duplicate_key_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, detected in a first pass over only the key columns."""
    duplicate_keys = materialize(find_duplicate_keys(rows, keys).select(*keys))
    return salted_lookup(rows, duplicate_keys, keys, "left_semi", match_nulls=True)


def require_unique(rows: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise ``DataCheckError``, with a few examples, if any key is duplicated."""
    examples = [row.asDict() for row in find_duplicate_keys(rows, keys).take(5)]
    if examples:
        raise DataCheckError(f"{description} repeats {', '.join(keys)}: {examples}")


def summarise_deduplication(rows: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return one row of deduplication metrics, given the output of ``find_duplicate_keys``."""
    original_count = count("_row")
    removed_count = zeroifnull(F.sum(col(OCCURRENCE_COUNT_COL) - 1))
    combined_df = rows.select(lit(1).alias("_row")).unionByName(
        duplicate_keys, allowMissingColumns=True
    )
    return combined_df.agg(
        original_count.alias("original_rows"),
        (original_count - removed_count).alias("deduped_rows"),
        removed_count.alias("removed_rows"),
        count(OCCURRENCE_COUNT_COL).alias("duplicated_ids"),
        coalesce(F.max(OCCURRENCE_COUNT_COL), least(original_count, lit(1))).alias(
            "most_copies"
        ),
    )


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DeduplicationResult:
    """Deduplicate with ``keep_first``, also returning the removed rows and duplicate keys.

    Intended for tables with few duplicate keys, as only the rows with those keys are ranked. If the
    duplicate keys are small enough to broadcast, the remaining rows are not shuffled.
    """
    duplicate_keys = materialize(find_duplicate_keys(rows, keys))
    unique_rows = salted_lookup(
        rows, duplicate_keys, keys, "left_anti", match_nulls=True
    )
    duplicate_rows = materialize(
        salted_lookup(rows, duplicate_keys, keys, "left_semi", match_nulls=True)
    )
    first_rows = keep_first(duplicate_rows, keys, order_by)
    removed = get_removed_duplicates(duplicate_rows, first_rows, keys, order_by)
    return DeduplicationResult(
        unique_rows.unionByName(first_rows), removed, duplicate_keys
    )


def removed_rows(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the rows that ``keep_first`` drops, in the format of ``get_removed_duplicates``."""
    duplicate_rows = materialize(get_duplicate_key_rows(rows, keys))
    return get_removed_duplicates(
        duplicate_rows, keep_first(duplicate_rows, keys, order_by), keys, order_by
    )


def get_removed_duplicates(
    rows: DataFrame, deduped_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the rows whose key is in ``deduped_df``, excluding one copy of each retained row.

    ``is_later_load`` indicates whether a row's ``order_by`` value differs from the retained row's.
    """
    row_struct = struct(*rows.columns)
    retained_rows = deduped_df.select(*keys, row_struct.alias("_kept"))
    removed_counts = (
        salted_lookup(rows, retained_rows, keys, "inner", match_nulls=True)
        .groupBy(
            *rows.columns,
            differs(order_by, col("_kept")[order_by]).alias("is_later_load"),
            (row_struct == col("_kept")).cast("long").alias("_kept_copies"),
        )
        .agg(count("*").alias("_copies"))
        .withColumn("_copies", col("_copies") - col("_kept_copies"))
        .drop("_kept_copies")
    )
    return repeat_rows(removed_counts, "_copies")


def get_later_duplicates(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the rows that sort after their key's first row by ``order_by``, excluding ties."""
    duplicate_rows = materialize(get_duplicate_key_rows(rows, keys))
    first_values = keep_first(duplicate_rows, keys, order_by, columns=[order_by])
    return salted_lookup(
        duplicate_rows, first_values, [*keys, order_by], "left_anti", match_nulls=True
    )
