"""Data cleaning as a sequence of named steps, with a report of how many rows each step drops."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    posexplode,
    trim,
    upper,
    zeroifnull,
)
from pyspark.sql.types import DateType, LongType

from reconkit.functions.conditions import all_not_null, first_matching_label
from reconkit.functions.text_values import (
    is_not_blank,
    normalise_date_text,
    normalise_number_text,
    read_amount,
    parse_strict,
)
from reconkit.operators.joins import salted_lookup
from reconkit.operators.shaping import with_column_computed_once
from reconkit.operators.spelling import find_nearest_names
from reconkit.scratch import materialize

COPY_COUNT_COL = "_copies"


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding each row's occurrence count for ``build_step_report``."""
    return df.groupBy(df.columns).agg(count("*").alias(COPY_COUNT_COL))


def apply_cleaning_steps(
    deduped_df: DataFrame, steps: Mapping[str, Column]
) -> DataFrame:
    """Filter the output of ``deduplicate_with_counts`` to the rows that pass every step."""
    for condition in steps.values():
        deduped_df = deduped_df.filter(condition)
    return deduped_df.drop(COPY_COUNT_COL)


def build_step_report(deduped_df: DataFrame, steps: Mapping[str, Column]) -> DataFrame:
    """Count the rows kept and removed by deduplication and each successive step, in one pass."""
    count_exprs = {"original": zeroifnull(F.sum(COPY_COUNT_COL)), "dedup": count("*")}
    cumulative_condition = lit(True)
    for name, condition in steps.items():
        cumulative_condition &= condition
        count_exprs[name] = count_if(cumulative_condition)
    step_no = col("step_no")
    counts = col("counts")
    return (
        deduped_df.agg(array(*count_exprs.values()).alias("counts"))
        .select(
            counts, posexplode(lit(list(count_exprs))).alias("step_no", "step_name")
        )
        .select(
            step_no,
            "step_name",
            counts[step_no].alias("rows_after"),
            (counts[greatest(step_no - 1, lit(0))] - counts[step_no]).alias(
                "rows_removed"
            ),
        )
    )


def standardise_legacy(extract: DataFrame) -> DataFrame:
    """Deduplicate an all-string extract, then parse amounts and uppercase commodity names."""
    deduped_df = deduplicate_with_counts(extract)
    typed_df = with_column_computed_once(
        deduped_df, "amount", read_amount(col("amount"))
    )
    return typed_df.withColumn("commodity", upper("commodity"))


def get_legacy_cleaning_steps() -> dict[str, Column]:
    """Return the conditions that a row from ``standardise_legacy`` must meet to be migrated."""
    return {"amount": all_not_null("amount"), "date": is_not_blank(col("trade_date"))}


def parse_legacy_values(extract: DataFrame) -> DataFrame:
    """Parse an all-string extract's amounts and dates in any known format, keeping the raw text."""
    normalised_df = extract.distinct().select(
        *[name for name in extract.columns if name not in ("amount", "trade_date")],
        col("amount").alias("amount_text"),
        col("trade_date").alias("date_text"),
        normalise_number_text(col("amount")).alias("amount"),
        normalise_date_text(col("trade_date")).alias("trade_date"),
    )
    typed_df = normalised_df.withColumns(
        {
            "amount": read_amount(col("amount")),
            "trade_date": parse_strict(col("trade_date"), DateType()),
        }
    )
    return typed_df.withColumn("is_usable", all_not_null("amount", "trade_date"))


def match_commodities(
    extract: DataFrame, commodities: DataFrame, max_edits: int
) -> DataFrame:
    """Return each commodity ``spelling`` with its ``row_count`` and the closest name's ``code``.

    The code and its edit ``distance`` are null if no known name is within ``max_edits``.
    """
    names = commodities.select(
        _normalise_name("commodity_name").alias("name"),
        col("commodity_code").alias("code"),
    )
    spellings = materialize(
        extract.groupBy(_normalise_name("commodity").alias("spelling"))
        .agg(count("*").alias("row_count"))
        .filter(col("spelling") != "")
    )
    return spellings.join(
        find_nearest_names(spellings, names, max_edits), "spelling", "left"
    )


def convert_legacy(
    extract: DataFrame, commodities: DataFrame, max_edits: int
) -> DataFrame:
    """Extend ``parse_legacy_values`` with a typed id, commodity code and any failure ``reason``."""
    matches = match_commodities(extract, commodities, max_edits).filter(
        all_not_null("code")
    )
    codes = matches.selectExpr(
        "spelling", "code AS commodity_code", "distance AS name_edits"
    )
    parsed_df = parse_legacy_values(extract).withColumns(
        {
            "id_text": col("trade_id"),
            "trade_id": parse_strict(trim("trade_id"), LongType()),
            "spelling": _normalise_name("commodity"),
        }
    )
    reason = first_matching_label(
        INVALID_ID=isnull("trade_id"),
        INVALID_AMOUNT=isnull("amount"),
        INVALID_DATE=isnull("trade_date"),
        UNKNOWN_COMMODITY=isnull("commodity_code"),
    )
    enriched_df = salted_lookup(parsed_df, materialize(codes), ["spelling"])
    return enriched_df.withColumn("reason", reason).drop("spelling", "is_usable")


def _normalise_name(column: str) -> Column:
    return upper(trim(column))


def clean_trades(trades: DataFrame) -> DataFrame:
    """Drop exact duplicates and null amounts or dates from typed trades; uppercase commodities."""
    valid_df = trades.filter(all_not_null("amount", "trade_date")).distinct()
    return valid_df.withColumn("commodity", upper("commodity"))
