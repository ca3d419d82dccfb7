"""Restartable jobs that load and repair the target and can be safely interrupted at any point."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    last_day,
    lit,
    struct,
    trunc,
    xxhash64,
)

from reconkit.background import background_actions
from reconkit.errors import DataCheckError
from reconkit.functions.money import total
from reconkit.functions.times import format_year_month
from reconkit.location import Location
from reconkit.operators import related
from reconkit.operators.cleaning import COPY_COUNT_COL, deduplicate_with_counts
from reconkit.operators.related import RelatedTable
from reconkit.operators.repair import repair, require_repaired
from reconkit.schemas import TRADE_KEY
from reconkit.scratch import scratch_scope
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs

LOG = logging.getLogger(__name__)

# Partition name for trades with a null date, which are migrated like any other month.
UNDATED = "undated"

RELATED_TABLES = (
    RelatedTable("commodity_ref", ["commodity_code"], is_migrated=False),
    RelatedTable(
        "trades", TRADE_KEY, {"commodity_code": "commodity_ref"}, first_by="loaded_at"
    ),
    RelatedTable(
        "positions",
        ["book_id", "commodity_code", "position_date"],
        {"commodity_code": "commodity_ref"},
    ),
    RelatedTable(
        "settlements",
        ["settlement_id"],
        {"trade_id": "trades", "counterparty": "counterparties"},
    ),
    RelatedTable(
        "counterparties", ["counterparty"], {"parent_counterparty": "counterparties"}
    ),
)


def repair_target_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair a stored copy of the target to match the source, quarantining the replaced rows.

    The stored ``trades`` table is initialized from the target. The repaired rows, one per source
    trade, replace it only after they have been read back and reconciled with the source. Deleted
    and overwritten rows are added to ``quarantine``, in a partition named after the table version
    they came from.
    """
    outputs = Outputs(spark, output_dir)
    source, target = Inputs(spark, data_dir).pair()
    table = outputs.table("trades")
    stored = table.read() if table.exists else table.replace(target)
    with scratch_scope(), background_actions(spark) as submit:
        repaired, quarantined = repair(source, stored, TRADE_KEY, "loaded_at")
        quarantine_future = submit(
            outputs.table(f"quarantine/{table.version}").replace, quarantined
        )

        def before_commit(written: DataFrame) -> None:
            require_repaired(source, written, TRADE_KEY, "loaded_at")
            quarantine_future.result()

        return table.replace(repaired, check=before_commit)


def migrate_trades_resumable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_at_once: int = 4,
) -> DataFrame:
    """Migrate deduplicated source trades by month and return each stored month's totals.

    The source is scanned twice regardless of the number of months: once to compute monthly control
    totals (row count, amount and checksum), and once to write the months not yet stored with those
    totals. Each written month is read back, validated and committed to ``trades`` independently.
    A restart therefore skips completed months, and a rerun picks up any change, including a month
    deleted from the source. For validation, the files also store each row's number of source
    occurrences in ``_copies``.
    """
    outputs = Outputs(spark, output_dir)
    source = Inputs(spark, data_dir).source()
    expected = _control_totals(source.withColumn(COPY_COUNT_COL, lit(1)))
    months = sorted({*expected, *outputs.parts("trades")})
    tables = {month: outputs.table(f"trades/{month}") for month in months}
    pending = [
        month for month in months if tables[month].notes != expected.get(month, {})
    ]
    LOG.info("%d of %d months are still to be migrated", len(pending), len(months))
    deduplicated = deduplicate_with_counts(source.filter(_in_months(pending)))

    def commit_month(month: str, staged: Location | None) -> None:
        staged_df = spark.read.load(
            [staged.path] if staged else [], "parquet", deduplicated.schema
        )
        actual = _control_totals(staged_df).get(month)
        if actual != expected.get(month):
            raise DataCheckError(
                f"{month} has {expected.get(month)}, but the copy has {actual}"
            )
        tables[month].adopt(staged, source.schema, notes=actual)

    if pending:
        with outputs.divided(deduplicated, _month_name()) as staged_paths:
            with background_actions(spark, months_at_once) as submit:
                for month in pending:
                    submit(commit_month, month, staged_paths.get(month))
    stored = outputs.read("trades") if outputs.parts("trades") else source
    return stored.groupBy(trunc("trade_date", "month").alias("trade_month")).agg(
        count("*").alias("row_count"),
        count_distinct(*TRADE_KEY).alias("trade_count"),
        total(col("amount")).alias("total_amount"),
    )


def migrate_related_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[RelatedTable] | None = None,
) -> DataFrame:
    """Load related source ``tables``, enforcing key uniqueness and referential integrity.

    The first row per key is kept. A row that references a missing key is an ORPHAN, and one that
    directly or transitively references an orphan is BLOCKED; a cycle alone blocks nothing. These
    rows and every DUPLICATE go to ``quarantine/<table>``. Valid rows are written as CSV, read back
    and validated before all tables are published atomically as ``tables/<table>``. Returns the row
    counts for each table.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    tables = tables or RELATED_TABLES
    lookups = {
        table.name: inputs.table(table.name)
        for table in tables
        if not table.is_migrated
    }
    sources = {
        table.name: inputs.source(table.name) for table in tables if table.is_migrated
    }
    with scratch_scope():
        flagged = related.flag_integrity_violations(tables, {**lookups, **sources})
        is_invalid = isnotnull("reason")
        quarantined = {name: flagged[name].filter(is_invalid) for name in sources}
        valid = {
            name: flagged[name].filter(~is_invalid).drop("reason") for name in sources
        }
        quarantined = outputs.write_csv_set("quarantine", quarantined)
        loaded = outputs.write_csv_set(
            "tables",
            valid,
            lambda written: related.require_integrity(tables, {**lookups, **written}),
        )
    return related.build_load_report(sources, quarantined, loaded)


def _control_totals(trades: DataFrame) -> dict[str, dict[str, str]]:
    """Return each month's row count, total amount and order-independent checksum.

    Each row is weighted by ``COPY_COUNT_COL``.
    """
    copy_count = col(COPY_COUNT_COL).cast("decimal(15,0)")
    # xxhash64 skips nulls, so hash the null flags too to detect a value shifted to another column.
    columns = trades.drop(COPY_COUNT_COL).columns
    row_hash = xxhash64(*columns, *map(isnull, columns))
    metrics = struct(
        F.sum(COPY_COUNT_COL).alias("row_count"),
        F.sum(col("amount") * copy_count).alias("total_amount"),
        F.sum(row_hash * copy_count).alias("digest"),
    )
    totals = trades.groupBy(_month_name()).agg(metrics).collect()
    return {
        name: {key: str(value) for key, value in row.asDict().items()}
        for name, row in totals
    }


def _month_name() -> Column:
    return coalesce(format_year_month(col("trade_date")), lit(UNDATED))


def _in_months(months: list[str]) -> Column:
    """Build a filter for ``months``, with a date range so the scan can skip other months' files."""
    month_starts = [
        lit(f"{name}-01").cast("date") for name in sorted(months) if name != UNDATED
    ]
    in_range = isnull("trade_date") if UNDATED in months else lit(False)
    if month_starts:
        in_range |= col("trade_date").between(
            month_starts[0], last_day(month_starts[-1])
        )
    return in_range & _month_name().isin(months)
