"""Weighted source mixing by Pfair scheduling (Baruah et al., 1996), using built-in Spark functions.

Each source's documents are shuffled and split into blocks. Block ``j`` (zero-based) of a source
with weight ``w`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. This meets every deadline,
so after any ``t`` slots every source is less than one block away from its target of ``w * t``.

Sources, weights and slots are all DataFrames, so there is no limit on the number of sources.
Releases and deadlines use integer arithmetic that preserves the full precision of the weights.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    from_json,
    get,
    inline,
    input_file_block_start,
    input_file_name,
    least,
    length,
    lit,
    monotonically_increasing_id,
    repeat,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reconkit.llm.columns import quotient
from reconkit.llm.deadlines import schedule_earliest_deadline_first
from reconkit.operators.ordering import compute_running_totals, sort_with_row_numbers
from reconkit.operators.skew import COPIES_PER_CHUNK, shuffle_partitions
from reconkit.scratch import materialize

BLOCK_ROWS = 4
TOLERATED_SHORTFALL = 0.02

# Enough to preserve the full precision of any weight whose slots fit into 64 bits.
_SHARE_DIGITS = 37
_DOUBLE_DIGITS = 18
_BUCKETS_PER_PARTITION = 4

# A mapping from source to weight, or a DataFrame with one (``source``, ``weight``) row per source.
Weights = Mapping[str | None, float] | DataFrame


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.7, source_col: str = "source"
) -> DataFrame:
    """Return each ``source`` with a ``weight`` of its document count raised to ``exponent``.

    An exponent below 1 downweights large sources. Null is treated as a regular source.
    """
    sources = docs.groupBy(col(source_col).cast("string").alias("source"))
    return sources.agg(F.pow(count("*"), lit(exponent)).alias("weight"))


def schedule_mixture(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = BLOCK_ROWS,
    tolerated_shortfall: float = TOLERATED_SHORTFALL,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, source and position in the mixture. Other columns are not read.

    The result has the source's normalised ``weight``, the row's ``block`` with its ``release``,
    ``deadline`` and ``slot``, and the row's ``position`` and ``selected`` flag. Only a source's
    last block may be partial. A source is exhausted at the slot its next block would get, and its
    share of the slots stays empty from then on. Selection stops once the combined weight of the
    exhausted sources exceeds ``tolerated_shortfall``: at 0 no selected slot is empty, and at 1
    every scheduled row is selected. Deadline ties go to the source with the higher weight.

    Rows from a source without a positive weight get nulls and are not selected. Null is treated as
    a regular source. Rows with duplicate or null ids each get their own position.
    """
    df = docs.select(id_col, source_col)
    scheduled = _assign_positions(
        df, weights, block_rows, tolerated_shortfall, id_col, source_col
    )
    return scheduled.select("row.*", *scheduled.drop("row").columns)


def mix(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = BLOCK_ROWS,
    tolerated_shortfall: float = TOLERATED_SHORTFALL,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows ``schedule_mixture`` selects, in schedule order, with all columns unchanged.

    Ties on the id are broken by the other columns, which therefore must not be maps.
    """
    scheduled = _assign_positions(
        docs, weights, block_rows, tolerated_shortfall, id_col, source_col
    )
    return scheduled.filter("selected").orderBy("position").select("row.*")


def with_stored_position(docs: DataFrame, position_col: str = "position") -> DataFrame:
    """Add a zero-based row number to a stored mixture, ordered by file name.

    Spark scans files in order of size, so downstream steps need this column to preserve the order
    of ``mix``. Rows are counted per file split, and only those counts are sorted.
    """
    split = struct(input_file_name(), input_file_block_start(), spark_partition_id())
    row_id = monotonically_increasing_id()
    df = docs.select(
        struct("*").alias("row"), split.alias("split"), row_id.alias("serial")
    )
    splits = df.groupBy("split").agg(
        count("*").alias("rows"), F.min("serial").alias("first")
    )
    totals = compute_running_totals(
        materialize(splits), [], ["split"], ["rows", "first"]
    )
    offset = col("running_rows") - col("rows") - col("first")
    offsets = materialize(totals.select("split", offset.alias("shift")))
    numbered_row = col("row").withField(position_col, col("serial") + col("shift"))
    return df.join(offsets, "split").select(numbered_row.alias("row")).select("row.*")


def _assign_positions(
    docs: DataFrame,
    weights: Weights,
    block_rows: int,
    tolerated_shortfall: float,
    id_col: str,
    source_col: str,
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct, with the ``schedule_mixture`` columns."""
    df = docs.select(
        struct("*").alias("row"),
        _source_key(source_col),
        xxhash64(id_col).alias("draw"),
    )
    # Hashes are uniform, so their leading bits split even the largest source into equal buckets.
    bucket_bits = (_BUCKETS_PER_PARTITION * shuffle_partitions(df)).bit_length()
    df = df.withColumn("bucket", shiftright("draw", 64 - bucket_bits))
    bucket_sizes = materialize(
        df.groupBy("source", "bucket").agg(count("*").alias("rows"))
    )
    block_count = _ceil_div(F.sum("rows"), block_rows)
    source_sizes = bucket_sizes.groupBy("source").agg(block_count.alias("blocks"))
    sources, total_shares = _with_shares(
        _build_weight_table(docs.sparkSession, weights), source_sizes, block_rows
    )
    slots = materialize(_assign_slots(sources, total_shares))
    cutoff_slot = _find_cutoff_slot(
        sources, slots, int(Fraction(str(min(tolerated_shortfall, 1))) * total_shares)
    )

    block = col("block")
    share = col("share")
    slot = col("slot")
    ranked = _rank_within_sources(df, bucket_sizes, sources)
    with_blocks = ranked.withColumn("block", quotient(col("rank"), block_rows))
    return with_blocks.join(slots, ["number", "block"], "left").select(
        "row",
        (share.cast("double") / float(total_shares)).alias("weight"),
        when(share.isNotNull(), block).alias("block"),
        _release_slot(block, share, total_shares).alias("release"),
        _deadline_slot(block, share, total_shares).alias("deadline"),
        "slot",
        (slot * block_rows + col("rank") % block_rows).alias("position"),
        (slot.isNotNull() & (slot < cutoff_slot)).alias("selected"),
    )


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_col).cast("string").alias("name")).alias("source")


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        records = [
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        schema = "array<struct<source: string, weight: double>>"
        parsed = from_json(lit(json.dumps(records)), schema)
        weights = spark.range(1, numPartitions=1).select(inline(parsed))
    weight = col("weight").cast("double")
    return weights.select(_source_key("source"), weight).filter(weight != 0)


def _with_shares(
    weights: DataFrame, source_sizes: DataFrame, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the weighted sources that have ``blocks``, and the sum of all integer-scaled weights.

    ``share`` is a source's scaled weight, and ``number`` is its tie-breaker (lowest first).
    """
    weight = col("weight")
    sources = materialize(weights.join(source_sizes, "source", "left"))
    stats = sources.agg(
        F.min(weight), F.sum(weight), F.max((col("blocks") + 1) / weight)
    )
    min_weight, total_weight, max_span = (stat or 0 for stat in stats.first())
    if min_weight < 0 or not math.isfinite(total_weight):
        raise ValueError("weights must be finite and not negative")
    if max_span * total_weight * block_rows >= 2**62:
        raise ValueError(
            "a weight is too small for its rows' positions to fit into 64 bits"
        )

    # Adjust the exponent in the string representation, since multiplying would lose precision.
    shift = _SHARE_DIGITS - 1 - Decimal(f"{total_weight:.6e}").adjusted()
    parts = F.split(weight.cast("string"), "E")
    exponent = coalesce(get(parts, 1).cast("int"), lit(0)) + shift
    share = format_string("%sE%d", parts[0], exponent).cast("decimal(38,0)")
    total_shares = int(sources.agg(F.sum(share)).first()[0] or 1)
    non_empty = sources.filter("blocks > 0").withColumns(
        {"share": share, "lightness": -weight}
    )
    return (
        sort_with_row_numbers(non_empty, ["lightness", "blocks", "source"], "number"),
        total_shares,
    )


def _assign_slots(sources: DataFrame, total_shares: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` per source ``number``, including one block past the end.

    Sources with equal weight and size have the same releases and deadlines, and consecutive
    numbers. Their blocks are queued as ranges of those numbers, so a long tail of sources does not
    lengthen the queue.
    """
    block = col("block")
    share = col("share")
    source_number = col("number")
    source_groups = sources.groupBy("lightness", "share", "blocks").agg(
        F.min(source_number).alias("first"), count("*").alias("jobs")
    )
    batches = _explode_range(source_groups, col("blocks") + 1, "block").select(
        "first",
        "jobs",
        "block",
        _release_slot(block, share, total_shares).alias("release"),
        _deadline_slot(block, share, total_shares).alias("deadline"),
        _release_slot(block + 1, share, total_shares).alias("served_by"),
    )
    runs = schedule_earliest_deadline_first(materialize(batches))
    return _explode_range(runs, col("jobs"), "nth").select(
        (col("first") + col("nth")).alias("number"),
        "block",
        (col("slot") + col("nth")).alias("slot"),
    )


def _explode_range(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row for every integer in ``[0, stop)``, distributing large ranges over tasks."""
    chunk_start = explode(sequence(lit(0), stop - 1, lit(COPIES_PER_CHUNK)))
    chunks = df.withColumn(output_col, chunk_start)
    indices = sequence(output_col, least(col(output_col) + COPIES_PER_CHUNK, stop) - 1)
    repartitioned = chunks.repartition(shuffle_partitions(df), *chunks.columns)
    return repartitioned.withColumn(output_col, explode(indices))


def _rank_within_sources(
    df: DataFrame, bucket_sizes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Rank rows by ``draw`` within each source, and attach the source's ``number`` and ``share``.

    Rows are numbered per bucket, then offset by the row count of the source's preceding buckets.
    """
    offset = F.sum("rows").over(Window.partitionBy("source").orderBy("bucket")) - col(
        "rows"
    )
    offsets = bucket_sizes.withColumn("preceding", offset).join(
        sources, "source", "left"
    )
    offsets = materialize(
        offsets.select("source", "bucket", "preceding", "number", "share")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("source", "bucket").orderBy("draw", "row")
    )
    return (
        df.withColumn("rank", rank_in_bucket - 1)
        .join(offsets, ["source", "bucket"])
        .select(
            "row", "number", "share", (col("preceding") + col("rank")).alias("rank")
        )
    )


def _find_cutoff_slot(
    sources: DataFrame, slots: DataFrame, tolerated_shares: int
) -> float:
    """Return the first slot where exhausted sources exceed ``tolerated_shares``, or infinity."""
    exhaustion_slots = sources.withColumnRenamed("blocks", "block").join(
        slots, ["number", "block"]
    )
    shortfall = compute_running_totals(exhaustion_slots, [], ["slot"], ["share"])
    over_tolerance = shortfall.filter(
        col("running_share") > lit(Decimal(tolerated_shares))
    )
    [cutoff_slot] = over_tolerance.agg(F.min("slot")).first()
    return math.inf if cutoff_slot is None else cutoff_slot


def _release_slot(block: Column, share: Column, total_shares: int) -> Column:
    return _blocks_to_slots(block, share, total_shares, quotient)


def _deadline_slot(block: Column, share: Column, total_shares: int) -> Column:
    return _blocks_to_slots(block + 1, share, total_shares, _ceil_div)


def _blocks_to_slots(
    blocks: Column,
    share: Column,
    total_shares: int,
    divide: Callable[[Column, Column], Column],
) -> Column:
    """Compute ``divide(blocks * total_shares, share)`` in parts to avoid decimal overflow.

    A share is a double's significant digits times a power of ten, so divide by each factor in turn.
    """
    zeros = repeat(lit("0"), length(share.cast("string")) - _DOUBLE_DIGITS)
    scale = concat(lit("1"), zeros).cast("decimal(38,0)")
    total_decimal = lit(Decimal(total_shares))
    remainder = total_decimal % share
    blocks_decimal = blocks.cast("decimal(38,0)")
    scaled_product = blocks_decimal * quotient(remainder, scale) + divide(
        blocks_decimal * (remainder % scale), scale
    )
    return blocks * quotient(total_decimal, share) + divide(
        scaled_product, quotient(share, scale)
    )


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return quotient(dividend + divisor - 1, divisor)
