"""Cross-document line deduplication using built-in Spark functions, without shuffling text.

Only each line's hash, document and position are shuffled. They are range-partitioned by hash and
sorted by document and position, so a line's first occurrence is processed before its duplicates.
The result is one run-length-encoded keep bitmap per document, which ``apply_bitmaps`` uses to
rebuild the text when needed.

Texts are split on line feeds; a null or empty text is one empty line. A line's deduplication key is
the line trimmed of ASCII whitespace and ASCII lower-cased. Keys are compared by the first 128 bits
of their SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    array_union,
    asc_nulls_last,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    equal_null,
    first,
    flatten,
    length,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from reconkit.llm.columns import ascii_lower, select_keyed_texts
from reconkit.operators.joins import lookup
from reconkit.operators.skew import (
    SPLIT_COUNT_COLUMN,
    find_hot_keys,
    large_group_threshold,
    shuffle_partitions,
)
from reconkit.scratch import materialize

MIN_KEY_LENGTH = 10

_MIN_SPLIT_ROWS = 500
_WHITESPACE = " \t\n\v\f\r"


def build_keep_bitmaps(
    docs: DataFrame,
    min_key_length: int = MIN_KEY_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``.

    ``keep_runs`` is a bitmap of alternating kept and dropped run lengths, starting with kept, so
    [0, 2, 5] drops the first two of seven lines. A key of at least ``min_key_length`` code points
    is kept only in the smallest id that contains it, where all its occurrences are retained. Null
    ids sort last. Rows that share an id are never deduplicated against each other, and duplicate
    rows share one bitmap.
    """
    lines = materialize(_hash_lines(docs, min_key_length, id_col, text_col))
    duplicates = _find_duplicate_lines(lines.filter(col("line_hash").isNotNull()))
    end_markers = lines.filter(col("line_hash").isNull())
    dropped_position = when(col("is_repeat"), col("position"))
    per_document = (
        duplicates.select("id", "text_hash", "position", lit(True).alias("is_repeat"))
        .unionByName(
            end_markers.select(
                "id", "text_hash", "position", lit(False).alias("is_repeat")
            )
        )
        .groupBy("id", "text_hash")
        .agg(
            F.max("position").alias("n_lines"),
            collect_set(dropped_position).alias("dropped"),
        )
    )
    return per_document.select(
        col("id").alias(id_col),
        "text_hash",
        col("n_lines").cast("long"),
        size("dropped").cast("long").alias("n_dropped"),
        _run_length_encode(col("dropped"), col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, deduplicated text and bitmap for every row of ``docs``.

    Other columns are not read. A document without a bitmap keeps all its lines.
    """
    bitmap_cols = ["n_lines", "n_dropped", "keep_runs"]
    keyed_bitmaps = bitmaps.select(
        struct(col(id_col).alias("id"), "text_hash").alias("key"), *bitmap_cols
    )
    keep_mask = flatten(
        transform("keep_runs", lambda run, i: array_repeat(i % 2 == 0, run))
    )
    kept_lines = zip_with(
        split("text", "\n"), keep_mask, lambda line, keep: when(keep, line)
    )
    return lookup(
        select_keyed_texts(docs, id_col, text_col), keyed_bitmaps, ["key"]
    ).select(
        col("key.id").alias(id_col),
        coalesce(array_join(kept_lines, "\n"), "text").alias(text_col),
        *bitmap_cols,
    )


def _hash_lines(
    docs: DataFrame, min_key_length: int, id_col: str, text_col: str
) -> DataFrame:
    """Hash each line whose key is long enough, and add a null-hash end marker per document."""
    lines = array_append(split("text", "\n"), lit(None).cast("string"))
    stripped = btrim("line", lit(_WHITESPACE))
    line_hash = unhex(substring(sha2(ascii_lower(col("line")), 256), 1, 32))
    return (
        select_keyed_texts(docs, id_col, text_col)
        .select("key", posexplode(lines).alias("position", "line"))
        .withColumn("line", stripped)
        .filter(col("line").isNull() | (length("line") >= min_key_length))
        .select("key.*", "position", line_hash.alias("line_hash"))
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose hash first occurs in another document."""
    salted, partition_cols = _split_hot_keys(lines)
    order_cols = [asc_nulls_last("id"), "position"]
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted.repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, *order_cols)
        .withColumn("first_id", coalesce("first_id", first("id").over(running_window)))
        .filter(~equal_null("id", "first_id"))
    )


def _split_hot_keys(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Salt hashes too frequent for one range partition and attach their global ``first_id``.

    Also returns the columns to partition by. ``find_hot_keys`` returns at most one such hash per
    shuffle partition, which bounds the broadcast size.
    """
    rows_per_partition = max(
        _MIN_SPLIT_ROWS, lines.count() // shuffle_partitions(lines)
    )
    hot_keys = find_hot_keys(
        lines, ["line_hash"], min(rows_per_partition, large_group_threshold(lines))
    )
    if hot_keys is None:
        return lines.withColumn("first_id", lit(None)), ["line_hash"]
    first_ids = lines.join(hot_keys, "line_hash").groupBy(
        "line_hash", SPLIT_COUNT_COLUMN
    )
    first_ids = materialize(first_ids.agg(F.min("id").alias("first_id")))
    salt = pmod(
        xxhash64("id", "text_hash", "position"), coalesce(SPLIT_COUNT_COLUMN, lit(1))
    )
    salted = lookup(lines, broadcast(first_ids), ["line_hash"]).withColumn(
        "piece", salt
    )
    return salted, ["line_hash", "piece"]


def _run_length_encode(dropped: Column, n_lines: Column) -> Column:
    """Encode the ``dropped`` positions as alternating run lengths of kept and dropped lines."""
    shifted = transform(dropped, lambda position: position + 1)
    boundaries = concat(array_except(dropped, shifted), array_except(shifted, dropped))
    ends = sort_array(array_union(boundaries, array(n_lines)))
    starts = F.slice(array_prepend(ends, 0), 1, size(ends))
    return zip_with(starts, ends, lambda start, end: end - start)
