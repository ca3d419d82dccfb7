"""Exact nearest-neighbour search on binary codes using multi-index hashing (Norouzi et al., 2014).

Codes are split into ``m`` segments of about ``log2(rows)`` bits, and each segment is indexed. Pass
``r`` looks up the segment values at Hamming distance exactly ``r`` from the query's, and verifies
the candidates against the full code. A code not found once segment ``s`` (zero-based) has been
searched to radius ``r`` differs in more than ``m * r + s`` bits. A query is therefore complete as
soon as that bound covers its k-th smallest distance, and only pending queries enter the next pass.

Each index is partitioned into cells by the leading bits of its segment. A query probes only the
cells within its radius, and each cell returns at most its ``k`` nearest codes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    forall,
    inline,
    isnan,
    isnotnull,
    lit,
    pmod,
    reverse,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from reconkit.llm.arrays import (
    expand_ranges,
    flatten_list_array,
    lengths_to_offsets,
    slice_by_budget,
)
from reconkit.llm.columns import long_array_literal
from reconkit.operators.joins import lookup, salted_lookup
from reconkit.operators.shaping import union_all
from reconkit.scratch import materialize

CELL_ROWS = 1 << 17

_MIN_SEGMENT_BITS = 4
_LOOKUPS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SegmentLayout:
    """Each segment's bit offset and width, and the number of leading bits that select its cell."""

    segments: tuple[tuple[int, int], ...]
    cell_bits: int

    @classmethod
    def fitted(cls, bits: int, row_count: int, cell_rows: int) -> SegmentLayout:
        segment_count = math.ceil(bits / max(_MIN_SEGMENT_BITS, row_count.bit_length()))
        boundaries = [bits * i // segment_count for i in range(segment_count + 1)]
        segments = tuple((low, high - low) for low, high in pairwise(boundaries))
        return cls(
            segments,
            min(bits // segment_count, max(1, (row_count // cell_rows).bit_length())),
        )

    def cut(self, code: Column) -> Column:
        """Explode a code to one row per ``segment``, split into ``cell`` and ``bucket`` bits."""

        def build_entry(segment_id: int, offset: int, width: int) -> Column:
            bucket_bits = width - self.cell_bits
            return struct(
                lit(segment_id).alias("segment"),
                _extract_bits(code, offset + bucket_bits, self.cell_bits).alias("cell"),
                _extract_bits(code, offset, bucket_bits).alias("bucket"),
            )

        return inline(
            array([build_entry(i, *segment) for i, segment in enumerate(self.segments)])
        )


def encode_sign_bits(vector: Column, bits: int) -> Column:
    """Encode a vector as an array of 64-bit words, setting bit ``i`` if value ``i`` is positive.

    Null, NaN and missing values encode as 0. Returns null for a null or empty vector.
    """

    def pack_word(offset: int) -> Column:
        def append_bit(acc: Column, value: Column) -> Column:
            is_positive = coalesce((value > 0) & ~isnan(value), lit(False))
            return shiftleft(acc, 1).bitwiseOR(is_positive.cast("long"))

        values = reverse(F.slice(vector, offset + 1, min(64, bits - offset)))
        return aggregate(values, lit(0).cast("long"), append_bit)

    return when(size(vector) > 0, array(*map(pack_word, range(0, bits, 64))))


def find_nearest_neighbours(
    items: DataFrame,
    queries: DataFrame,
    bits: int,
    k: int = 10,
    id_col: str = "id",
    code_col: str = "code",
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest items to each query by Hamming distance.

    Returns ``query_id``, ``rank``, ``neighbour_id`` and ``distance``. Both inputs need an integer
    id and a code of ``bits`` bits in the ``encode_sign_bits`` format. Ranks start at 1, and ties
    go to the smaller id. A query that is also an item matches itself. Items and queries with a null
    id or an incomplete code are ignored, duplicate rows count once, and other columns are not read.
    """
    # Among items that share a code, only the k smallest ids can appear in any result.
    items = materialize(
        _first(_select_valid_codes(items, id_col, code_col, bits), "code", ["id"], k)
    )
    queries = materialize(
        _select_valid_codes(queries, id_col, code_col, bits).toDF("query_id", "query")
    )
    layout = SegmentLayout.fitted(bits, items.count(), cell_rows)
    index, cells = _build_index(items, layout, cell_rows)

    pending = queries.select("query").distinct().withColumn("bound", lit(bits))
    partial_results, final_results = [], []
    for radius in range(bits // len(layout.segments) + 1):
        hits = _search_index(
            index, _build_probes(pending, cells, layout, radius), layout, k
        )
        ranked = _first(
            union_all([hits, *partial_results]).distinct(),
            "query",
            ["distance", "id"],
            k,
        )
        kth_distance = F.max(when(col("rank") == k, col("distance")))
        bound = coalesce(kth_distance.over(Window.partitionBy("query")), lit(bits))
        ranked = materialize(ranked.withColumn("bound", bound))
        is_complete = col("bound") < len(layout.segments) * (radius + 1)
        final_results.append(ranked.filter(is_complete))
        partial_results = [ranked.filter(~is_complete).select(hits.columns)]
        bounds = ranked.filter(col("rank") == 1).select("query", "bound")
        pending = lookup(pending.select("query"), bounds, ["query"]).fillna(
            bits, "bound"
        )
        pending = materialize(pending.filter(~is_complete))
        if pending.isEmpty():
            break
    neighbours = salted_lookup(queries, union_all(final_results), ["query"], "inner")
    return neighbours.select(
        "query_id", "rank", col("id").alias("neighbour_id"), "distance"
    )


def _extract_bits(code: Column, offset: int, width: int) -> Column:
    word_index, shift = divmod(offset, 64)
    value = shiftrightunsigned(code[word_index], shift)
    if shift + width > 64:
        value = value.bitwiseOR(shiftleft(code[word_index + 1], 64 - shift))
    return value.bitwiseAND((1 << width) - 1)


def _select_valid_codes(
    df: DataFrame, id_col: str, code_col: str, bits: int
) -> DataFrame:
    codes = df.select(col(id_col).cast("long").alias("id"), col(code_col).alias("code"))
    is_valid_code = (size("code") == -(-bits // 64)) & forall("code", isnotnull)
    return codes.filter(col("id").isNotNull() & is_valid_code).distinct()


def _first(df: DataFrame, group_col: str, order_cols: list[str], k: int) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Spark applies the limit per task."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _build_index(
    items: DataFrame, layout: SegmentLayout, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the index, with one row per item and segment, and the non-empty cells.

    Oversized cells are salted into several ``pieces``.
    """
    entries = items.select("id", "code", layout.cut(col("code")))
    salt_count = ceil(count("*") / (2 * cell_rows)).alias("pieces")
    cells = materialize(entries.groupBy("segment", "cell").agg(salt_count))
    index = salted_lookup(entries, cells, ["segment", "cell"], "inner")
    return (
        index.withColumn("piece", pmod(xxhash64("id"), "pieces")).drop("pieces"),
        cells,
    )


def _build_probes(
    queries: DataFrame, cells: DataFrame, layout: SegmentLayout, radius: int
) -> DataFrame:
    """Build query probes for the cells within ``radius``; ``flips`` is the remaining radius."""
    cell_masks = [
        sum(1 << bit for bit in flipped_bits)
        for flip_count in range(radius + 1)
        for flipped_bits in combinations(range(layout.cell_bits), flip_count)
    ]
    probes = (
        queries.select("query", "bound", layout.cut(col("query")))
        .filter(col("bound") >= len(layout.segments) * radius + col("segment"))
        .withColumn("step", explode(long_array_literal(cell_masks)))
        .withColumn("cell", col("cell").bitwiseXOR(col("step")))
        .withColumn("flips", radius - bit_count("step"))
        .join(cells, ["segment", "cell"])
    )
    salt = explode(sequence(lit(0), col("pieces") - 1))
    return probes.withColumn("piece", salt).drop("step", "pieces")


def _search_index(
    index: DataFrame, probes: DataFrame, layout: SegmentLayout, k: int
) -> DataFrame:
    def search_cell(entries: pa.Table, cell_probes: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if entries.num_rows and cell_probes.num_rows:
            _, width = layout.segments[entries["segment"][0].as_py()]
            hits += _find_top_k_hits(entries, cell_probes, width - layout.cell_bits, k)
        probe_idx, distances, neighbour_ids = np.hstack(hits)
        columns = [
            cell_probes["query"].take(probe_idx),
            pa.array(distances, pa.int32()),
            neighbour_ids,
        ]
        return pa.table(columns, ["query", "distance", "id"])

    group_cols = ["segment", "cell", "piece"]
    cogrouped = index.groupBy(*group_cols).cogroup(probes.groupBy(*group_cols))
    return cogrouped.applyInArrow(
        search_cell, "query array<long>, distance int, id long"
    )


def _find_top_k_hits(
    entries: pa.Table, probes: pa.Table, bucket_bits: int, k: int
) -> Iterator[np.ndarray]:
    """Yield each probe's ``k`` nearest entries within its distance bound.

    Each yielded array has three rows: probe index, distance and id.
    """
    entries = entries.sort_by("bucket")
    ids = entries["id"].to_numpy()
    codes = _codes_to_word_matrix(entries["code"])
    queries = _codes_to_word_matrix(probes["query"])
    bucket_sizes = np.bincount(entries["bucket"].to_numpy(), minlength=1 << bucket_bits)
    bucket_starts = lengths_to_offsets(bucket_sizes)
    query_buckets, flips, bounds = (
        probes[name].to_numpy() for name in ("bucket", "flips", "bound")
    )
    popcounts = np.bitwise_count(np.arange(1 << bucket_bits))
    for flip_count in np.unique(flips[flips <= bucket_bits]):
        masks = np.flatnonzero(popcounts == flip_count)
        probe_group = np.flatnonzero(flips == flip_count)
        for batch in slice_by_budget(
            np.full(len(probe_group), len(masks)), _LOOKUPS_PER_BATCH
        ):
            buckets = query_buckets[probe_group[batch], None] ^ masks
            for sub_batch in slice_by_budget(
                bucket_sizes[buckets].sum(1), _LOOKUPS_PER_BATCH
            ):
                probed_buckets = buckets[sub_batch].ravel()
                lookup_idx, entry_idx = expand_ranges(
                    bucket_starts[probed_buckets], bucket_sizes[probed_buckets]
                )
                probe_idx = probe_group[batch][sub_batch][lookup_idx // len(masks)]
                distances = np.bitwise_count(codes[entry_idx] ^ queries[probe_idx]).sum(
                    1, np.int64
                )
                hits = np.stack([probe_idx, distances, ids[entry_idx]])[
                    :, distances <= bounds[probe_idx]
                ]
                hits = hits[:, np.lexsort(hits[::-1])]
                yield hits[
                    :, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k
                ]


def _codes_to_word_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(codes)[1].view(np.uint64).reshape(len(codes), -1)
