"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced comparison.

Fingerprints are deduplicated first, so exact copies add no comparisons. The bits are partitioned
into more blocks than the Hamming radius, so two fingerprints within that radius match on some
blocks and share a bucket keyed by them (Manku et al., 2007). Oversized buckets are split into tiles
of bounded size. Each tile is compared using ``bit_slices`` and emits only a spanning forest of its
edges, from which Spark computes the connected components. Connectivity is preserved exactly.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from reconkit.llm.arrays import limit_arrow_batch_size
from reconkit.llm.bit_slices import unpack_bits, find_pairs_within_radius, pack_bits
from reconkit.llm.columns import document_key, long_array_literal, text_or_empty
from reconkit.operators.graphs import connected_components
from reconkit.operators.joins import lookup, salted_lookup
from reconkit.operators.skew import shuffle_partitions
from reconkit.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 1 << 13

_HASH_SEED = 42
_HASHES_PER_BATCH = (1 << 16) - 1
_ROWS_PER_CALL = 1 << 17
_MAX_KEY_PARTS = 3


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint of a UTF-8 text, or 0 if it has no words.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. A text shorter than a shingle forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), np.uint64)):
        bit_counts += unpack_bits(batch).sum(0, np.uint16)
        num_shingles += len(batch)
    return pack_bits(2 * bit_counts > num_shingles).view("<i8").item()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every row.

    Rows are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest id in the connected component, and is null only if all its ids are null. Null,
    empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved,
    and other columns are not read.
    """
    members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return salted_lookup(members, representatives, ["fingerprint"]).select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per near-duplicate group, columns unchanged."""
    _, representatives = _cluster_documents(
        docs, shingle_words, max_distance, id_col, text_col
    )
    retained_keys = representatives.select(col("leader").alias("key")).distinct()
    # Match the materialized key type exactly, so the join needs no cast and reuses the shuffle.
    key = document_key(id_col, text_col).cast(retained_keys.schema["key"].dataType)
    rows = docs.select(key.alias("key"), struct("*").alias("row"))
    return (
        rows.dropDuplicates(["key"])
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges that span each near-duplicate component.

    They give the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    count = fingerprints.count()
    masks = build_bucket_masks(max_distance, count // tile_rows)
    entries = fingerprints.select("fingerprint", posexplode(long_array_literal(masks)))
    bucket = xxhash64("pos", col("fingerprint").bitwiseAND(col("col")))
    tiles = _assign_tiles(
        entries.select("fingerprint", bucket.alias("bucket")), tile_rows
    )
    num_batches = max(
        4 * shuffle_partitions(tiles), count * len(masks) // _ROWS_PER_CALL
    )
    # Batch small buckets together; each extra tile of an oversized bucket gets its own UDF call.
    tile_hash = xxhash64("bucket", "tile")
    batch_id = when(col("tile") == 0, pmod(tile_hash, num_batches)).otherwise(tile_hash)
    return (
        tiles.withColumn("call", batch_id)
        .groupBy("call")
        .applyInArrow(
            lambda rows: _link_tiles(rows, max_distance), "node long, neighbour long"
        )
    )


def build_bucket_masks(max_distance: int, target_buckets: int) -> list[int]:
    """Return signed bit masks such that any pair within ``max_distance`` matches under one.

    More blocks per key give smaller buckets but more masks, so keys use as few blocks as needed.
    """
    for blocks_per_key in range(1, _MAX_KEY_PARTS + 1):
        num_blocks = max_distance + blocks_per_key
        if 2 ** (64 * blocks_per_key // num_blocks) >= 2 * target_buckets:
            break
    bit_to_block = np.arange(64) % num_blocks
    keys = combinations(range(num_blocks), blocks_per_key)
    return [pack_bits(np.isin(bit_to_block, key)).view("<i8").item() for key in keys]


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return (``key``, ``fingerprint``) per row, and each fingerprint's representative key."""
    limit_arrow_batch_size(docs.sparkSession)
    key = document_key(id_col, text_col).alias("key")
    members = materialize(docs.select(key, _fingerprint(text_col, shingle_words)))
    min_key = F.min(struct(col("key.id").isNull().alias("lacks_id"), "key")).alias(
        "first"
    )
    fingerprints = materialize(members.groupBy("fingerprint").agg(min_key))
    components = connected_components(find_spanning_edges(fingerprints, max_distance))
    linked = materialize(
        fingerprints.join(components, col("fingerprint") == col("node"))
    )
    component_keys = linked.groupBy("component").agg(
        F.min("first").alias("linked_first")
    )
    linked = salted_lookup(linked, component_keys, ["component"]).select(
        "fingerprint", "linked_first"
    )
    representative = coalesce("linked_first", "first")["key"].alias("leader")
    return members, lookup(fingerprints, linked, ["fingerprint"]).select(
        "fingerprint", representative
    )


def _fingerprint(text_col: str, shingle_words: int) -> Column:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text_or_empty(text_col).cast("binary")).alias(
        "fingerprint"
    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Split oversized buckets into chunks and assign a ``tile`` to every pair of chunks.

    ``side`` is 1 or 2 for a tile of two different chunks, and 0 for a chunk paired with itself.
    """
    chunk_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / tile_rows).alias("pieces")
    )
    oversized_buckets = materialize(chunk_counts.filter(col("pieces") > 1))
    chunk = col("own")
    other_chunk = col("other")
    num_chunks = col("pieces")
    return (
        salted_lookup(entries, oversized_buckets, ["bucket"])
        .fillna(1, "pieces")
        .withColumn("own", pmod(xxhash64("fingerprint"), num_chunks))
        .withColumn("other", explode(sequence(lit(0), num_chunks - 1)))
        .select(
            "fingerprint",
            "bucket",
            (
                least(chunk, other_chunk) * num_chunks + greatest(chunk, other_chunk)
            ).alias("tile"),
            when(chunk == other_chunk, 0)
            .when(chunk < other_chunk, 1)
            .otherwise(2)
            .alias("side"),
        )
    )


def _link_tiles(rows: pa.Table, max_distance: int) -> pa.Table:
    """Return an edge from each non-root fingerprint to its component's root within the tile."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("bucket", "tile", "side", "fingerprint")]
    )
    fingerprints, bucket, tile, side = (
        rows[name].to_numpy() for name in ("fingerprint", "bucket", "tile", "side")
    )
    is_tile_start = (bucket != np.roll(bucket, 1)) | (tile != np.roll(tile, 1))
    tile_base = 3 * np.cumsum(is_tile_start)
    right_starts, stops = (
        np.searchsorted(tile_base + side, tile_base + step) for step in (2, 3)
    )
    roots = np.arange(len(side))
    starts = np.choose(side, [roots + 1, right_starts, stops])
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64), starts, stops, max_distance
    ):
        roots = _union_components(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(side)))
    return pa.table(
        {"node": fingerprints[non_roots], "neighbour": fingerprints[roots[non_roots]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest, keeping all paths fully compressed."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
