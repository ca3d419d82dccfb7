"""Fuzzy name matching by edit distance, using derived blocking keys to avoid comparing all pairs.

An edit inserts, deletes or substitutes one code point. Neither method has false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    floor,
    left,
    length,
    levenshtein,
    lit,
    right,
    sequence,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from reconkit.functions.conditions import all_not_null
from reconkit.operators.dedupe import get_duplicate_key_rows
from reconkit.operators.joins import salted_lookup
from reconkit.scratch import materialize

_ZONES_PER_NAME = 4
_MAX_PLAIN_PATTERN_LENGTH = 64


def find_nearest_names(
    spellings: DataFrame, names: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``code`` and ``distance`` of the nearest ``name`` for each ``spelling``.

    Only names within ``max_edits`` match, and ties go to the smallest code. If a name is split into
    ``max_edits + 1`` segments, any matching spelling contains at least one of them unchanged, near
    its original position. So the distance is computed only for pairs that share a segment
    (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    name, spelling = col("name"), col("spelling")
    segment_index = col("number")
    length_diff = col("growth")
    shift = col("shift")

    def build_segment_key(text: Column, name_length: Column, offset: Column) -> Column:
        """Build a join key from ``text`` at the name segment's position, shifted by ``offset``."""
        start = floor(name_length * segment_index / (max_edits + 1)).cast("int")
        end = floor(name_length * (segment_index + 1) / (max_edits + 1)).cast("int")
        segment = substring(text, start + offset + 1, end - start)
        return concat_ws(":", name_length, segment_index, segment)

    segment_indices = _explode_range(lit(0), lit(max_edits))
    name_segments = names.withColumn("number", segment_indices).select(
        "code", name, build_segment_key(name, length(name), lit(0)).alias("segment")
    )
    return (
        spellings.withColumn("number", segment_indices)
        .withColumn("growth", _explode_range(lit(-max_edits), lit(max_edits)))
        .withColumn("shift", _explode_range(-segment_index, segment_index))
        .filter(F.abs(length_diff - shift) <= max_edits - segment_index)
        .select(
            spelling,
            build_segment_key(spelling, length(spelling) - length_diff, shift).alias(
                "segment"
            ),
        )
        .join(name_segments, "segment")
        .withColumn("distance", levenshtein(spelling, name, max_edits))
        .filter(col("distance") >= 0)
        .groupBy(spelling)
        .agg(F.min(struct("distance", "code")).alias("nearest"))
        .select(spelling, "nearest.code", "nearest.distance")
    )


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))


def build_one_edit_edges(
    df: DataFrame, node_col: str, block_col: str, name_col: str
) -> DataFrame:
    """Build edges connecting all nodes in the same block whose names are at most one edit apart.

    Two names are within one edit if and only if both match a pattern with a single wildcard for
    zero or one character. Each node is linked only to the smallest node with the same name or
    pattern, which gives the same connected components with a linear number of edges. Names must
    not contain an asterisk.
    """
    valid_df = df.filter(
        all_not_null(block_col, name_col) & (col(name_col) != "")
    ).select(node_col, block_col, name_col)
    names = materialize(
        valid_df.groupBy(block_col, name_col).agg(F.min(node_col).alias("node"))
    )
    exact_matches = salted_lookup(valid_df, names, [block_col, name_col], "inner")
    # Distinct names sharing a pattern differ in one character, so alphabet size bounds the window.
    min_node = F.min("node").over(Window.partitionBy(block_col, "pattern"))
    shared_zones = get_duplicate_key_rows(
        _split_into_zones(names, block_col, name_col), ["outline"]
    )
    fuzzy_matches = _expand_wildcard_patterns(shared_zones, name_col).select(
        "node", min_node.alias("neighbour")
    )
    return exact_matches.select("node", col(node_col).alias("neighbour")).unionByName(
        fuzzy_matches
    )


def _split_into_zones(names: DataFrame, block_col: str, name_col: str) -> DataFrame:
    """Split the wildcard positions among a name's ``fixed`` characters into ranges (zones).

    Names that match the same pattern are identical outside its zone, so they share an ``outline``
    hash. Most hashes belong to a single name, whose patterns in that zone need not be generated.
    """
    name = col(name_col)
    fixed_length = col("fixed")
    zone = col("zone")

    def get_zone_start(zone_index: Column) -> Column:
        return floor((fixed_length + 1) * zone_index / _ZONES_PER_NAME).cast("int")

    affixes = [
        left(name, col("first_place")),
        right(name, fixed_length - col("last_place")),
    ]
    return (
        names.withColumn("fixed", _explode_range(length(name) - 1, length(name)))
        .withColumn("zone", _explode_range(lit(0), lit(_ZONES_PER_NAME - 1)))
        .withColumns(
            {
                "first_place": get_zone_start(zone),
                "last_place": get_zone_start(zone + 1) - 1,
            }
        )
        .filter(col("first_place") <= col("last_place"))
        .withColumn("outline", xxhash64(block_col, fixed_length, zone, *affixes))
    )


def _expand_wildcard_patterns(zones: DataFrame, name_col: str) -> DataFrame:
    """Explode each zone into one ``pattern`` row per wildcard position."""
    name = col(name_col)
    position = col("place")
    pattern = col("pattern")
    plain_pattern = concat(
        left(name, position), lit("*"), right(name, col("fixed") - position)
    )
    # Hash long patterns to keep the shuffle size linear in the name's length.
    hashed_pattern = when(
        length(pattern) > _MAX_PLAIN_PATTERN_LENGTH, sha2(pattern, 256)
    )
    return (
        zones.withColumn("place", _explode_range(col("first_place"), col("last_place")))
        .withColumn("pattern", plain_pattern)
        .withColumn("pattern", hashed_pattern.otherwise(pattern))
    )
