"""Exact deduplication that avoids skew even when one text makes up a third of the corpus.

Duplicates are aggregated in three stages: within each task, then per digest and salt, then across
the salts of a digest. Every stage also groups by the full text, so the digest only determines
partitioning, never whether two texts are equal. Only the most frequent digests are salted. All
others are complete after the second stage, so the corpus is shuffled once.

Texts are compared after ASCII lower-casing, and null is treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    least,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from reconkit.llm.columns import ascii_lower, text_or_empty
from reconkit.operators.joins import lookup, salted_lookup
from reconkit.operators.skew import shuffle_partitions
from reconkit.scratch import materialize

COPIES_PER_SALT = 200


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    copies_per_salt: int = COPIES_PER_SALT,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` flag and text ``digest``.

    The largest id in each duplicate group is kept, with null ids sorting lowest. Rows with the same
    id and text each count towards the group size and get the same ``kept`` value. Other columns are
    not read, texts of any length are compared in full, and empty input gives an empty result.
    """
    texts = _normalise_and_hash(docs, col(id_col), text_col, digest)
    doc_digests = materialize(texts.drop("text"))
    partial_groups = _deduplicate_within_salts(
        texts, _compute_salt_counts(doc_digests, copies_per_salt)
    )
    text_if_salted = when(col("is_salted"), col("text"))
    materialized = materialize(partial_groups.withColumn("text", text_if_salted))
    groups = _deduplicate_across_salts(materialized).drop("text")
    if groups.groupBy("digest").count().filter(col("count") > 1).isEmpty():
        # Full-text comparison found no hash collisions, so the digest alone is a safe join key.
        joined = salted_lookup(doc_digests, groups, ["digest"])
    else:
        joined = salted_lookup(
            texts, _deduplicate_across_salts(partial_groups), ["digest", "text"]
        )
    return joined.select(
        col("candidate").alias(id_col),
        col("winner").alias("keep_id"),
        "group_size",
        equal_null("candidate", "winner").alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    copies_per_salt: int = COPIES_PER_SALT,
) -> DataFrame:
    """Keep exactly one row per text, the one with the largest id, with all columns unchanged.

    Ties on the id are broken by the other columns, which therefore must not be maps.
    """
    row = struct(col(id_col).alias("id"), struct("*").alias("row"))
    texts = _normalise_and_hash(docs, row, text_col, xxhash64)
    partial_groups = _deduplicate_within_salts(
        texts, _compute_salt_counts(texts, copies_per_salt)
    )
    return _deduplicate_across_salts(partial_groups).select("winner.row.*")


def _normalise_and_hash(
    docs: DataFrame,
    candidate: Column,
    text_col: str,
    digest: Callable[[Column], Column],
) -> DataFrame:
    text = ascii_lower(text_or_empty(text_col))
    texts = docs.select(candidate.alias("candidate"), text.alias("text"))
    return texts.withColumn("digest", digest(col("text")))


def _compute_salt_counts(texts: DataFrame, copies_per_salt: int) -> DataFrame:
    """Return hot digests and their number of ``salts``, at most one digest per shuffle partition.

    The limit is safe: a group that is not among the n largest fits into one of n partitions.
    """
    num_partitions = shuffle_partitions(texts)
    hot_digests = (
        texts.groupBy("digest")
        .agg(ceil(count("*") / copies_per_salt).alias("salts"))
        .filter(col("salts") > 1)
        .orderBy(desc("salts"), "digest")
        .limit(num_partitions)
        .withColumn("salts", least("salts", lit(num_partitions)))
    )
    return broadcast(materialize(hot_digests))


def _deduplicate_within_salts(texts: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Aggregate to one row per text and salt (stages one and two).

    All copies of a text within a task get the same salt, so the partial aggregate deduplicates
    them before the shuffle and each task sends the text only once.
    """
    return (
        lookup(texts, salt_counts, ["digest"])
        .withColumn("salt", spark_partition_id() % coalesce("salts", lit(1)))
        .groupBy("digest", "salt", "text")
        .agg(
            F.max("candidate").alias("winner"),
            count("*").alias("group_size"),
            (count("salts") > 0).alias("is_salted"),
        )
    )


def _deduplicate_across_salts(partial_groups: DataFrame) -> DataFrame:
    """Merge the per-salt groups into one row per text (stage three)."""
    merged = (
        partial_groups.filter("is_salted")
        .groupBy("digest", "text")
        .agg(F.max("winner").alias("winner"), F.sum("group_size").alias("group_size"))
    )
    return (
        partial_groups.filter(~col("is_salted"))
        .select(merged.columns)
        .unionByName(merged)
    )
