"""Deterministic hash-based sampling that is reproducible across systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number, sha2

from reconkit.operators.joins import lookup

# For rank limits up to this threshold, Spark keeps only each task's top rows before the shuffle.
_RANK_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def digest_sample(
    df: DataFrame, group_col: str, key: str, sample_size: int
) -> DataFrame:
    """Select the ``sample_size`` distinct keys per group with the smallest SHA-256 digests.

    Keys are hashed as strings. Adds ``draw_no`` (the rank by digest) and ``population`` (the
    group's distinct key count).
    """
    max_size = int(df.sparkSession.conf.get(_RANK_LIMIT_SETTING))
    if sample_size > max_size:
        raise ValueError(
            f"raise {_RANK_LIMIT_SETTING} to draw more than {max_size} per group"
        )
    distinct_keys = df.select(group_col, key).distinct()
    hash_window = Window.partitionBy(group_col).orderBy(
        sha2(col(key).cast("string"), 256)
    )
    ranked = distinct_keys.select(
        group_col, row_number().over(hash_window).alias("draw_no"), key
    )
    populations = distinct_keys.groupBy(group_col).agg(count("*").alias("population"))
    return lookup(
        ranked.filter(col("draw_no") <= sample_size),
        populations,
        [group_col],
        match_nulls=True,
    )
