"""Recommended Spark session configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SETTINGS = {
    # Adaptive query execution handles skew in the joins that the operators do not salt.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "reconkit", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    In local mode the shuffle partition count defaults to the number of cores, because streaming
    queries cannot coalesce excess partitions.
    """
    conf = {**SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, sc.defaultParallelism)
    return spark
