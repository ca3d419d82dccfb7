"""Flatten JSON trade metadata as input files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconkit.operators import metadata
from reconkit.operators.skew import repartition_if_few_files
from reconkit.schemas import METADATA_FIELDS
from reconkit.streaming.runner import AVAILABLE_NOW, Pace, StreamRunner


def stream_flatten_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each row once to ``flattened``, and also to ``issues`` if it has no counterparty.

    The output schema matches ``flatten_trade_metadata``. Malformed JSON does not fail the stream.
    """
    runner = StreamRunner(spark, data_dir, output_dir, pace)
    stream_df = repartition_if_few_files(
        runner.feed("trades_with_json"), runner.inputs.table("trades_with_json")
    )
    flattened_df = metadata.flatten_json(stream_df, "metadata_json", METADATA_FIELDS)
    flattened_df = metadata.flag_missing(flattened_df, "counterparty")
    flattened_path = runner.append(flattened_df, "flattened")
    # The second stream reads the first stream's output to avoid parsing the JSON twice.
    written_df = spark.readStream.schema(flattened_df.schema).parquet(flattened_path)
    runner.append(metadata.flagged(written_df), "issues")
    runner.wait()
    return spark.read.schema(flattened_df.schema).parquet(flattened_path)
