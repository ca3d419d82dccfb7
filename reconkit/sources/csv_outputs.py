"""CSV outputs: plain folders at fixed paths, readable by any tool and fully replaced on rerun."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import LongType, StringType, StructType

from reconkit.errors import DataCheckError
from reconkit.location import Location
from reconkit.sources import csv_files
from reconkit.sources.stored_table import COMMIT_FILE, list_partitions, save

_METRICS_SCHEMA = StructType().add("metric", StringType()).add("value", LongType())


def write_folder(
    folder: Location, rows: DataFrame, prefix: Column | None = None
) -> None:
    """Write a new folder of CSV files, followed by a commit file with their schema and row count.

    If ``prefix`` is given, rows are partitioned by its value, which is prepended to the file names.
    """
    observation = Observation()
    observed_df = rows.observe(observation, count("*").alias("row_count"))
    save(observed_df, folder, "csv", prefix, **csv_files.WRITE_OPTIONS)
    if prefix is not None:
        for value, partition in list_partitions(folder).items():
            for name in partition.children():
                (partition / name).move_to(folder / f"{value}-{name}")
            partition.delete()
    _commit(folder, rows.schema, observation.get["row_count"])


def write_metrics_folder(
    folder: Location, file_name: str, metrics: Mapping[str, int]
) -> None:
    """Write precomputed metrics in the ``write_folder`` format without running a Spark job."""
    lines = [_METRICS_SCHEMA.names, *metrics.items()]
    (folder / file_name).create_text(
        "".join(f"{metric},{value}\n" for metric, value in lines)
    )
    _commit(folder, _METRICS_SCHEMA, len(metrics))


def read_folder(folder: Location, prefix: str = "") -> DataFrame:
    """Read a CSV output with its committed schema, optionally filtering files by ``prefix``."""
    schema = StructType.fromJson((folder / COMMIT_FILE).read_json()["schema"])
    options = {**csv_files.READ_BACK_OPTIONS, "pathGlobFilter": f"{prefix}*.csv"}
    return folder.spark.read.load(folder.path, "csv", schema, **options)


def publish_folder(staging: Location, target: Location, archive: Location) -> None:
    """Move a completed staging folder to ``target``, moving any previous output to ``archive``."""
    if target.exists():
        if not (target / COMMIT_FILE).exists():
            raise DataCheckError(
                f"{target.path} is in the way, and is no earlier output of a job"
            )
        next_version = 1 + max(
            (int(name[1:]) for name in archive.children()), default=0
        )
        target.move_to(archive / f"v{next_version:08d}")
    staging.move_to(target)


def _commit(folder: Location, schema: StructType, row_count: int) -> None:
    (folder / COMMIT_FILE).create_json(
        {"schema": schema.jsonValue(), "row_count": row_count}
    )
