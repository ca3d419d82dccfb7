"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import equal_null, lit

from reconkit.location import Location

_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; that session gets a temporary folder,
    which lasts as long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="reconkit-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return Location(spark, folder)


def new_scratch_path(spark: SparkSession, label: str) -> Location:
    """Return a unique path under the scratch root."""
    return get_scratch_root(spark) / f"reconkit-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them.

    This truncates the lineage, freezes non-deterministic values and gives Spark accurate size
    statistics. The files are deleted when the application or ``scratch_scope`` exits.
    """
    folder = _write_scratch_folder(rows.sparkSession, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_split(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` in one pass, split into those matching ``condition`` and the rest."""
    writer = rows.withColumn("meets", equal_null(condition, lit(True))).write
    folder = _write_scratch_folder(
        rows.sparkSession, writer.partitionBy("meets").parquet
    )

    def read_partition(name: str) -> DataFrame:
        paths = [(folder / name).path] if (folder / name).exists() else []
        return rows.sparkSession.read.load(paths, "parquet", rows.schema)

    return read_partition("meets=true"), read_partition("meets=false")


def _write_scratch_folder(
    spark: SparkSession, write: Callable[[str], None]
) -> Location:
    folder = new_scratch_path(spark, "scratch")
    write(folder.path)
    scope = _scoped_folders.get()
    if scope is None:
        fs, path = folder.hadoop()
        fs.deleteOnExit(path)
    else:
        scope.append(folder)
    return folder


def materialize_small(rows: DataFrame) -> DataFrame | None:
    """Collect a DataFrame known to be small into a local relation, or return None if empty."""
    spark = rows.sparkSession
    collected = rows._jdf.collectAsList()
    if collected.isEmpty():
        return None
    return DataFrame(
        spark._jsparkSession.createDataFrame(collected, rows._jdf.schema()), spark
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserves partitioning and row order within each partition."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files that ``materialize`` wrote inside the block."""
    created_folders: list[Location] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.delete()
