"""Read a migration's input tables from one folder using their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from reconkit.location import Location
from reconkit.schemas import OPTIONAL_COLUMNS, SCHEMAS
from reconkit.sources import csv_files, parquet_files
from reconkit.sources.columns import require_columns

SOURCE_SYSTEM = "oracle"
TARGET_SYSTEM = "sqlserver"
SYSTEMS = (SOURCE_SYSTEM, TARGET_SYSTEM)
MIGRATED_TABLES = ("trades", "positions", "settlements", "counterparties")

# Session setting: a comma-separated list of CSV tables known to have no multiline records.
SINGLE_LINE_SETTING = "spark.reconkit.singleLineTables"

# File streams ignore files much older than the newest one. Raise the limit so none are skipped.
_MAX_FILE_AGE = "36500d"


class Inputs:
    """Reader for tables stored as ``<name>.parquet``, ``<name>.csv`` or a ``<name>`` folder.

    A migrated table may instead be stored per system, under ``oracle`` and ``sqlserver``. CSV
    tables without a declared schema are read as strings unless ``infer_types`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | os.PathLike,
        infer_types: bool = False,
    ):
        self.spark = spark
        self.infer_types = infer_types
        self.folder = Location(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        return self._read(self.path_of(name), name)

    def records(self, name: str) -> DataFrame:
        """Read an all-string table, capturing malformed CSV records in ``BAD_RECORD``."""
        path, schema = self.path_of(name), SCHEMAS[name]
        if not self._is_csv(path):
            return self.table(name).withColumn(
                csv_files.BAD_RECORD, lit(None).cast("string")
            )
        df = csv_files.read_records(self.spark, path, self._is_single_line(name))
        require_columns(path, df.columns, schema)
        return df.select(*schema.names, csv_files.BAD_RECORD)

    def of_system(self, system: str, name: str) -> DataFrame:
        """Read one system's copy of a migrated table, without the ``system_name`` column."""
        table_name = f"{system}_trades" if name == "trades" else name
        system_path = self._find(f"{system}/{name}")
        if system_path:
            return self._read(system_path, table_name, "system_name").drop(
                "system_name"
            )
        df = self.table(table_name)
        if name == "trades":
            return df
        return df.filter(col("system_name") == system).drop("system_name")

    def source(self, name: str = "trades") -> DataFrame:
        return self.of_system(SOURCE_SYSTEM, name)

    def target(self, name: str = "trades") -> DataFrame:
        return self.of_system(TARGET_SYSTEM, name)

    def pair(self, name: str = "trades") -> tuple[DataFrame, DataFrame]:
        """Return the source and target DataFrames for a migrated table."""
        return self.source(name), self.target(name)

    def stream(self, name: str, batch_bytes: int) -> DataFrame:
        """Read the table as a file stream with about ``batch_bytes`` per micro-batch."""
        path, schema = self.path_of(name), SCHEMAS[name]
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
        )
        is_csv = self._is_csv(path)
        if is_csv:
            reader = reader.format("csv").schema(
                csv_files.read_text_schema(self.spark, path, schema)
            )
            # Future files cannot be scanned for quoted line breaks, so always enable multiLine.
            reader = reader.options(**csv_files.READ_OPTIONS, multiLine=True)
        else:
            reader = reader.format("parquet").schema(self.table(name).schema)
        if Location(self.spark, path).is_file():
            # Spark can stream a single file only if its path is a glob pattern.
            parent, _, file_name = path.rpartition("/")
            path = f"{parent}/{{{file_name}}}"
        df = reader.load(path)
        return (
            csv_files.cast_to_schema(df, schema) if is_csv else df.select(schema.names)
        )

    def fingerprint(self) -> str:
        """Return a hash of the migrated tables' file paths, sizes and modification times.

        The hash changes when any migrated table or the commodity reference is redelivered.
        """
        names = [
            "commodity_ref",
            *MIGRATED_TABLES,
            *(f"{system}_trades" for system in SYSTEMS),
        ]
        names += [f"{system}/{name}" for system in SYSTEMS for name in MIGRATED_TABLES]
        paths = [path for path in map(self._find, names) if path]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files_df.agg(F.hex(digest)).first()[0]

    def path_of(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            raise FileNotFoundError(
                f"no {name}.parquet or {name}.csv in {self.folder.path}"
            )
        return path

    def _find(self, name: str) -> str | None:
        candidates = (
            self.folder / f"{name}{suffix}" for suffix in (".parquet", ".csv", "")
        )
        return next(
            (candidate.path for candidate in candidates if candidate.exists()), None
        )

    def _is_csv(self, path: str) -> bool:
        if path.endswith((".parquet", ".csv")):
            return path.endswith(".csv")
        file = Location(self.spark, path).first_file()
        return file is not None and ".csv" in file.path.rpartition("/")[2]

    def _read(self, path: str, name: str, *optional: str) -> DataFrame:
        schema = SCHEMAS.get(name)
        optional = (*OPTIONAL_COLUMNS, *optional)
        if not self._is_csv(path):
            return parquet_files.read_parquet(self.spark, path, schema, optional)
        options = {
            "infer_types": self.infer_types,
            "single_line": self._is_single_line(name),
        }
        return csv_files.read_csv(
            self.spark, path, schema, optional=optional, **options
        )

    def _is_single_line(self, name: str) -> bool:
        return name in self.spark.conf.get(SINGLE_LINE_SETTING, "").split(",")
