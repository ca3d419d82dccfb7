"""Read Parquet files and folders with a declared schema."""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reconkit.location import Location
from reconkit.sources.columns import require_columns

_MAX_FOOTERS = 200


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read the declared columns in schema order, or all columns if ``schema`` is None."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    _require_footer_columns(df, schema, optional)
    return df if df.columns == schema.names else df.select(schema.names)


def _require_footer_columns(
    df: DataFrame, schema: StructType, optional: Collection[str]
) -> None:
    """Raise if a file is missing a required column. Reads footers without running a Spark job.

    Above ``_MAX_FOOTERS`` files, only an evenly spaced sample is checked, including the first
    and last file.
    """
    spark = df.sparkSession
    # Join the file names in the JVM to avoid one Py4J call per file.
    string_utils = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")
    files = sorted(string_utils.join("\r\n", df._jdf.inputFiles()).splitlines())
    for path in map(unquote, {*files[:: 1 + len(files) // _MAX_FOOTERS], *files[-1:]}):
        file = Location(spark, path)
        if file.size():
            partition_columns = re.findall(r"/([^/=]+)=", path)
            require_columns(
                path,
                [*_read_footer_columns(file), *partition_columns],
                schema,
                optional,
            )


def _read_footer_columns(file: Location) -> list[str]:
    fs, path = file.hadoop()
    reader = getattr(file.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = reader.readFooter(fs.getConf(), path).getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
