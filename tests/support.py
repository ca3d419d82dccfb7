"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import csv
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from threading import Event, Thread

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reconkit import catalog
from reconkit.operators.skew import LARGE_GROUP_SETTING
from reconkit.schemas import SCHEMAS

# Force small tables through the large-table code paths: shuffle joins and many partitions.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    LARGE_GROUP_SETTING: "3",
}


def write_file(data_dir: Path, table_name: str, rows: list, file_name: str) -> None:
    """Add a Parquet file to a table. Each row is a tuple or a dict that may omit null columns."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{file_name}.parquet"
    )


def write_tables(data_dir: Path, num_files: int = 1, **tables: list) -> str:
    """Write all input tables to ``data_dir``. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        for index in range(num_files):
            write_file(
                data_dir, name, tables.get(name, [])[index::num_files], f"part-{index}"
            )
    return str(data_dir)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(result) -> Counter:
    """Return the rows as an unordered multiset, rounding doubles to ten significant digits."""
    rows = result if isinstance(result, list) else collect_rows(result)
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(result_df, job_name: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match those of the job's reference SQL."""
    actual = result_df.toArrow()
    expected = query(data_dir, catalog.get_reference_queries()[job_name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        unexpected.most_common(5),
        missing.most_common(5),
    )


def read_csv_output(output_dir: str, name: str) -> list[list[list[str]]]:
    """Parse a CSV output with ``csv.reader`` and return each file's records in filename order."""
    contents = []
    for path in sorted(Path(output_dir, name).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            contents.append(list(csv.reader(file)))
    return contents


def session_with(spark, settings: dict[str, str]):
    """Create a session on the same SparkContext, isolating ``settings`` from other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def make_df(spark, rows: list[tuple], schema: str):
    """Create a DataFrame from literal rows, using Arrow so that no Python workers are needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def sorted_column_values(df, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return [value for (value,) in collect_rows(df.select(column).orderBy(column))]


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        # Back off exponentially so that the job eventually finishes, even on a slow machine.
        delays = (0.1 * 1.2**attempt for attempt in count())
        while not stop_event.wait(next(delays)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
