"""DataFrame reshaping helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def labelled(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each input of a union."""
    return df.select(*[lit(label).alias(name) for name, label in labels.items()], "*")


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return a ``metric``/``value`` report with the row count of each named table."""
    return union_all(
        labelled(df.agg(count("*").alias("value")), metric=metric)
        for metric, df in tables.items()
    )


def create_metrics_report(spark: SparkSession, **metrics: int) -> DataFrame:
    """Build a ``metric``/``value`` report from precomputed counts."""
    columns = [
        lit(value).cast("long").alias(metric) for metric, value in metrics.items()
    ]
    return unpivot_metrics(spark.range(1, numPartitions=1).select(columns))


def unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Unpivot a single row of metrics into a ``metric``/``value`` report."""
    return metrics_df.unpivot([], metrics_df.columns, "metric", "value")


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it, regardless
    of cost. A generator blocks this, so the value is passed through a single-element explode.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
