"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write outputs also take an ``output_dir`` and execute eagerly. The ``sql`` directory
holds a reference DuckDB query for each job, which the tests use to verify its result.
"""
