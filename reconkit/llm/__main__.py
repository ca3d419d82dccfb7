"""Run one corpus query from the command line, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reconkit.llm import queries
from reconkit.scratch import scratch_scope
from reconkit.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m reconkit.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and "spark" in inspect.signature(query).parameters
        ):
            command = subparsers.add_parser(
                name, help=inspect.getdoc(query).replace("``", "")
            )
            command.add_argument("data_dir", help="the folder of input tables")
            command.add_argument("output_dir", help="a new folder for the result")
            command.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(arguments.query.__name__)
    with scratch_scope():
        arguments.query(spark, arguments.data_dir).write.parquet(arguments.output_dir)


if __name__ == "__main__":
    main()
