"""Publish and read a job's named outputs."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from reconkit.background import background_actions
from reconkit.location import Location
from reconkit.operators.shaping import union_all
from reconkit.scratch import new_scratch_path
from reconkit.sources.csv_outputs import (
    read_folder,
    publish_folder,
    write_folder,
    write_metrics_folder,
)
from reconkit.sources.stored_table import (
    COMMIT_FILE,
    StoredTable,
    list_partitions,
    save,
)
from reconkit.sources.upsert_table import UpsertTable

LOG = logging.getLogger(__name__)

_FILE_SINK_LOG = "_spark_metadata"
_PENDING = "_pending"
_REPLACED = "_replaced"


class Outputs:
    """A job's outputs. Each is a CSV folder or a ``StoredTable`` and is fully replaced on rerun.

    ``output_dir`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | os.PathLike | None = None
    ):
        self.folder = (
            Location(spark, output_dir)
            if output_dir
            else new_scratch_path(spark, "output")
        )

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.folder / name)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a batch, streaming or multipart output."""
        table = self.table(name)
        if "schema" in self._csv_commit(name):
            return self.read_csv(name)
        if table.exists:
            return (
                UpsertTable.open(table).read()
                if UpsertTable.lies_in(table)
                else table.read()
            )
        if (table.location / _FILE_SINK_LOG).exists():
            return self.folder.spark.read.parquet(table.location.path)
        part_dfs = [self.table(f"{name}/{part}").read() for part in self.parts(name)]
        if not part_dfs:
            raise FileNotFoundError(f"{table.location.path} holds no complete output")
        return union_all(part_dfs)

    def read_csv(self, name: str, prefix: str = "") -> DataFrame:
        return read_folder(self.folder / name, prefix)

    def row_count(self, name: str) -> int:
        """Return the row count recorded when a CSV output was written."""
        return self._csv_commit(name)["row_count"]

    def parts(self, name: str) -> list[str]:
        """Return the names of the committed parts of a multipart output."""
        children = (self.folder / name).children()
        return [child for child in children if self.table(f"{name}/{child}").exists]

    def superseded_folders(self, name: str) -> list[str]:
        """Return paths of an output's previous versions, which a retention policy may delete."""
        archive = self._archive(name)
        archived_paths = [(archive / version).path for version in archive.children()]
        return [*archived_paths, *self.table(name).superseded_folders()]

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        prefix: Column | None = None,
    ) -> DataFrame:
        """Publish a DataFrame of any size as CSV files in the folder ``name`` and read it back.

        ``check`` validates the staged rows before publishing; if it raises, the existing output is
        unchanged. A file name ``prefix`` lets ``read_csv`` read a subset without a full scan.
        """
        with self._publishing(name) as staging:
            write_folder(staging, df, prefix)
            if check is not None:
                check(read_folder(staging))
        return self.read_csv(name)

    def write_csv_set(
        self,
        name: str,
        tables: Mapping[str, DataFrame],
        check: Callable[[Mapping[str, DataFrame]], None] | None = None,
    ) -> dict[str, DataFrame]:
        """Like ``write_csv``, but publishes several tables atomically as ``name/<table>``."""
        with self._publishing(name) as staging:
            with background_actions(self.folder.spark) as submit:
                for table, df in tables.items():
                    submit(write_folder, staging / table, df)
            if check is not None:
                check({table: read_folder(staging / table) for table in tables})
            (staging / COMMIT_FILE).create_json({"tables": list(tables)})
        return {table: self.read_csv(f"{name}/{table}") for table in tables}

    def write_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Publish a small, fixed-size report as a single CSV file and log its rows.

        The file is named after its folder, as in ``summary/summary.csv``.
        """
        with self._publishing(name) as staging:
            write_folder(staging, report_df.coalesce(1))
            staging.first_file().move_to(staging / _report_file(name))
        written_df = self.read_csv(name)
        if LOG.isEnabledFor(logging.INFO):
            for row in written_df.collect():
                LOG.info("%s: %s", name, row.asDict())
        return written_df

    def write_metrics(self, name: str, **metrics: int) -> None:
        """Publish precomputed counts as a report with ``metric`` and ``value`` columns."""
        with self._publishing(name) as staging:
            write_metrics_folder(staging, _report_file(name), metrics)
        LOG.info("%s: %s", name, metrics)

    @contextmanager
    def divided(
        self, df: DataFrame, partition_by: Column
    ) -> Iterator[dict[str, Location]]:
        """Write ``df`` in one pass and yield its partition folders for ``StoredTable.adopt``."""
        with self._pending() as staging:
            save(df, staging, "parquet", partition_by)
            yield list_partitions(staging)

    def mark(self, names: Sequence[str], label: str) -> None:
        """Add a marker file to each named CSV output. Replacing an output clears its markers."""
        for name in names:
            if not self._marker(name, label).exists():
                self._marker(name, label).create_json({"label": label})

    def are_marked(self, names: Sequence[str], label: str) -> bool:
        return all(self._marker(name, label).exists() for name in names)

    def _marker(self, name: str, label: str) -> Location:
        return self.folder / name / f"_mark_{label}.json"

    def _archive(self, name: str) -> Location:
        """Return the archive path for a CSV output's previous versions, under a sibling folder."""
        parent, separator, base_name = name.rpartition("/")
        return self.folder / f"{parent}{separator}{_REPLACED}/{base_name}"

    def _csv_commit(self, name: str) -> dict:
        commit_file = self.folder / name / COMMIT_FILE
        return commit_file.read_json() if commit_file.exists() else {}

    @contextmanager
    def _publishing(self, name: str) -> Iterator[Location]:
        with self._pending() as staging:
            yield staging
            publish_folder(staging, self.folder / name, self._archive(name))
        LOG.info("wrote %s to %s", name, (self.folder / name).path)

    @contextmanager
    def _pending(self) -> Iterator[Location]:
        """Yield a unique staging path under the output folder and delete it on exit."""
        staging = self.folder / _PENDING / uuid.uuid4().hex
        try:
            yield staging
        finally:
            staging.delete()


def _report_file(name: str) -> str:
    return f"{name.rpartition('/')[2]}.csv"
