"""A versioned Parquet table with atomic commits."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from reconkit.location import Location

COMMIT_FILE = "_commit.json"
_VERSION_NAME = re.compile(r"v\d{8}")
_PARTITION_COLUMN = "segment"


def save(
    df: DataFrame,
    folder: Location,
    file_format: str,
    divide_by: Column | None,
    **options: str,
) -> None:
    """Write ``df`` to a new folder, partitioned by ``divide_by`` if given."""
    if divide_by is None:
        writer = df.write
    else:
        writer = df.withColumn(_PARTITION_COLUMN, divide_by).write.partitionBy(
            _PARTITION_COLUMN
        )
    writer.save(folder.path, file_format, **options)


def list_partitions(folder: Location) -> dict[str, Location]:
    names = [
        name for name in folder.children() if name.startswith(f"{_PARTITION_COLUMN}=")
    ]
    return {name.partition("=")[2]: folder / name for name in names}


class StoredTable:
    """A table stored as numbered version folders. The latest one with a commit file is current.

    Each write creates a new version folder and adds the commit file last, so a failed job leaves
    the previous version current and a job can safely read the table it is replacing. Existing
    files are never overwritten or deleted. Concurrent writers are not supported.
    """

    def __init__(self, location: Location):
        self.location = location

    @property
    def exists(self) -> bool:
        return bool(self._commit)

    @property
    def notes(self) -> Mapping[str, Any]:
        """Custom metadata stored with the current commit, such as the writer's progress."""
        return self._commit.get("notes", {})

    @property
    def version(self) -> str:
        """The name of the current version."""
        return self._commit["version"]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._commit["schema"])

    @property
    def segments(self) -> list[str]:
        """The current version's data folders, oldest first and relative to the table root."""
        return self._commit.get("segments", [])

    @property
    def folders(self) -> list[str]:
        return [(self.location / name).path for name in self.segments]

    def superseded_folders(self) -> list[str]:
        """Return superseded and orphaned folders, which a retention policy may delete."""
        old_versions = [
            name for name in self._all_versions() if self.exists and name < self.version
        ]
        candidates = []
        for version in old_versions:
            partitions = self._divisions(version)
            has_active_partitions = any(name in self.segments for name in partitions)
            candidates += partitions if has_active_partitions else [version]
        return [
            (self.location / name).path
            for name in candidates
            if name not in self.segments
        ]

    def read(self) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"{self.location.path} holds no complete version")
        return self._scan(self._commit)

    def replace(
        self,
        df: DataFrame,
        *,
        divide_by: Column | None = None,
        notes: Mapping[str, Any] | None = None,
        keep: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and read back the new version.

        Writes one segment, or one per value of ``divide_by``. ``keep`` lists existing segments to
        retain. ``check`` validates the new version before the commit and may still add to
        ``notes``; if it raises, the table is unchanged.
        """
        version = self._new_version()
        save(df, self.location / version, "parquet", divide_by)
        partitions = [] if divide_by is None else self._divisions(version)
        segments = [*keep, *(partitions or [version])]
        return self._put_in_force(version, segments, df.schema, notes, check)

    def adopt(
        self,
        staging: Location | None,
        schema: StructType,
        *,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Like ``replace``, but moves in a ``staging`` folder. None commits an empty version."""
        version = self._new_version()
        if staging is not None:
            staging.move_to(self.location / version)
        return self._put_in_force(version, [version] if staging else [], schema, notes)

    def _new_version(self) -> str:
        return f"v{next(self._unused_numbers):08d}"

    def _put_in_force(
        self,
        version: str,
        segments: list[str],
        schema: StructType,
        notes: Mapping[str, Any] | None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        commit = {
            "version": version,
            "segments": segments,
            "schema": schema.jsonValue(),
        }
        written_df = self._scan(commit)
        if check is not None:
            check(written_df)
        commit["notes"] = dict(notes or {})
        (self.location / version / COMMIT_FILE).create_json(commit)
        self._commit = commit
        return written_df

    @cached_property
    def _commit(self) -> dict[str, Any]:
        for name in reversed(self._all_versions()):
            commit_file = self.location / name / COMMIT_FILE
            if commit_file.exists():
                return commit_file.read_json()
        return {}

    @cached_property
    def _unused_numbers(self) -> Iterator[int]:
        return count(
            1 + max((int(name[1:]) for name in self._all_versions()), default=0)
        )

    def _all_versions(self) -> list[str]:
        return [
            name for name in self.location.children() if _VERSION_NAME.fullmatch(name)
        ]

    def _divisions(self, version: str) -> list[str]:
        names = (self.location / version).children()
        return [
            f"{version}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _scan(self, commit: Mapping[str, Any]) -> DataFrame:
        folders = [(self.location / name).path for name in commit["segments"]]
        schema = StructType.fromJson(commit["schema"])
        return self.location.spark.read.load(folders, "parquet", schema)
