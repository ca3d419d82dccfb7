"""A Parquet streaming sink with exactly-once upserts that avoid rewriting the table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from reconkit.errors import DataCheckError
from reconkit.operators.joins import salted_lookup
from reconkit.scratch import materialize
from reconkit.sources import file_ranges
from reconkit.sources.stored_table import StoredTable

LAYERS_PER_MERGE = 8


class UpsertTable:
    """A merge-on-read table to which each micro-batch adds a layer of files.

    A layer's rows supersede all earlier rows with the same key. Without keys, the table is
    append-only. The batch ID is committed with its layer, so replaying a batch is a no-op. Eight
    layers with the same batch count are compacted into one, so both the layer count and write
    amplification grow only logarithmically.

    If ``indexed_by`` names an integer ID column, compacted layers are range-partitioned by it and
    each file's ID range is committed with the layer. A lookup by ID then scans the last few batches
    and prunes older files whose range contains none of the requested IDs.
    """

    def __init__(
        self,
        stored: StoredTable,
        schema: StructType | str,
        keys: Sequence[str] = (),
        indexed_by: str | None = None,
    ):
        self.stored = stored
        self.spark = stored.location.spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.indexed_by = indexed_by

    @staticmethod
    def lies_in(stored: StoredTable) -> bool:
        return "layers" in stored.notes

    @classmethod
    def open(cls, stored: StoredTable) -> UpsertTable:
        """Open an existing table for reading, whether or not its stream is still running."""
        return cls(
            stored,
            stored.read().drop("_batch", "_deleted").schema,
            stored.notes["keys"],
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. A restart can replay only the last one."""
        if not self._layers:
            return False
        last_batch_id = self._layers[-1]["last_batch"]
        if batch_id < last_batch_id:
            raise DataCheckError(
                f"{self.stored.location.path} is ahead of its stream's checkpoint"
            )
        return batch_id == last_batch_id

    def write(
        self, df: DataFrame, batch_id: int, deleted: Column | None = None
    ) -> None:
        """Write a batch. Rows where ``deleted`` is true become tombstones for their keys."""
        if self.has_batch(batch_id):
            return
        layer_df = df.select(
            *self.schema.names,
            lit(batch_id).cast("long").alias("_batch"),
            lit(False if deleted is None else deleted).alias("_deleted"),
        )
        self._add_layer(layer_df, len(self._layers), batch_id, batches=1)
        while self._is_due_for_merge():
            self._merge_newest_layers(batch_id)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the distinct keys given in ``among``."""
        if not self.stored.exists:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.stored.read() if among is None else self._among(among)
        return self._visible(self._newest(df))

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows written by the latest batch, whether in this run or before a restart."""
        last_layer_df = self._scan(self.stored.folders[-1:])
        return self._visible(last_layer_df.filter(col("_batch") == batch_id))

    def written_before(self, batch_id: int, among: DataFrame) -> DataFrame:
        """Return rows matching ``among`` from earlier batches of an append-only table."""
        if self._batches_from(0) == 1:
            return self.written_in(batch_id).limit(0)
        return self._visible(self._among(among).filter(col("_batch") < batch_id))

    @property
    def _layers(self) -> list[dict[str, Any]]:
        return self.stored.notes.get("layers", [])

    def _batches_from(self, base_index: int) -> int:
        return sum(layer["batches"] for layer in self._layers[base_index:])

    def _is_due_for_merge(self) -> bool:
        recent = self._layers[-LAYERS_PER_MERGE:]
        return (
            len(recent) == LAYERS_PER_MERGE
            and recent[0]["batches"] <= recent[-1]["batches"]
        )

    def _merge_newest_layers(self, last_batch_id: int) -> None:
        base_index = len(self._layers) - LAYERS_PER_MERGE
        layers_df = self._scan(self.stored.folders[base_index:])
        compacted_df = self._newest(layers_df, base_index)
        if base_index == 0:
            compacted_df = compacted_df.filter(~col("_deleted"))
        if self.indexed_by:
            compacted_df = file_ranges.range_partition_by_id(
                compacted_df, self.indexed_by, layers_df.count()
            )
        self._add_layer(
            compacted_df, base_index, last_batch_id, self._batches_from(base_index)
        )

    def _add_layer(
        self, df: DataFrame, layer_index: int, last_batch_id: int, batches: int
    ) -> None:
        layer = {"last_batch": last_batch_id, "batches": batches}
        prev_batch_id = (
            self._layers[layer_index - 1]["last_batch"] if layer_index else None
        )

        def record_id_ranges(table_df: DataFrame) -> None:
            if self.indexed_by and batches > 1:
                layer_df = (
                    table_df
                    if prev_batch_id is None
                    else table_df.filter(col("_batch") > prev_batch_id)
                )
                layer["ranges"] = file_ranges.collect_id_ranges(
                    layer_df, self.indexed_by
                )

        metadata = {"keys": self.keys, "layers": [*self._layers[:layer_index], layer]}
        segments = self.stored.segments[:layer_index]
        self.stored.replace(df, keep=segments, notes=metadata, check=record_id_ranges)

    def _among(self, keys_df: DataFrame) -> DataFrame:
        """Return all stored rows with a key in ``keys_df``, including superseded rows."""
        keys_df = materialize(keys_df)
        folders = []
        ranges = {}
        for layer, folder in zip(self._layers, self.stored.folders):
            if self.indexed_by and "ranges" in layer:
                ranges |= {
                    f"{folder}/{name}": bounds
                    for name, bounds in layer["ranges"].items()
                }
            else:
                folders.append(folder)
        files = (
            file_ranges.prune_files(keys_df, self.indexed_by, ranges) if ranges else []
        )
        df = self._scan([*folders, *files])
        return salted_lookup(
            df, keys_df, keys_df.columns, "left_semi", match_nulls=True
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, "parquet", self.stored.schema)

    def _newest(self, df: DataFrame, base_index: int = 0) -> DataFrame:
        """Drop superseded rows without aggregating the base layer, which is the largest."""
        if base_index == len(self._layers) - 1 or not self.keys:
            return df
        latest_batches_df = (
            df.filter(col("_batch") > self._layers[base_index]["last_batch"])
            .groupBy(*self.keys)
            .agg(F.max("_batch").alias("_newest"))
        )
        is_latest = col("_batch") == coalesce("_newest", "_batch")
        joined_df = salted_lookup(df, latest_batches_df, self.keys, match_nulls=True)
        return joined_df.filter(is_latest).drop("_newest")

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("_deleted")).select(self.schema.names)
