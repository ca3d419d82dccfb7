"""Rename report columns to use the source and target system names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reconkit.sources.inputs import SOURCE_SYSTEM, TARGET_SYSTEM

_SYSTEM_OF_SIDE = {"source": SOURCE_SYSTEM, "target": TARGET_SYSTEM}


def with_system_names(df: DataFrame) -> DataFrame:
    """Replace ``source`` and ``target`` in column names with the system names.

    For example, ``source_rows`` becomes ``oracle_rows`` and ``only_in_target`` becomes
    ``only_in_sqlserver``.
    """
    names = [
        "_".join(_SYSTEM_OF_SIDE.get(word, word) for word in name.split("_"))
        for name in df.columns
    ]
    return df.toDF(*names)
