"""Format-independent validation of input columns against a declared schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql.types import StructType

from reconkit.errors import DataCheckError


def require_columns(
    path: str,
    actual_columns: Iterable[str],
    schema: StructType,
    optional: Collection[str] = (),
) -> None:
    """Raise ``DataCheckError`` if a required column is missing.

    Spark would read the column as nulls, which would silently pass comparisons.
    """
    present = {name.lower() for name in (*actual_columns, *optional)}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing:
        raise DataCheckError(f"{path} lacks the columns {', '.join(missing)}")
