"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    split,
    struct,
    translate,
    when,
    xxhash64,
)


def text_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is pure ASCII."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    text_hash = xxhash64(text_or_empty(text_col))
    return struct(col(id_col).alias("id"), text_hash.alias("text_hash"))


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    key = document_key(id_col, text_col)
    return docs.select(key.alias("key"), text_or_empty(text_col).alias("text"))


def assign_fold(identifier: Column, num_folds: int) -> Column:
    """Assign a deterministic fold in ``[0, num_folds)`` for train/holdout splits."""
    return crc32(identifier.cast("string").cast("binary")) % num_folds


def quotient(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a non-empty array literal that is a single query plan node regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
