"""Null-safe comparisons and conditional label expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, equal_null, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else lit(True)


def all_not_null(*columns: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(col(name).isNotNull() for name in columns)


def differs(left: Column | str, right: Column | str) -> Column:
    """Return true where two values differ, using a null-safe comparison."""
    return ~equal_null(left, right)


def first_matching_label(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def pass_or_fail(passed: Column) -> Column:
    return first_matching_label(PASS=passed, otherwise="FAIL")
