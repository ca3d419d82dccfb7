"""Determine which rows of related tables can be loaded without breaking referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from reconkit.errors import DataCheckError
from reconkit.functions.conditions import all_not_null, first_matching_label
from reconkit.operators.dedupe import deduplicate, find_duplicate_keys
from reconkit.operators.graphs import find_roots
from reconkit.operators.joins import flag_key_exists, semi_join, salted_lookup
from reconkit.operators.shaping import labelled, union_all
from reconkit.operators.validation import count_orphans
from reconkit.scratch import materialize


@dataclass(frozen=True)
class RelatedTable:
    """A table's ``keys`` and its foreign key ``references`` to tables with single-column keys.

    A table may have one self-reference, but cycles between tables are not allowed. Deduplication
    keeps the first row per key, ordered by ``first_by`` and then the remaining columns. A table
    that is not migrated is used only for foreign key lookups.
    """

    name: str
    keys: Sequence[str]
    references: Mapping[str, str] = field(default_factory=dict)
    first_by: str | None = None
    is_migrated: bool = True


def flag_integrity_violations(
    tables: Sequence[RelatedTable], dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return each migrated table with a ``reason`` column: DUPLICATE, ORPHAN, BLOCKED or null."""
    by_name = {table.name: table for table in tables}
    dependencies = {
        table.name: set(table.references.values()) - {table.name} for table in tables
    }
    retained = {name: _with_null_reason(dfs[name]) for name in by_name}
    flagged = {}
    for name in TopologicalSorter(dependencies).static_order():
        table, columns = by_name[name], dfs[name].columns
        if not table.is_migrated:
            retained[name] = retained[name].select(*table.keys, "reason").distinct()
            continue
        order_col = table.first_by or min(
            columns, key=lambda column: column in table.keys
        )
        deduplicated, duplicates, _ = deduplicate(dfs[name], table.keys, order_col)
        retained[name] = _with_null_reason(deduplicated)
        checked = retained[name]
        for fk_col, parent in table.references.items():
            checked = _check_reference(
                checked, fk_col, retained[parent], *by_name[parent].keys
            )
        retained[name] = materialize(checked)
        self_refs = [
            fk_col for fk_col, parent in table.references.items() if parent == name
        ]
        if self_refs:
            retained[name] = materialize(
                _block_descendants(retained[name], *self_refs, *table.keys)
            )
        duplicates = duplicates.select(*columns, lit("DUPLICATE").alias("reason"))
        flagged[name] = retained[name].unionByName(duplicates)
    return flagged


def require_integrity(
    tables: Sequence[RelatedTable], dfs: Mapping[str, DataFrame]
) -> None:
    """Raise ``DataCheckError`` if a migrated table has duplicate keys or orphaned rows."""
    by_name = {table.name: table for table in tables}
    violations = []
    for table in filter(lambda table: table.is_migrated, tables):
        duplicates = find_duplicate_keys(dfs[table.name], table.keys)
        violations.append(
            duplicates.select(lit(f"{table.name} repeats a key").alias("fault"))
        )
        for fk_col, parent in table.references.items():
            counts = count_orphans(
                dfs[table.name], fk_col, dfs[parent], *by_name[parent].keys
            )
            message = lit(f"{table.name}.{fk_col} is not always in {parent}").alias(
                "fault"
            )
            violations.append(counts.filter(col("orphan_rows") > 0).select(message))
    violation_rows = union_all(violations).distinct().collect()
    if violation_rows:
        raise DataCheckError("; ".join(sorted(row.fault for row in violation_rows)))


def build_load_report(
    sources: Mapping[str, DataFrame],
    rejected: Mapping[str, DataFrame],
    loaded: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the source, duplicate, orphan, blocked and loaded row counts for each table."""
    labels = ["SOURCE", "DUPLICATE", "ORPHAN", "BLOCKED", "LOADED"]
    counts = [
        count_if(col("reason") == label).alias(f"{label.lower()}_rows")
        for label in labels
    ]

    def summarize_table(name: str) -> DataFrame:
        parts = [
            sources[name].select(lit("SOURCE").alias("reason")),
            rejected[name].select("reason"),
            loaded[name].select(lit("LOADED").alias("reason")),
        ]
        return labelled(union_all(parts).agg(*counts), table_name=name)

    return union_all(map(summarize_table, sources))


def _with_null_reason(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", lit(None).cast("string"))


def _check_reference(
    df: DataFrame, fk_col: str, parent_df: DataFrame, key: str
) -> DataFrame:
    parent_keys = parent_df.select(
        col(key).alias(fk_col), isnotnull("reason").alias("_parent_held")
    )
    reason = first_matching_label(
        ORPHAN=(col("reason") == "ORPHAN")
        | (all_not_null(fk_col) & isnull("_parent_held")),
        BLOCKED=all_not_null("reason") | col("_parent_held"),
    )
    return (
        salted_lookup(df, parent_keys, [fk_col])
        .withColumn("reason", reason)
        .drop("_parent_held")
    )


def _block_descendants(df: DataFrame, fk_col: str, key: str) -> DataFrame:
    """Mark the descendants of rejected rows in a self-referencing table as BLOCKED."""
    edges = df.filter(isnull("reason") & all_not_null(fk_col, key)).select(key, fk_col)
    rejected = df.filter(all_not_null("reason")).select(col(key).alias("root"))
    blocked = semi_join(find_roots(edges.toDF("node", "parent")), rejected, ["root"])
    flagged = flag_key_exists(
        df, blocked.select(col("node").alias(key)), [key], "_is_blocked"
    )
    reason = coalesce("reason", when(col("_is_blocked"), "BLOCKED"))
    flagged = materialize(flagged.withColumn("reason", reason).drop("_is_blocked"))
    # Rows with a null key are not in the graph, but may still reference a blocked row.
    return _check_reference(flagged, fk_col, flagged, key)
