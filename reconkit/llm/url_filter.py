"""URL filtering by explicit rules, falling back to a tree of path templates per host.

The tree is built level by level from labelled page counts. Numbers, identifiers and low-support
segments become wildcards. Branches whose bad-page rate does not differ significantly from their
siblings' are merged into the wildcard, and significant branches are merged with siblings in the
same rate band; merging branches also merges their subtrees. A template is rejected if its smoothed
bad-page rate reaches a threshold. The rate is smoothed towards that of the host's other pages,
which is in turn smoothed towards the crawl-wide rate.

Paths may have any depth: each iteration advances every node directly to its next split level.
Iterations use aggregations and salted joins, so no host has to fit into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    repeat,
    sha2,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from reconkit.llm.columns import ascii_lower, text_or_empty
from reconkit.operators.joins import salted_lookup
from reconkit.scratch import materialize, materialize_split

WILDCARD = "*"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Runs of eight or more hexadecimal characters and dashes with at least one digit, such as UUIDs.
_IDENTIFIER_PATTERN = (
    r"(?<![0-9A-Za-z-])(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{8,}+(?![A-Za-z])"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_RATE_BANDS = 5


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    # Segments that occur in fewer pages than this become wildcards.
    min_support: int = 5
    # The z-score against its siblings that a branch must exceed to remain separate.
    significance: float = 3.0
    # Weight of the prior (the parent level's rate), as a pseudo-count of labelled pages.
    smoothing: float = 2.0
    reject_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``is_bad`` labels the pages, with null for unknown. The longest matching rule sets the verdict,
    with ties broken by rule order; if none matches, the template is used. A null URL, or one
    without ``://``, has an empty host and path. Without any labels no template is rejected. Rows
    are not deduplicated, and other columns are not read.
    """
    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    urls = pages.select(id_col, ascii_lower(host), path, is_bad.cast("boolean"))
    urls = urls.toDF("id", "host", "path", "is_bad")
    urls = materialize(urls.withColumn("shape", normalise_path(col("path"))))
    scored_urls = salted_lookup(urls, fit_templates(urls, settings), ["host", "shape"])
    template_verdict = when(col("purity") >= settings.reject_purity, "block").otherwise(
        "allow"
    )
    return scored_urls.withColumn("rule", _match_longest_rule(rules)).select(
        col("id").alias(id_col),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def normalise_path(path: Column) -> Column:
    """Replace each number and identifier in the path with ``{n}``."""
    return regexp_replace(path, f"{_IDENTIFIER_PATTERN}|[0-9]++", "{n}")


def fit_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a ``template`` and ``purity`` per ``host`` and ``shape`` from the ``is_bad`` labels."""
    shapes = urls.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    frontier = materialize(shapes.withColumns({"template": lit(""), "depth": lit(0)}))
    overall_rate = (
        frontier.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0
    )
    remaining_levels = size(split("shape", "/")) - 1 - col("depth")
    finished_parts = []
    while not frontier.isEmpty():
        splits = _find_next_splits(frontier, settings)
        if splits.isEmpty():
            break
        can_split = col("segment").isNotNull() & (remaining_levels > 0)
        parts = materialize_split(_extend_templates(frontier, splits), can_split)
        frontier, finished = (part.drop("segment") for part in parts)
        finished_parts.append(finished)
    shapes = reduce(lambda acc, df: acc.unionByName(df), finished_parts, frontier)
    shapes = shapes.withColumn("template", _append_wildcards(remaining_levels)).drop(
        "depth"
    )

    def smooth_rate(
        num_bad: Column, num_labelled: Column, prior: Column | float
    ) -> Column:
        return (num_bad + settings.smoothing * prior) / (
            num_labelled + settings.smoothing
        )

    num_bad = col("bad")
    num_labelled = col("labelled")
    host_prior = smooth_rate(
        col("all.bad") - num_bad, col("all.labelled") - num_labelled, overall_rate
    )
    hosts = _sum_counts(shapes, "host").select(
        "host", struct("bad", "labelled").alias("all")
    )
    purities = salted_lookup(
        _sum_counts(shapes, "host", "template"), hosts, ["host"]
    ).select(
        "host",
        "template",
        smooth_rate(num_bad, num_labelled, host_prior).alias("purity"),
    )
    return salted_lookup(shapes.drop(*_COUNT_COLUMNS), purities, ["host", "template"])


def _find_next_splits(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each significant ``segment`` at the first ``level`` below a ``node`` that has any.

    All of a node's shapes share wildcards down to that level, so all levels are tested at once.
    """
    split_keys = ["node", "level"]
    segments = posexplode(split("shape", "/")).alias("level", "segment")
    exploded = shapes.withColumn("node", _node_key()).select(
        "node", "depth", *_COUNT_COLUMNS, segments
    )
    children = _sum_counts(
        exploded.filter(col("level") > col("depth")), *split_keys, "segment"
    )
    parents = _sum_counts(children, *split_keys).select(
        *split_keys, struct("labelled", "bad").alias("parent")
    )
    candidates = children.filter(col("pages") >= settings.min_support)
    splits = salted_lookup(candidates, parents, split_keys).filter(
        _is_significant_branch(settings.significance)
    )
    band = least(
        floor(_RATE_BANDS * try_divide("bad", "labelled")), lit(_RATE_BANDS - 1)
    )
    splits = materialize(splits.select(*split_keys, "segment", band.alias("band")))
    min_levels = splits.groupBy("node").agg(F.min("level").alias("level"))
    return materialize(salted_lookup(splits, min_levels, split_keys, "left_semi"))


def _extend_templates(shapes: DataFrame, splits: DataFrame) -> DataFrame:
    """Extend each shape's ``template`` with the branch for its ``segment`` at the split, if any."""
    min_segment = F.min("segment")
    num_segments = count("*")
    name = when(num_segments == 1, min_segment).otherwise(
        format_string("{%s,+%d}", min_segment, num_segments - 1)
    )
    branch_names = splits.groupBy("node", "band").agg(name.alias("branch"))
    branches = salted_lookup(splits, branch_names, ["node", "band"]).drop(
        "band", "level"
    )
    split_levels = splits.select("node", "level").distinct()
    with_splits = salted_lookup(
        shapes.withColumn("node", _node_key()), split_levels, ["node"]
    )
    with_splits = with_splits.withColumn("segment", get(split("shape", "/"), "level"))
    level = col("level")
    depth = col("depth")
    reaches_split = col("segment").isNotNull()
    next_segment = coalesce("branch", lit(WILDCARD))
    extended = concat_ws("/", _append_wildcards(level - depth - 1), next_segment)
    return (
        salted_lookup(with_splits, branches, ["node", "segment"])
        .withColumn(
            "template", when(reaches_split, extended).otherwise(col("template"))
        )
        .withColumn("depth", when(reaches_split, level).otherwise(depth))
        .drop("node", "level", "branch")
    )


def _node_key() -> Column:
    """Hash the host and template into a key short enough to repeat on every segment row."""
    return sha2(concat("host", "template"), 256)


def _append_wildcards(levels: Column) -> Column:
    return concat("template", repeat(lit(f"/{WILDCARD}"), levels))


def _is_significant_branch(z_threshold: float) -> Column:
    """Compare a branch's bad-page rate with its siblings' using a two-proportion z-test."""
    num_labelled = col("labelled")
    parent_labelled = col("parent.labelled")
    pooled_rate = try_divide("parent.bad", parent_labelled)
    variance = (
        num_labelled
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - try_divide(num_labelled, parent_labelled))
    )
    deviation = F.abs(col("bad") - num_labelled * pooled_rate)
    return (variance > 0) & (deviation > z_threshold * sqrt(variance))


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    path = col("path")
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
