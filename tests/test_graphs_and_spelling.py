"""Tests for root lookup, connected components and fuzzy matching against brute-force results."""

import random
from functools import cache
from itertools import combinations, pairwise

import pytest

from reconkit.operators.graphs import connected_components, find_roots
from reconkit.operators.spelling import find_nearest_names, build_one_edit_edges
from tests.support import row_multiset, make_df, collect_rows


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    return min(
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
    )


def reference_components(edges) -> dict:
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            component = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(component, component))
    return {node: min(component) for node, component in component_by_node.items()}


def misspell(rng: random.Random, name: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(name))
        insertion = rng.choice(["", "a", "\U0001d400"])
        name = name[:position] + insertion + name[position + rng.randint(0, 1) :]
    return name


def test_find_roots_handles_deep_chains_branches_and_cycles(spark):
    rng, nodes = random.Random(0), list(range(1500))
    rng.shuffle(nodes)
    parents = dict(pairwise(nodes[:700]))
    parents |= dict(pairwise([*nodes[700:1000], nodes[900]]))
    parents |= {node: rng.choice(nodes) for node in nodes[1000:]} | {-1: -1}

    def trace_to_root(node: int) -> tuple:
        ancestor, depth = node, 0
        while ancestor in parents and depth <= len(parents):
            ancestor, depth = parents[ancestor], depth + 1
        return (node, None, None) if ancestor in parents else (node, ancestor, depth)

    edges_df = make_df(spark, list(parents.items()), "node int, parent int")
    assert row_multiset(find_roots(edges_df)) == row_multiset(
        [trace_to_root(node) for node in parents]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng, path = random.Random(0), list(range(400))
    rng.shuffle(path)
    edges = [*pairwise(path), *((699, leaf) for leaf in range(400, 699)), (-1, -1)]
    edges += [(rng.randint(700, 999), rng.randint(700, 999)) for _ in range(150)]
    actual_df = connected_components(make_df(spark, edges, "node int, neighbour int"))
    assert row_multiset(actual_df) == row_multiset(
        list(reference_components(edges).items())
    )


def test_one_edit_edges_yield_same_components_as_all_pairs_comparison(spark):
    rng = random.Random(0)
    base_names = [
        "".join(rng.choices("abc", k=length)) for length in [*range(1, 14), 70]
    ]
    names = [
        misspell(rng, rng.choice(base_names), rng.randint(0, 2)) for _ in range(300)
    ]
    counterparties = [
        (code, rng.choice(["XA", "XB", None]), name) for code, name in enumerate(names)
    ]
    expected_edges = [
        (left[0], right[0])
        for left, right in combinations(
            [row for row in counterparties if row[1] and row[2]], 2
        )
        if left[1] == right[1] and edit_distance(left[2], right[2]) <= 1
    ]
    df = make_df(spark, counterparties, "code int, country string, name string")
    actual_edges = collect_rows(build_one_edit_edges(df, "code", "country", "name"))
    assert reference_components(actual_edges) == reference_components(expected_edges)


def test_duplicate_names_yield_at_most_one_edge_per_row(spark):
    df = make_df(
        spark,
        [(code, "XA", "SAME") for code in range(1000)],
        "c int, b string, n string",
    )
    assert build_one_edit_edges(df, "c", "b", "n").count() <= 1000


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_nearest_names_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    names = {code: "".join(rng.choices("abc", k=code % 10)) for code in range(30)}
    spellings = {
        misspell(rng, rng.choice(names), rng.randint(0, 4)) for _ in range(400)
    }
    expected = []
    for spelling in spellings:
        distance, code = min(
            (edit_distance(spelling, name), code) for code, name in names.items()
        )
        if distance <= max_edits:
            expected.append((spelling, code, distance))
    actual_df = find_nearest_names(
        make_df(spark, [(spelling,) for spelling in spellings], "spelling string"),
        make_df(spark, list(names.items()), "code int, name string"),
        max_edits,
    )
    assert row_multiset(actual_df) == row_multiset(expected)
