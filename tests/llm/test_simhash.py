import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reconkit.llm import queries, simhash
from reconkit.llm.bit_slices import (
    to_bit_planes,
    find_pairs_within_radius,
    find_lanes_within_radius,
)
from tests.llm.corpus import LOWER_CASE, documents, edge_case_rows, generate_prose
from tests.support import (
    LARGE_TABLE_SETTINGS,
    row_multiset,
    make_df,
    collect_rows,
    session_with,
)

pytestmark = pytest.mark.concurrent

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    values = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (values >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_components(fingerprints, radius: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = (
        pair
        for pair in pairs
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= radius
    )
    return reference_components(fingerprints, edges)


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprinted = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = near_duplicate_components(
        [fingerprint for _, fingerprint in fingerprinted]
    )
    rows_with_id = sorted(
        (row for row in fingerprinted if row[0] is not None), reverse=True
    )
    min_ids = {components[fingerprint]: doc_id for doc_id, fingerprint in rows_with_id}
    return [
        (doc_id, fingerprint, min_ids.get(components[fingerprint]))
        for doc_id, fingerprint in fingerprinted
    ]


def generate_nearby_fingerprints(count: int, seed: int) -> list[int]:
    """Generate signed fingerprints, each a small Hamming distance from an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 1 << 63]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 9]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return [fingerprint - (1 << 63) for fingerprint in fingerprints]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 40])
def test_bit_sliced_counters_find_exactly_the_pairs_within_radius(radius):
    values = np.array(generate_nearby_fingerprints(300, radius) * 2).view(np.uint64)
    starts, stops = np.random.default_rng(radius).integers(0, 601, (2, 600))
    actual = [
        pair
        for batch in find_pairs_within_radius(values, starts, stops, radius)
        for pair in zip(*batch)
    ]
    indices = np.arange(600)
    within_radius = np.bitwise_count(values[:, None] ^ values) <= radius
    in_range = (starts[:, None] <= indices) & (indices < stops[:, None])
    assert sorted(actual) == list(zip(*np.nonzero(within_radius & in_range)))


def test_block_scan_exits_early_when_all_lanes_exceed_radius():
    first_planes = to_bit_planes(np.zeros(64, np.uint64))[:8]
    all_bits = np.array([UINT64_MASK], np.uint64)
    empty_planes = [np.empty(0, np.uint64)] * 56
    matches, _ = find_lanes_within_radius(
        [*first_planes, *empty_planes], all_bits, np.array([0]), all_bits, 4
    )
    assert len(matches) == 0


@pytest.mark.parametrize(("buckets", "masks"), [(1, 5), (10**5, 15), (10**7, 35)])
def test_four_bit_differences_are_disjoint_from_at_least_one_mask(buckets, masks):
    bucket_masks = simhash.build_bucket_masks(4, buckets)
    rng = random.Random(0)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    )
    assert len(bucket_masks) == masks
    assert all(
        any(not mask & difference for mask in bucket_masks)
        for difference in differences
    )


@pytest.mark.parametrize("tile_rows", [50, simhash.TILE_ROWS])
def test_tiling_preserves_connected_components(spark, tile_rows):
    values = set(generate_nearby_fingerprints(900, 1))
    fingerprints_df = make_df(spark, [(value,) for value in values], "fingerprint long")
    edges = collect_rows(
        simhash.find_spanning_edges(fingerprints_df, tile_rows=tile_rows)
    )
    assert reference_components(values, edges) == near_duplicate_components(values)


def test_edge_case_groups_match_brute_force_and_deduplicate_to_one_row_each(spark):
    rows = [
        (n, f"{generate_prose(n % 5, 400)} edit {n}") for n in range(60)
    ] + edge_case_rows()
    docs = documents(session_with(spark, LARGE_TABLE_SETTINGS), rows)
    expected = brute_force(rows)
    actual = collect_rows(simhash.find_near_duplicate_groups(docs))
    assert row_multiset(
        [(n, value & UINT64_MASK, min_id) for n, value, min_id in actual]
    ) == row_multiset(expected)
    deduplicated = row_multiset(simhash.drop_near_duplicates(docs))
    assert not deduplicated - row_multiset(docs)
    assert {row[0] for row in deduplicated} == {min_id for _, _, min_id in expected}
    components = near_duplicate_components(
        [fingerprint for _, fingerprint, _ in expected]
    )
    assert deduplicated.total() == len(set(components.values())) < 30


def test_drop_near_duplicates_shuffles_text_once(spark, data_dirs):
    docs = session_with(spark, LARGE_TABLE_SETTINGS).read.parquet(
        f"{data_dirs['small']}/documents.parquet"
    )
    plan = (
        simhash.drop_near_duplicates(docs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dirs):
    docs = spark.read.parquet(f"{data_dirs['small']}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [
        (n, f"{value:016x}", min_id)
        for n, value, min_id in brute_force(collect_rows(docs))
    ]
    assert row_multiset(
        queries.near_duplicates(spark, data_dirs["small"])
    ) == row_multiset(expected)
