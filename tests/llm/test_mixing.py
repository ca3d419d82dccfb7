import heapq
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from reconkit.llm import mixing, queries
from tests.llm.corpus import documents, edge_case_rows
from tests.support import (
    LARGE_TABLE_SETTINGS,
    row_multiset,
    collect_rows,
    session_with,
    sorted_column_values,
)

pytestmark = pytest.mark.concurrent

SCHEMA = "doc_id long, text string, source string"


def corpus(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, "text", source) for n, source in enumerate(sources)], SCHEMA
    )


def max_lag(schedule: list, weights: dict) -> float:
    total_weight = sum(weights.values())
    counts = Counter()
    lags = []
    for num_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        lags += [
            abs(counts[name] - num_slots * weight / total_weight)
            for name, weight in weights.items()
        ]
    return max(lags)


def reference_schedule(sizes: dict, weights: dict) -> list[tuple]:
    """Return (source, block, release, deadline, slot) per block, using a single priority queue."""
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    total_weight = sum(exact_weights.values())
    pending = []
    for source, size in sizes.items():
        period = total_weight / exact_weights[source]
        for n in range(size + 1):
            pending.append(
                (
                    math.floor(n * period),
                    math.ceil((n + 1) * period),
                    period,
                    size,
                    source,
                    n,
                )
            )
    pending.sort(reverse=True)
    slot, ready_queue, schedule = 0, [], []
    while pending or ready_queue:
        slot = slot if ready_queue else pending[-1][0]
        while pending and pending[-1][0] <= slot:
            release, *priority = pending.pop()
            heapq.heappush(ready_queue, (*priority, release))
        deadline, _, size, source, n, release = heapq.heappop(ready_queue)
        schedule += [(source, n, release, deadline, slot)] if n < size else []
        slot += 1
    return schedule


@pytest.mark.parametrize("shares", [[1], [1, 1, 1], [12, *[1] * 9], [7, 5, 3, 2, 31]])
def test_source_lag_stays_below_one_block(spark, shares):
    weights = {f"s{n}": share for n, share in enumerate(shares)}
    rows = (
        mixing.schedule_mixture(corpus(spark, **weights), weights, 1)
        .orderBy("slot")
        .collect()
    )
    assert [row.slot for row in rows] == list(range(sum(shares)))
    assert max_lag([row.source for row in rows], weights) < 1


@pytest.mark.parametrize("exponent", [1, 0.7, -4])
def test_slots_match_single_queue_reference(spark, exponent):
    rng = random.Random(1)
    sizes = {f"s{n}": rng.choice([1, 2, 3, rng.randint(4, 90)]) for n in range(150)} | {
        "a": 900
    }
    weights = {source: size**exponent for source, size in sizes.items()}
    scheduled_df = mixing.schedule_mixture(
        corpus(session_with(spark, LARGE_TABLE_SETTINGS), **sizes), weights, 1
    )
    actual = collect_rows(
        scheduled_df.select("source", "block", "release", "deadline", "slot")
    )
    assert sorted(actual) == sorted(reference_schedule(sizes, weights))
    assert all(release <= slot < deadline for *_, release, deadline, slot in actual)


def test_blocks_are_scheduled_between_release_and_deadline_until_source_is_exhausted(
    spark,
):
    weights = {"web": 0.5, "books": 0.3, "code": 0.2}
    rows = mixing.schedule_mixture(
        corpus(spark, web=900, books=180, code=300), weights, 3
    ).collect()
    assert all(row.release <= row.slot < row.deadline for row in rows)
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected] == list(range(603))
    assert Counter(row.source for row in selected) == {
        "web": 303,
        "books": 180,
        "code": 120,
    }
    assert max_lag([row.source for row in selected[::3]], weights) < 1


def test_exhausted_minor_source_truncates_only_zero_tolerance_mixture(spark):
    docs = corpus(spark, web=500, stray=1)
    weights = {"web": 99, "stray": 1}
    assert mixing.mix(docs, weights, 1).count() == 501
    assert mixing.mix(docs, weights, 1, tolerated_shortfall=0).count() < 200


def test_order_is_independent_of_partitioning(spark):
    def get_mixed_doc_ids(num_partitions: int) -> list[tuple]:
        session = session_with(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        )
        return collect_rows(
            mixing.mix(corpus(session, a=90, b=60), {"a": 1, "b": 2}).select("doc_id")
        )

    assert get_mixed_doc_ids(2) == get_mixed_doc_ids(13)


def test_edge_case_rows_get_positions_and_zero_weight_sources_are_excluded(spark):
    rows = [
        (*row, source) for row in edge_case_rows() for source in (None, "a", "unwanted")
    ]
    docs = documents(spark, rows, SCHEMA)
    weights = {None: 1, "a": 1, "unwanted": 0}
    scheduled_df = mixing.schedule_mixture(docs, weights, 1)
    is_excluded = "source <=> 'unwanted'"
    assert sorted_column_values(scheduled_df.filter("selected"), "position") == list(
        range(2 * len(edge_case_rows()))
    )
    assert set(
        collect_rows(scheduled_df.filter(is_excluded).select("slot", "selected"))
    ) == {(None, False)}
    assert row_multiset(mixing.mix(docs, weights, 1)) == row_multiset(
        docs.filter(f"NOT {is_excluded}")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.schedule_mixture(
            corpus(spark), mixing.compute_tempered_weights(corpus(spark))
        ).collect()
        == []
    )


@pytest.mark.parametrize("weight", [-1, math.inf, math.nan, 1e-30])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError):
        mixing.schedule_mixture(corpus(spark, a=1, b=1), {"a": weight, "b": 2})


def test_mixes_many_small_sources(spark):
    docs = corpus(spark, web=2000, **{f"blog{n}": 1 for n in range(2000)})
    weights = mixing.compute_tempered_weights(docs, exponent=1)
    assert dict(collect_rows(weights)) == {
        "web": 2000,
        **{f"blog{n}": 1 for n in range(2000)},
    }
    mixed = mixing.mix(docs, weights, block_rows=1).collect()
    assert [row.source == "web" for row in mixed] == [True, False] * 2000


def test_long_tail_sources_are_weighted_individually(spark):
    sizes = {"hot": 4000, "*": 8, **{f"blog{n}": 8 for n in range(999)}}
    docs = corpus(spark, **sizes)
    total_weight = sum(size**0.7 for size in sizes.values())
    rows = mixing.schedule_mixture(
        docs, mixing.compute_tempered_weights(docs)
    ).collect()
    expected_weights = {
        source: size**0.7 / total_weight for source, size in sizes.items()
    }
    assert {row.source: row.weight for row in rows} == pytest.approx(expected_weights)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    selected_counts = Counter(row.source == "hot" for row in rows if row.selected)
    assert selected_counts[False] == 8000
    assert selected_counts[True] / selected_counts.total() == pytest.approx(
        expected_weights["hot"], abs=0.002
    )


def test_long_mixture_does_not_drift_from_weights(spark):
    weights = {"a": 0.50024, "b": 0.49966, "c": 0.0001}
    mixed = mixing.mix(corpus(spark, a=10_000, b=10_000, c=20), weights, 1, 0).collect()
    assert len(mixed) > 19_900
    assert max_lag([row.source for row in mixed], weights) < 1


def test_query_assigns_position_to_every_document(spark, data_dirs):
    rows = queries.source_mixture(spark, data_dirs["small"]).collect()
    doc_count = spark.read.parquet(f"{data_dirs['small']}/documents.parquet").count()
    assert len(rows) == len({row.position for row in rows}) == doc_count
    blocks = sorted({(row.slot, row.source) for row in rows if row.selected})
    weights = {row.source: row.weight for row in rows}
    assert max_lag([source for _, source in blocks], weights) < 1
