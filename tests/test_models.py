"""Tests for risk scoring on held-out trades and clustering of breaks with known root causes."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal

import pytest

from reconkit import catalog
from reconkit.plans.diagnosis import cluster_break_patterns
from reconkit.plans.risk_models import predict_migration_breaks
from reconkit.sources.outputs import Outputs
from tests.support import (
    LARGE_TABLE_SETTINGS,
    row_multiset,
    query,
    collect_rows,
    session_with,
    sorted_column_values,
    write_tables,
)

JOBS = catalog.jobs()
EARLY = date(2023, 10, 31)
LATE = date(2023, 11, 1)

LABELS = {
    "predict_high_churn": """
        (SELECT count(*) FROM trade_history h WHERE h.trade_id = s.trade_id) > 3
    """,
    "predict_migration_breaks": """
        NOT EXISTS (FROM sqlserver_trades t WHERE t.trade_id = s.trade_id)
        OR EXISTS (FROM sqlserver_trades t WHERE t.trade_id = s.trade_id AND t.amount <> s.amount)
    """,
}
HELD_OUT_WITH_DESK_RATE = """
    WITH first_loads AS (
        SELECT * FROM oracle_trades
        QUALIFY row_number() OVER (
            PARTITION BY trade_id
            ORDER BY loaded_at NULLS FIRST, trade_ref NULLS FIRST, commodity NULLS FIRST,
                commodity_code NULLS FIRST, amount NULLS FIRST, direction NULLS FIRST,
                desk_id NULLS FIRST, trade_date NULLS FIRST
        ) = 1
    ),
    labelled AS (SELECT *, {label} AS label, trade_date >= '2023-11-01' AS held FROM first_loads s)
    SELECT trade_id, label, coalesce(avg(label::INT) FILTER (NOT held) OVER by_desk, 0)
    FROM labelled WINDOW by_desk AS (PARTITION BY desk_id) QUALIFY held
"""


def area_under_roc(predictions: list[tuple]) -> float:
    positives = [score for _, label, score in predictions if label]
    negatives = sorted(score for _, label, score in predictions if not label)
    return sum(
        bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives
    ) / (2 * len(positives) * len(negatives))


def held_out(data_dir: str, job_name: str) -> list[tuple]:
    return collect_rows(
        query(data_dir, HELD_OUT_WITH_DESK_RATE.format(label=LABELS[job_name]))
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("name", LABELS)
def test_model_meets_desk_rate_baseline_and_reports_auc(
    spark, data_dirs, tmp_path_factory, name
):
    output_dir = str(tmp_path_factory.mktemp(name))
    predictions = collect_rows(JOBS[name](spark, data_dirs["medium"], output_dir))
    baseline = held_out(data_dirs["medium"], name)
    assert sorted(row[:2] for row in predictions) == sorted(row[:2] for row in baseline)
    assert area_under_roc(predictions) >= area_under_roc(baseline) - 0.01
    metrics = Outputs(spark, output_dir).read("quality").first()
    assert metrics.area_under_roc == pytest.approx(area_under_roc(predictions))
    assert metrics.scored_rows == len(predictions)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", LABELS)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_scores_are_probabilities_independent_of_partitioning(
    spark, data_dirs, tables, name
):
    predictions = sorted(collect_rows(JOBS[name](spark, data_dirs[tables])))
    expected = held_out(data_dirs[tables], name)
    assert [row[:2] for row in predictions] == sorted(row[:2] for row in expected)
    assert all(0 <= score <= 1 for _, _, score in predictions)
    repartitioned_df = JOBS[name](
        session_with(spark, LARGE_TABLE_SETTINGS), data_dirs[tables]
    )
    assert sorted(collect_rows(repartitioned_df)) == predictions


def trade(trade_id: int, **overrides) -> dict:
    return {
        "trade_id": trade_id,
        "desk_id": "AB"[trade_id % 2],
        "amount": Decimal(1000 + trade_id) + Decimal("0.25"),
        "trade_date": EARLY if trade_id < 60 else LATE,
        "loaded_at": datetime(2023, 11, 1 + trade_id % 28, trade_id % 24),
        **overrides,
    }


def scores(spark, base_dir, migrated_ids) -> dict[int, float]:
    source = [trade(i) for i in range(80)]
    target = [trade(i) for i in migrated_ids]
    data_dir = write_tables(base_dir, oracle_trades=source, sqlserver_trades=target)
    return dict(
        collect_rows(predict_migration_breaks(spark, data_dir).drop("is_broken"))
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    scores_none_migrated = scores(spark, tmp_path / "none", range(0, 60, 2))
    scores_all_migrated = scores(
        spark, tmp_path / "all", [*range(0, 60, 2), *range(60, 80)]
    )
    assert scores_none_migrated == scores_all_migrated
    assert scores_all_migrated[61] > scores_all_migrated[60]


def test_single_class_training_data_yields_constant_score(spark, tmp_path):
    assert len(set(scores(spark, tmp_path, range(70)).values())) == 1


def test_each_injected_root_cause_forms_separate_cluster(spark, tmp_path, output_dir):
    target = [
        *(trade(i, amount=-trade(i)["amount"]) for i in range(20, 40)),
        *(trade(i, amount=trade(i)["amount"] * 100) for i in range(40, 60)),
        *(trade(i, trade_date=EARLY) for i in range(60, 80)),
        *(trade(i) for i in range(80, 100)),
    ]
    source = [trade(i) for i in range(100)]
    data_dir = write_tables(tmp_path, oracle_trades=source, sqlserver_trades=target)
    profiles_df = cluster_break_patterns(spark, data_dir, output_dir, patterns=4)
    assert row_multiset(
        profiles_df.select("example_trade_id", "trade_count", "top_symptoms")
    ) == row_multiset(
        [
            (0, 20, "missing"),
            (20, 20, "amount"),
            (40, 20, "amount"),
            (60, 20, "trade_date"),
        ]
    )
    assert sorted_column_values(
        Outputs(spark, output_dir).read("breaks"), "trade_id"
    ) == list(range(80))


@pytest.mark.concurrent
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_every_break_is_assigned_to_exactly_one_cluster(
    spark, data_dirs, tmp_path_factory, tables
):
    output_dir = str(tmp_path_factory.mktemp(f"clusters-{tables}"))
    profiles_df = cluster_break_patterns(spark, data_dirs[tables], output_dir)
    clustered_ids = sorted_column_values(
        Outputs(spark, output_dir).read("breaks"), "trade_id"
    )
    assert (
        sum(sorted_column_values(profiles_df, "trade_count"))
        == len(clustered_ids)
        == len(set(clustered_ids))
    )
    reconciliation_rows = collect_rows(
        query(data_dirs[tables], catalog.get_reference_queries()["reconcile_both_ways"])
    )
    assert {row[0] for row in reconciliation_rows if row[-1] != "MATCH"} <= set(
        clustered_ids
    )
