"""Risk models trained on earlier trades to prioritize later ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, zeroifnull

from reconkit.background import background_actions
from reconkit.operators.dedupe import OCCURRENCE_COUNT_COL, keep_first, count_by_key
from reconkit.operators.joins import lookup
from reconkit.operators.reconcile import flag_breaks, is_broken
from reconkit.operators.scorecard import fit_scorecard, evaluate_model
from reconkit.operators.versions import CHURN_THRESHOLD
from reconkit.plans.timetable import SCORE_FROM
from reconkit.schemas import TRADE_KEY
from reconkit.scratch import materialize, scratch_scope
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs


def predict_migration_breaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Score trades by their risk of being missing from the target or having an amount mismatch.

    Trains on trades dated before ``score_from`` and scores those dated on or after it. Writes the
    ``scores``, the model ``weights`` and the ``quality`` metrics for the scored trades.
    """
    source, target = Inputs(spark, data_dir).pair()
    trades = flag_breaks(
        keep_first(source, TRADE_KEY, "loaded_at"), target, TRADE_KEY, "amount", lookup
    )
    return _train_and_score(
        trades.withColumn("is_broken", is_broken()),
        ["desk_id", "commodity_code", "direction", "status"],
        "is_broken",
        "break_probability",
        score_from,
        Outputs(spark, output_dir),
    )


def predict_high_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Score trades by their risk of frequent amendment, so high-churn trades can be migrated last.

    Trains on trades dated before ``score_from`` and scores those dated on or after it. Writes the
    ``scores``, the model ``weights`` and the ``quality`` metrics for the scored trades.
    """
    inputs = Inputs(spark, data_dir)
    version_counts = count_by_key(inputs.table("trade_history"), TRADE_KEY)
    trades = keep_first(inputs.source(), TRADE_KEY, "loaded_at").join(
        version_counts, TRADE_KEY, "left"
    )
    return _train_and_score(
        trades.withColumn(
            "is_high_churn", zeroifnull(OCCURRENCE_COUNT_COL) > CHURN_THRESHOLD
        ),
        ["desk_id", "commodity_code", "direction"],
        "is_high_churn",
        "churn_probability",
        score_from,
        Outputs(spark, output_dir),
    )


def _train_and_score(
    trades: DataFrame,
    categorical_cols: Sequence[str],
    label_col: str,
    score_col: str,
    score_from: date,
    outputs: Outputs,
) -> DataFrame:
    features = {name: col(name) for name in categorical_cols}
    features["amount_doublings"] = floor(log2(F.abs("amount") + 1))
    is_holdout = col("trade_date") >= lit(score_from)
    with scratch_scope(), background_actions(trades.sparkSession) as submit:
        dataset = materialize(
            trades.select(
                *TRADE_KEY, "trade_date", "amount", *categorical_cols, label_col
            )
        )
        model = fit_scorecard(dataset.filter(~is_holdout), label_col, features)
        submit(outputs.write_csv, "weights", model.weights)
        scores = model.score(dataset.filter(is_holdout), score_col)
        scores = outputs.table("scores").replace(
            scores.select(*TRADE_KEY, label_col, score_col)
        )
        outputs.write_report("quality", evaluate_model(scores, label_col, score_col))
        return scores
