"""Scorecard model: a binary classifier whose log-odds sum one weight per feature value.

Each weight compares the value's positive rate with the base rate, after shrinking it towards the
base rate using Buhlmann-Straub credibility. Rare values and uninformative features therefore get
weights near zero. Training is a single counting pass, so it scales like any aggregation and,
unlike an iterative solver, produces the same model regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    struct,
    try_divide,
    zeroifnull,
)

from reconkit.operators.joins import lookup
from reconkit.operators.ordering import compute_running_totals
from reconkit.scratch import materialize

# Keeps the odds finite where a feature separates the labels perfectly.
_RATE_MARGIN = 1e-12


@dataclass(frozen=True)
class Scorecard:
    """A fitted model. ``weights`` holds counts and a ``weight`` per ``feature`` and ``value``."""

    features: Mapping[str, Column]
    base_rate: float
    weights: DataFrame

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability. Values not seen in training get zero weight."""
        scored_df = df
        log_odds = _log_odds(lit(self.base_rate))
        for index, (feature, value) in enumerate(self.features.items()):
            weight_col = f"_weight_{index}"
            weights_df = self.weights.filter(col("feature") == feature).select(
                col("value").alias("_value"), col("weight").alias(weight_col)
            )
            scored_df = scored_df.withColumn("_value", value.cast("string"))
            scored_df = lookup(scored_df, weights_df, ["_value"], match_nulls=True)
            log_odds += zeroifnull(weight_col)
        return scored_df.select(
            *df.columns, (1 / (1 + exp(-log_odds))).alias(output_col)
        )


def fit_scorecard(
    df: DataFrame, label_col: str, features: Mapping[str, Column]
) -> Scorecard:
    """Fit a model of boolean ``label_col`` on categorical ``features``; null is a category."""
    feature_values = [
        struct(lit(name).alias("feature"), value.cast("string").alias("value"))
        for name, value in features.items()
    ]
    counts = materialize(
        df.select(label_col, inline(array(feature_values)))
        .groupBy("feature", "value")
        .agg(F.count("*").alias("rows"), count_if(label_col).alias("positives"))
    )
    total_count, positive_count = counts.agg(F.sum("rows"), F.sum("positives")).first()
    base_rate = positive_count / total_count if total_count else 0.0
    return Scorecard(
        features, base_rate, materialize(_compute_weights(counts, base_rate))
    )


def _compute_weights(counts: DataFrame, base_rate: float) -> DataFrame:
    count = col("rows")
    deviation = col("positives") / col("rows") - base_rate
    within_var = base_rate * (1 - base_rate)
    # Sum as decimals, because a sum of doubles would depend on the order of its terms.
    sum_sq_dev = F.sum((count * deviation * deviation).cast("decimal(28,12)")).cast(
        "double"
    )
    sum_sq_counts = F.sum(count.cast("decimal(18,0)") * count).cast("double")
    between_var = try_divide(
        sum_sq_dev - (F.count("*") - 1) * within_var,
        F.sum(count) - sum_sq_counts / F.sum(count),
    )
    variances = counts.groupBy("feature").agg(
        greatest(between_var, lit(0.0)).alias("signal")
    )
    weighted_var = count * col("signal")
    credibility = zeroifnull(try_divide(weighted_var, weighted_var + within_var))
    weight = _log_odds(base_rate + credibility * deviation) - _log_odds(lit(base_rate))
    return lookup(counts, variances, ["feature"]).select(
        *counts.columns, weight.alias("weight")
    )


def _log_odds(rate: Column) -> Column:
    return log((rate + _RATE_MARGIN) / (1 - rate + _RATE_MARGIN))


def evaluate_model(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the exact area under the ROC curve and the Brier score."""
    label = col(label_col).cast("int")
    predictions = scored_df.select(probability_col, label, 1 - label).toDF(
        "score", "yes", "no"
    )
    score = col("score")
    pos = col("yes")
    neg = col("no")
    concordant_pairs = F.sum(pos * (col("running_no") - neg / 2))
    squared_error = F.sum(pos * (1 - score) ** 2 + neg * score**2)
    return compute_running_totals(predictions, [], ["score"], ["yes", "no"]).agg(
        zeroifnull(F.sum(pos + neg)).alias("scored_rows"),
        zeroifnull(F.sum(pos)).alias("positive_rows"),
        try_divide(concordant_pairs, F.sum(pos).cast("double") * F.sum(neg)).alias(
            "area_under_roc"
        ),
        try_divide(squared_error, F.sum(pos + neg)).alias("brier_score"),
    )
