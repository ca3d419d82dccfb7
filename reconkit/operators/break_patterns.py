"""Clustering of trade breaks by symptom, to surface unknown root causes."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    cos,
    count,
    desc,
    find_in_set,
    floor,
    getbit,
    hour,
    lit,
    log10,
    percentile_approx,
    sin,
    struct,
    tanh,
    weekofyear,
    when,
    xxhash64,
    zeroifnull,
)

from reconkit.functions.conditions import differs
from reconkit.functions.times import seconds_between
from reconkit.operators.joins import lookup
from reconkit.operators.reconcile import get_first_rows_by_side
from reconkit.scratch import materialize

COMPARED_FIELDS = [
    "trade_ref",
    "commodity",
    "commodity_code",
    "amount",
    "direction",
    "desk_id",
    "trade_date",
    "status",
]
SYMPTOMS = ["missing", "unexpected", "reloaded", *COMPARED_FIELDS]

# Symptoms have weight 1. Desk and time features weigh less, so they only split similar breaks.
_CONTEXT_WEIGHT = 0.25
_DESK_DIMENSIONS = 8


def extract_break_symptoms(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per trade break with its ``symptoms``, amounts, desk, commodity and timing."""
    source_row = F.col("source_first")
    target_row = F.col("target_first")
    on_both_sides = source_row.isNotNull() & target_row.isNotNull()
    conditions = {
        "missing": target_row.isNull(),
        "unexpected": source_row.isNull(),
        "reloaded": on_both_sides & (F.col("target_rows") > F.col("source_rows")),
        **{
            name: on_both_sides & differs(source_row[name], target_row[name])
            for name in COMPARED_FIELDS
        },
    }
    symptoms = concat_ws(",", *[when(conditions[name], name) for name in SYMPTOMS])
    return (
        get_first_rows_by_side(source, target, ["trade_id"], "loaded_at")
        .select(
            "trade_id",
            symptoms.alias("symptoms"),
            source_row["amount"].alias("source_amount"),
            target_row["amount"].alias("target_amount"),
            coalesce(source_row, target_row)["desk_id"].alias("desk_id"),
            coalesce(source_row, target_row)["commodity_code"].alias("commodity_code"),
            coalesce(target_row["loaded_at"], source_row["loaded_at"]).alias(
                "loaded_at"
            ),
            seconds_between(source_row["loaded_at"], target_row["loaded_at"]).alias(
                "lag_seconds"
            ),
        )
        .filter(F.col("symptoms") != "")
    )


def cluster_breaks(breaks: DataFrame, num_clusters: int, seed: int = 0) -> DataFrame:
    """Add a k-means ``cluster`` id to each break from ``extract_break_symptoms``.

    The features are deliberately coarse: breaks with equal features collapse into one weighted
    point, so the k-means iterations run over far fewer rows than there are breaks.
    """
    with_features = materialize(breaks).withColumn("point", _build_feature_vector())
    points = materialize(with_features.groupBy("point").agg(count("*").alias("weight")))
    if points.isEmpty():
        return breaks.withColumn("cluster", lit(0))
    model = KMeans(
        k=num_clusters, seed=seed, weightCol="weight", predictionCol="cluster"
    ).fit(points.withColumn("features", array_to_vector("point")))
    clustered_breaks = model.transform(
        with_features.withColumn("features", array_to_vector("point"))
    )
    return clustered_breaks.select(*breaks.columns, "cluster")


def _build_feature_vector() -> Column:
    source_amount = F.col("source_amount").cast("double")
    target_amount = F.col("target_amount").cast("double")
    symptom_flags = [find_in_set(lit(name), "symptoms") > 0 for name in SYMPTOMS]
    amount_features = [
        source_amount * target_amount < 0,
        (source_amount != target_amount) & (F.abs(source_amount - target_amount) < 1),
        F.round(
            tanh(log10((F.abs(target_amount) + 1) / (F.abs(source_amount) + 1))), 1
        ),
    ]
    # Encode each desk as the low bits of its hash, so that desks are roughly equidistant.
    desk_hash = xxhash64("desk_id")
    desk_features = [getbit(desk_hash, lit(bit)) / 2 for bit in range(_DESK_DIMENSIONS)]
    time_of_day = floor(hour("loaded_at") / 3) * (2 * math.pi / 8)
    time_of_year = weekofyear(F.col("loaded_at").cast("date")) * (2 * math.pi / 53)
    time_features = [
        *[
            trig_fn(angle)
            for angle in (time_of_day, time_of_year)
            for trig_fn in (sin, cos)
        ],
        F.round(tanh(F.col("lag_seconds") / 86400)),
    ]
    features = [
        *symptom_flags,
        *amount_features,
        *[col * _CONTEXT_WEIGHT for col in (*desk_features, *time_features)],
    ]
    return array([zeroifnull(col.cast("double")) for col in features])


def summarise_clusters(clustered_breaks: DataFrame) -> DataFrame:
    """Return one row per cluster, largest first, with its statistics and most frequent values."""
    amount_gap = F.abs(F.col("target_amount") - F.col("source_amount"))
    summary = clustered_breaks.groupBy("cluster").agg(
        count("*").alias("trade_count"),
        percentile_approx(amount_gap, 0.5).alias("typical_amount_gap"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min("trade_id").alias("example_trade_id"),
    )
    for column in ("symptoms", "desk_id", "commodity_code"):
        summary = lookup(
            summary, _get_cluster_mode(clustered_breaks, column), ["cluster"]
        )
    return summary.orderBy(desc("trade_count"), "cluster")


def _get_cluster_mode(clustered_breaks: DataFrame, column: str) -> DataFrame:
    top = F.max(struct("count", column))
    counts = clustered_breaks.groupBy("cluster", column).count()
    return counts.groupBy("cluster").agg(
        top[column].alias(f"top_{column}"),
        (top["count"] / F.sum("count")).alias(f"top_{column}_share"),
    )
