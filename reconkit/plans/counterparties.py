"""Counterparty jobs: name reconciliation, exposure, ownership rollups and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, upper, when

from reconkit.functions.conditions import all_not_null
from reconkit.functions.money import total
from reconkit.operators.dedupe import keep_first, keep_last
from reconkit.operators.diagnosis import classify_name_mismatches
from reconkit.operators.graphs import connected_components, find_roots
from reconkit.operators.joins import lookup, salted_lookup
from reconkit.operators.metadata import flatten_json
from reconkit.operators.positions import compute_exposure
from reconkit.operators.spelling import build_one_edit_edges
from reconkit.plans.naming import with_system_names
from reconkit.sources.inputs import Inputs


def reconcile_counterparty_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify counterparty name mismatches between the source and the target.

    Returns one row per counterparty and distinct pair of differing names. ``damage`` is the first
    matching cause: NULL_NAME, PADDING, CASE, TRUNCATED, ENCODING or OTHER.
    """
    source, target = Inputs(spark, data_dir).pair("counterparties")
    return with_system_names(
        classify_name_mismatches(source, target, "counterparty", "legal_name")
    )


def counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross and net exposure per counterparty and currency.

    Source trades are deduplicated to their first load and take the counterparty and currency from
    their latest metadata. Trades with missing or malformed metadata are grouped under null.
    """
    inputs = Inputs(spark, data_dir)
    key_columns = ["trade_id"]
    fields = ["counterparty", "currency"]
    trades = keep_first(
        inputs.source(), key_columns, "loaded_at", ["amount", "direction"]
    )
    json_trades = inputs.table("trades_with_json").drop("trade_ref")
    latest_metadata = keep_last(
        json_trades, key_columns, "loaded_at", ["metadata_json"]
    )
    return compute_exposure(
        trades.join(
            flatten_json(latest_metadata, "metadata_json", fields), key_columns, "left"
        ),
        fields,
    )


def counterparty_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate source payments by ultimate parent and currency, at any ownership depth.

    A counterparty with no known parent is its own ultimate parent. Payments with no counterparty,
    or whose counterparty's ownership chain contains a cycle, are grouped under null.
    """
    inputs = Inputs(spark, data_dir)
    ownership_edges = (
        inputs.source("counterparties")
        .filter(all_not_null("parent_counterparty"))
        .groupBy(col("counterparty").alias("node"))
        .agg(F.min("parent_counterparty").alias("parent"))
    )
    roots = find_roots(ownership_edges).select(
        col("node").alias("counterparty"), "root", lit(True).alias("is_owned")
    )
    counterparty_totals = (
        inputs.source("settlements")
        .groupBy("counterparty", "currency")
        .agg(count("*").alias("payments"), total(col("amount")).alias("amount"))
    )
    ultimate_parent = when(col("is_owned"), col("root")).otherwise(col("counterparty"))
    return (
        lookup(counterparty_totals, roots, ["counterparty"])
        .groupBy(ultimate_parent.alias("ultimate_parent"), "currency")
        .agg(
            count("counterparty").alias("firm_count"),
            F.sum("payments").alias("payment_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def duplicate_counterparty_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparties that exist under multiple codes, so each is migrated only once.

    Two codes match if they share a country and their names are within edit distance 1, ignoring
    case and non-alphanumeric characters. Clusters are the connected components of these matches.
    Returns one row per clustered code, with the smallest code in its cluster as the master.
    """
    normalised_name = regexp_replace(upper("legal_name"), r"[^\p{L}\p{Nd}]", "")
    counterparties = (
        Inputs(spark, data_dir)
        .source("counterparties")
        .withColumn("name", normalised_name)
    )
    components = connected_components(
        build_one_edit_edges(counterparties, "counterparty", "country", "name")
    )
    cluster_sizes = components.groupBy("component").agg(
        count("*").alias("cluster_size")
    )
    return salted_lookup(components, cluster_sizes, ["component"]).withColumnsRenamed(
        {"node": "counterparty", "component": "master_counterparty"}
    )
