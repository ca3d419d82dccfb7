"""Earliest-deadline-first scheduling of unit-length jobs, parallelised over time intervals.

The queue length at any slot does not depend on the order in which jobs are served, so it can be
derived from running totals. The queue contents follow: each release enqueues its jobs, and those
with the earliest deadlines are dequeued until the queue has that length. Each interval (the
``stretch`` column) can therefore rebuild its initial queue by replaying only the earlier jobs that
may still be pending, each with the minimum queue length since its release. The result matches a
sequential pass over all slots, and idle slots cost nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    inline_outer,
    lead,
    least,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from reconkit.llm.columns import quotient
from reconkit.operators.ordering import compute_running_totals
from reconkit.operators.skew import shuffle_partitions
from reconkit.scratch import materialize

_BATCHES_SCHEMA = "array<struct<deadline: long, first: long, jobs: long, block: long>>"
_RUNS_SCHEMA = "array<struct<first: long, jobs: long, block: long, slot: long>>"


def schedule_earliest_deadline_first(batches: DataFrame) -> DataFrame:
    """Split batches into runs of ``first``, ``jobs`` and ``block``, each with a starting ``slot``.

    A batch holds one ``block`` for each of ``jobs`` consecutive job numbers starting at ``first``.
    Its jobs share a ``release`` and a ``deadline``, and ``served_by`` is a known upper bound on
    their slots. Ties go to the lower job number. ``batches`` is read more than once.
    """
    batch_count, series_count = batches.agg(count("*"), count_distinct("first")).first()
    # This size keeps the interval count low, and no interval replays more batches than it contains.
    interval_size = max(1, series_count, math.isqrt(batch_count))
    releases = materialize(_compute_queue_lengths(batches, interval_size))
    interval = col("stretch")

    last_intervals = releases.select(
        col("release").alias("served_by"), interval.alias("last")
    )
    interval_range = sequence(
        "home", coalesce("last", lit(max(0, batch_count - 1) // interval_size))
    )
    batch_intervals = (
        batches.join(releases.withColumnRenamed("stretch", "home"), "release")
        .join(last_intervals, "served_by", "left")
        .withColumn("stretch", explode(interval_range))
        .join(releases.groupBy("stretch").agg(F.min("left").alias("fewest")), "stretch")
    )
    is_release_interval = interval == col("home")
    batch_window = Window.partitionBy("first", "block").orderBy("stretch")
    preceding_window = batch_window.rowsBetween(Window.unboundedPreceding, -1)
    min_queue_length = F.min(
        when(is_release_interval, col("fewest_ahead")).otherwise(col("fewest"))
    ).over(preceding_window)
    events = (
        batch_intervals.withColumn("left", coalesce(min_queue_length, "left"))
        .groupBy(
            "stretch",
            "release",
            "left",
            when(is_release_interval, col("release")).alias("slot"),
        )
        .agg(
            F.sum("jobs").alias("jobs"),
            collect_list(struct("deadline", "first", "jobs", "block")).alias("batches"),
        )
    )
    event = struct("release", "left", "slot", "jobs", "batches")
    # Each step enqueues an event, finishes a batch, or serves the last jobs before the next event.
    max_steps = F.sum(size("batches") + 2)
    return (
        events.repartition(shuffle_partitions(events), "stretch")
        .groupBy("stretch")
        .agg(sort_array(collect_list(event)).alias("events"), max_steps.alias("steps"))
        .select(inline_outer(_build_runs(col("events"), col("steps"))))
        .filter(col("slot").isNotNull())
    )


def _compute_queue_lengths(batches: DataFrame, interval_size: int) -> DataFrame:
    """Return each ``release`` with the queue length just before the next release (``left``).

    ``stretch`` identifies the release's interval of ``interval_size`` batches. ``fewest_ahead`` is
    the minimum of ``left`` from that release to the end of the interval.
    """
    counted = batches.withColumn("batches", lit(1))
    totals = compute_running_totals(counted, [], ["release"], ["jobs", "batches"])
    # Jobs released before a slot minus elapsed slots, which equals queue length minus idle slots.
    balance = col("running_jobs") - col("jobs") - col("release")
    interval = quotient(col("running_batches") - 1, interval_size)
    balances = materialize(
        totals.select("release", balance.alias("balance"), interval.alias("stretch"))
    )

    interval_window = Window.orderBy("stretch")
    interval_stats = balances.groupBy("stretch").agg(
        F.min("balance").alias("lowest"), min_by("balance", "release").alias("opening")
    )
    interval_stats = interval_stats.select(
        "stretch",
        F.min("lowest")
        .over(interval_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier"),
        lead("opening").over(interval_window).alias("closing"),
    )
    asc_window = Window.partitionBy("stretch").orderBy("release")
    desc_window = Window.partitionBy("stretch").orderBy(desc("release"))
    next_balance = coalesce(lead("balance").over(asc_window), "closing")
    idle_slots = -least("earlier", F.min("balance").over(asc_window))
    return (
        balances.join(interval_stats, "stretch")
        .select(
            "release",
            "stretch",
            greatest(next_balance + idle_slots, lit(0)).alias("left"),
        )
        .withColumn("fewest_ahead", F.min("left").over(desc_window))
    )


def _build_runs(events: Column, max_steps: Column) -> Column:
    """Simulate one interval's queue and return its runs. Replayed events yield null slots."""

    def build_state(*values: Column) -> Column:
        names = ("taken", "slot", "waiting", "left", "queue", "runs")
        return struct([value.alias(name) for name, value in zip(names, values)])

    def enqueue_event(state: Column) -> Column:
        event = get(events, state["taken"])
        queue = sort_array(concat(state["queue"], event["batches"]))
        pending = state["waiting"] + event["jobs"]
        runs = state["runs"]
        return build_state(
            state["taken"] + 1, event["slot"], pending, event["left"], queue, runs
        )

    def dequeue_jobs(state: Column) -> Column:
        queue, slot, pending, target_length = (
            state[name] for name in ("queue", "slot", "waiting", "left")
        )
        head = queue[0]
        tail = F.slice(queue, 2, size(queue))
        job_count = least(head["jobs"], pending - target_length)
        remainder = struct(
            head["deadline"],
            head["first"] + job_count,
            head["jobs"] - job_count,
            head["block"],
        )
        requeued = concat(array(remainder).cast(_BATCHES_SCHEMA), tail)
        queue = when(job_count < head["jobs"], requeued).otherwise(tail)
        run = array(struct(head["first"], job_count, head["block"], slot)).cast(
            _RUNS_SCHEMA
        )
        runs = concat(state["runs"], run)
        return build_state(
            state["taken"],
            slot + job_count,
            pending - job_count,
            target_length,
            queue,
            runs,
        )

    def advance_state(state: Column, _: Column) -> Column:
        return (
            when(state["waiting"] > state["left"], dequeue_jobs(state))
            .when(state["taken"] < size(events), enqueue_event(state))
            .otherwise(state)
        )

    zero = lit(0).cast("long")
    initial_state = build_state(
        lit(0),
        zero,
        zero,
        zero,
        array().cast(_BATCHES_SCHEMA),
        array().cast(_RUNS_SCHEMA),
    )
    return aggregate(sequence(lit(1), max_steps), initial_state, advance_state)["runs"]
