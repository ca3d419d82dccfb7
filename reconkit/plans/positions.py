"""Jobs that compute desk positions and detect position limit breaches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count_if, desc, zeroifnull

from reconkit.operators import positions
from reconkit.operators.positions import POSITION_LIMIT
from reconkit.plans.naming import with_system_names
from reconkit.sources.inputs import Inputs
from reconkit.sources.outputs import Outputs

DESK_POSITION = ["commodity_code", "desk_id"]


def net_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: Decimal = POSITION_LIMIT,
) -> DataFrame:
    """Rank commodities by net position and flag long positions that exceed ``limit``.

    All source rows are included, regardless of status. Writes ``net_positions`` and ``directions``,
    a count of rows with an unknown direction. These reduce the net even though they are not sales.
    """
    trades = Inputs(spark, data_dir).source()
    outputs = Outputs(spark, output_dir)
    unknown_count = count_if(positions.has_unknown_direction()).alias("unknown")
    sort_order = [desc("net_position"), asc("commodity")]
    observation = Observation()
    ranked = (
        positions.compute_gross_and_net(trades, ["commodity"], limit, unknown_count)
        .orderBy(sort_order)
        .observe(
            observation,
            zeroifnull(F.sum("unknown")).alias("rows_with_unknown_direction"),
        )
    )
    written = outputs.write_csv("net_positions", ranked.drop("unknown"))
    outputs.write_metrics("directions", **observation.get)
    return written.orderBy(sort_order)


def net_positions_by_desk(
    spark: SparkSession, data_dir: str, limit: Decimal = POSITION_LIMIT
) -> DataFrame:
    """Compute positions per commodity and desk, and flag those that exceed ``limit``.

    Uses the same rules as ``net_positions``, so the desk positions sum to the commodity's net.
    """
    trades = Inputs(spark, data_dir).source()
    return positions.compute_gross_and_net(trades, ["commodity", "desk_id"], limit)


def running_positions(
    spark: SparkSession, data_dir: str, limit: Decimal = POSITION_LIMIT
) -> DataFrame:
    """Compute each desk's running position in each commodity by trading day.

    Returns one row per commodity code, desk and day with trades, with the daily net, the cumulative
    net and whether it exceeds ``limit``. Trades with a null date are ignored.
    """
    return positions.compute_daily_positions(
        Inputs(spark, data_dir).source(), DESK_POSITION, limit
    )


def limit_breach_episodes(
    spark: SparkSession, data_dir: str, limit: Decimal = POSITION_LIMIT
) -> DataFrame:
    """Group consecutive trading days with a running position above ``limit`` into breach episodes.

    Each episode has a start date, a length in trading days, a peak position and a cleared date,
    which is null while the breach is ongoing.
    """
    return positions.find_breach_episodes(
        Inputs(spark, data_dir).source(), DESK_POSITION, limit
    )


def position_impact_of_migration(
    spark: SparkSession, data_dir: str, limit: Decimal = POSITION_LIMIT
) -> DataFrame:
    """Find net positions that differ between the source and the target.

    Returns one row per commodity code and desk with a difference. The ``effect`` is BREACH_HIDDEN
    or FALSE_BREACH when only one system exceeds ``limit``.
    """
    source, target = Inputs(spark, data_dir).pair()
    return with_system_names(
        positions.find_position_differences(source, target, DESK_POSITION, limit)
    )
