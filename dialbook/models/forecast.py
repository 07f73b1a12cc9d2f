"""Forecast month-end sales from orders to date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    try_divide,
    weekday,
    when,
)

from dialbook.config import DEFAULT_CAMPAIGN, Campaign
from dialbook.functions.numbers import zero_if_null
from dialbook.functions.products import plan_family
from dialbook.operators.attribution import current_orders
from dialbook.operators.rows import stack
from dialbook.sources.tables import Source, open_tables

# Half-life of an order's weight, in weeks. Volume changes fastest and weekly seasonality slowest.
_HALF_LIVES = {"volume": 1, "mix": 3, "rhythm": 12}


def daily_sales_forecast(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    days: int = 7,
) -> DataFrame:
    """Return forecast and actual orders per plan family for each of the month's last ``days``.

    The forecast is the product of recent weekly volume, the weekday's usual share of a week and
    the family's recent share of orders. Each factor uses all orders before the forecast window,
    with weights that decay exponentially by week.
    """
    cutoff_date = campaign.last_day - timedelta(days)
    orders = current_orders(open_tables(spark, source).sales(), "sale_date", "plan")
    orders = orders.filter(col("sale_date") <= campaign.last_day)
    forecast_grid = spark.range(days, numPartitions=1).select(
        date_sub(lit(campaign.last_day), col("id").cast("int")).alias("sale_date"),
        explode(lit(campaign.family_names)).alias("plan_family"),
    )
    is_historical = col("sale_date") <= cutoff_date
    weeks_ago = when(is_historical, floor(datediff(lit(cutoff_date), "sale_date") / 7))
    # Pre-aggregate history to one row per family and weekday to keep the windows below small.
    aggregates = (
        stack(forecast_grid, orders.withColumn("plan_family", plan_family(campaign)))
        .groupBy(
            "plan_family",
            weekday("sale_date").alias("weekday"),
            when(~is_historical, col("sale_date")).alias("day"),
        )
        .agg(
            count("sale_id").alias("actual"),
            F.max(weeks_ago + 1).alias("weeks"),
            *[
                F.sum(0.5 ** (weeks_ago / half_life)).alias(name)
                for name, half_life in _HALF_LIVES.items()
            ],
        )
    )

    def window_sum(factor: str, *partition_cols: str) -> Column:
        return F.sum(factor).over(Window.partitionBy(*partition_cols))

    def share(factor: str, partition_col: str) -> Column:
        return try_divide(window_sum(factor, partition_col), window_sum(factor))

    decay = 0.5 ** (1 / _HALF_LIVES["volume"])
    weighted_weeks = (1 - decay ** F.max("weeks").over(Window.partitionBy())) / (
        1 - decay
    )
    volume = window_sum("volume") / weighted_weeks
    forecast = zero_if_null(
        volume * share("rhythm", "weekday") * share("mix", "plan_family")
    )
    return aggregates.select(
        "plan_family",
        col("day").alias("sale_date"),
        forecast.alias("forecast"),
        "actual",
    ).filter(col("sale_date").isNotNull())
