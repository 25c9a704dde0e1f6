"""Time-series views of the report: running totals, day-over-day change,
anomaly flags and monthly top products.

Rows are aggregated to one per (series, day) first; windows then run over
those daily rows, whose number per series is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start, round_cents


def _daily_net(enriched: DataFrame, keys: list[str]) -> DataFrame:
    return enriched.groupBy(*keys, "event_date").agg(F.sum("net_amount").alias("_net"))


def running_net_revenue(enriched: DataFrame) -> DataFrame:
    """Per region and date: the day's net revenue and the cumulative sum of
    daily (rounded) values up to that date; NaN carries forward."""
    daily = _daily_net(enriched, ["region"]).withColumn("day_net_revenue", round_cents("_net"))
    w = Window.partitionBy("region").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "region",
        "event_date",
        "day_net_revenue",
        round_cents(F.sum("day_net_revenue").over(w)).alias("cumulative_net_revenue"),
    )


def day_over_day_change(enriched: DataFrame) -> DataFrame:
    """Per region and country, each day's net revenue beside the previous day
    with sales and the change."""
    daily = _daily_net(enriched, ["region", "country"]).withColumn(
        "net_revenue", round_cents("_net")
    )
    w = Window.partitionBy("region", "country").orderBy("event_date")
    out = daily.select(
        "region",
        "country",
        "event_date",
        "net_revenue",
        F.lag("event_date").over(w).alias("previous_date"),
        F.lag("net_revenue").over(w).alias("previous_net_revenue"),
    )
    return out.withColumn(
        "change", round_cents(F.col("net_revenue") - F.col("previous_net_revenue"))
    )


def revenue_anomaly_days(
    enriched: DataFrame, lookback_days: int = 28, min_days: int = 7, sigmas: float = 3.0
) -> DataFrame:
    """Region-days whose net revenue departs from the mean of the region's
    sales days in the previous ``lookback_days`` calendar days by more than
    ``sigmas`` population standard deviations (at least ``min_days`` needed).
    Days with a NaN total are left out of both sides."""
    daily = (
        _daily_net(enriched, ["region"])
        .withColumn("day_net", round_cents("_net"))
        .where(~F.isnan("day_net"))
        .withColumn("_day", F.unix_date("event_date"))
    )
    w = Window.partitionBy("region").orderBy("_day").rangeBetween(-lookback_days, -1)
    stats = daily.select(
        "region",
        "event_date",
        "day_net",
        F.avg("day_net").over(w).alias("baseline_mean"),
        F.stddev_pop("day_net").over(w).alias("baseline_std"),
        F.count("day_net").over(w).alias("_days"),
    )
    flagged = stats.where(
        (F.col("_days") >= min_days)
        & (F.abs(F.col("day_net") - F.col("baseline_mean")) > F.lit(sigmas) * F.col("baseline_std"))
    )
    return flagged.drop("_days")


def top_products_monthly(enriched: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by net revenue per month (NaN totals last, ties
    by product id with null last).

    The rank filter lets Spark insert a group limit before the exchange, so
    each map task forwards at most ``top_n`` products per month."""
    monthly = enriched.groupBy(month_start("event_date").alias("month"), "product_id").agg(
        round_cents(F.sum("net_amount")).alias("net_revenue"),
        F.sum(F.col("quantity").cast("long")).alias("units_sold"),
    )
    w = Window.partitionBy("month").orderBy(
        F.isnan("net_revenue").asc(), F.col("net_revenue").desc(), F.col("product_id").asc_nulls_last()
    )
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top_n).select(
        "month", F.col("rank").cast("int").alias("rank"), "product_id", "net_revenue", "units_sold"
    )
