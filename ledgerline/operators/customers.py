"""Customer-level analyses: lifetime, cohorts, sessions and heavy hitters.

Customers are compared exactly (the shared guest account and a blank-space id
are customers like any other). Every aggregate is partial-aggregated before
its exchange, and per-customer windows only ever see pre-aggregated rows whose
count is bounded by the calendar, never by the customer's number of rows, so
a customer holding a third of all rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start, round_cents

SESSION_GAP_SECONDS = 30 * 60


def customer_lifetime_summary(enriched: DataFrame) -> DataFrame:
    """First and last event, transactions, active days and net revenue per customer."""
    return enriched.groupBy("customer_id").agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).cast("long").alias("transactions"),
        F.count_distinct("event_date").cast("long").alias("active_days"),
        round_cents(F.sum("net_amount")).alias("net_revenue"),
    )


def _month_index(month):
    return F.year(month) * 12 + F.month(month)


def customer_monthly_cohorts(enriched: DataFrame) -> DataFrame:
    """Active customers per cohort month (month of first purchase) and months since.

    Rows are first reduced to distinct (customer, month) pairs, at most one per
    calendar month per customer; the cohort is a window minimum over those."""
    active = enriched.select("customer_id", month_start("event_date").alias("month")).distinct()
    by_customer = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort_month", F.min("month").over(by_customer))
    since = (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    return (
        with_cohort.groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).cast("long").alias("active_customers"))
    )


def customer_sessions(enriched: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per customer: a new one starts when the gap to the previous
    event exceeds ``gap_seconds``; equal times stay together.

    Events are first bucketed into ``gap_seconds``-wide time slots. A slot
    spans less than the gap, so it can never contain a session break and is
    reduced to one row (first, last, count, net sum) by a partial aggregate.
    Only these slot rows, bounded per customer by the time range, enter the
    per-customer window that finds breaks between consecutive slots."""
    secs = F.unix_seconds("event_time")
    slots = enriched.groupBy(
        "customer_id", F.floor(secs / F.lit(gap_seconds)).alias("_slot")
    ).agg(
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("net_amount").alias("_net"),
    )
    w = Window.partitionBy("customer_id").orderBy("_slot")
    prev_last = F.lag("_last").over(w)
    gap = F.unix_seconds("_first") - F.unix_seconds(prev_last)
    starts = slots.withColumn(
        "_new", F.when(prev_last.isNull() | (gap > gap_seconds), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("customer_id", "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").cast("long").alias("transactions"),
        round_cents(F.sum("_net")).alias("net_revenue"),
    ).drop("_session")


def heavy_hitter_customers(enriched: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers with at least ``min_share`` of all valid transactions, with
    their exact transaction count.

    Per-customer counts are partial-aggregated; the grand total is a scalar
    subquery, so no row is collected to the Spark driver and nothing is cross-joined."""
    counts = enriched.groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))
    total = enriched.agg(F.count(F.lit(1)).alias("n")).scalar()
    return counts.where(F.col("transactions") >= F.lit(min_share) * total).select(
        "customer_id", F.col("transactions").cast("long").alias("transactions")
    )


def _customer_lifetime_sql() -> str:
    from ledgerline.operators.validate import DUCK_ROUND_CENTS, VALID_TRANSACTIONS_SQL

    return (
        f"WITH v AS ({VALID_TRANSACTIONS_SQL}) "
        "SELECT customer_id, min(event_time) AS first_event, max(event_time) AS last_event, "
        "count(*)::BIGINT AS transactions, count(DISTINCT event_date)::BIGINT AS active_days, "
        + DUCK_ROUND_CENTS("fsum(net_amount)")
        + " AS net_revenue FROM v GROUP BY customer_id"
    )


# Expected-result SQL (DuckDB): per-customer lifetime summary.
CUSTOMER_LIFETIME_SUMMARY_SQL = _customer_lifetime_sql()
