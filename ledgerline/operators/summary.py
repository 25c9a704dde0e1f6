"""The daily revenue report and its re-groupings.

All reports aggregate enriched rows (see ``operators.validate``). Counts and
sums are partial-aggregated map-side before the shuffle, and the exact
distinct customer count is planned by Spark as a two-step aggregation keyed
first by (group, customer), which collapses a hot customer such as the shared
guest account before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start, round_cents
from ledgerline.schema import RECORD_COLUMNS, REPORT_KEYS


def report_metrics(
    exact_customers: bool = True, customers_rsd: float = 0.02
) -> list[Column]:
    """The report's five metrics over enriched rows; revenue sums unrounded."""
    customers = (
        F.count_distinct("customer_id")
        if exact_customers
        else F.approx_count_distinct("customer_id", customers_rsd)
    )
    return [
        F.count("transaction_id").alias("transaction_count"),
        customers.alias("unique_customers"),
        F.sum(F.col("quantity").cast("long")).alias("units_sold"),
        F.sum("gross_amount").alias("gross_revenue"),
        F.sum("net_amount").alias("net_revenue"),
    ]


def _rounded_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        F.col("transaction_count").cast("long").alias("transaction_count"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        F.col("units_sold").cast("long").alias("units_sold"),
        round_cents("gross_revenue").alias("gross_revenue"),
        round_cents("net_revenue").alias("net_revenue"),
    )


def summarize_transactions(
    enriched: DataFrame, keys: list[str] | None = None, ordered: bool = True
) -> DataFrame:
    """The daily report: one row per distinct key tuple (nulls are group
    values) with transaction_count, exact unique_customers, units_sold and the
    two revenue sums rounded half-up to cents, sorted by the keys with nulls
    first. ``ordered=False`` skips the global sort for consumers that do not
    need it (such as a partitioned write)."""
    keys = keys or REPORT_KEYS
    out = _rounded_metrics(enriched.groupBy(*keys).agg(*report_metrics()), keys)
    return out.orderBy(*keys) if ordered else out


def approx_daily_summary(enriched: DataFrame, rsd: float = 0.02) -> DataFrame:
    """The daily report with a HyperLogLog++ customer estimate (at least 1).

    The sketch is a fixed-size buffer per group, so the distinct count costs
    no extra shuffle and no per-customer state; it is deterministic for a
    given input because register merges are order-independent."""
    agg = enriched.groupBy(*REPORT_KEYS).agg(*report_metrics(False, rsd))
    agg = agg.withColumn("unique_customers", F.greatest(F.col("unique_customers"), F.lit(1)))
    return _rounded_metrics(agg, REPORT_KEYS)


def daily_totals(enriched: DataFrame) -> DataFrame:
    """One row per event_date across all regions and categories; customers
    are distinct over the whole day. Ordered by date."""
    return summarize_transactions(enriched, ["event_date"])


def monthly_summary(enriched: DataFrame) -> DataFrame:
    """The report by month (first day of the month) instead of day, with
    customers distinct over the whole month."""
    keys = ["month", "region", "country", "product_category", "status"]
    with_month = enriched.withColumn("month", month_start("event_date"))
    return summarize_transactions(with_month, keys, ordered=False)


def payment_method_daily(enriched: DataFrame) -> DataFrame:
    """Valid transactions and net revenue per event_date and payment_method."""
    return enriched.groupBy("event_date", "payment_method").agg(
        F.count("transaction_id").alias("transaction_count"),
        round_cents(F.sum("net_amount")).alias("net_revenue"),
    )


def product_daily_summary(enriched: DataFrame) -> DataFrame:
    """The report's five metrics per event_date and product_id."""
    return summarize_transactions(enriched, ["event_date", "product_id"], ordered=False)


def deduplicated_daily_summary(valid: DataFrame) -> DataFrame:
    """The daily report after collapsing rows equal in all twelve record
    columns. ``valid`` holds validated, enriched rows.

    The de-duplication is an aggregate on the record columns, so copies are
    merged map-side before the exchange even when one record repeats a
    great many times."""
    distinct_rows = valid.dropDuplicates(RECORD_COLUMNS)
    return summarize_transactions(distinct_rows, ordered=False)


def region_country_rollup(enriched: DataFrame) -> DataFrame:
    """Daily metrics at three levels: per (region, country), per region and
    per day. One grouping-sets aggregate (a single Expand and exchange); the
    grouping id tells a subtotal from a real null region or country."""
    levels = enriched.groupingSets(
        [["event_date", "region", "country"], ["event_date", "region"], ["event_date"]],
        "event_date",
        "region",
        "country",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count("transaction_id").alias("transaction_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum(F.col("quantity").cast("long")).alias("units_sold"),
        F.sum("net_amount").alias("net_revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("country"))
        .when(F.col("_gid") == 1, F.lit("region"))
        .otherwise(F.lit("all"))
    )
    return levels.select(
        "event_date",
        level.alias("level"),
        "region",
        "country",
        F.col("transaction_count").cast("long").alias("transaction_count"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        F.col("units_sold").cast("long").alias("units_sold"),
        round_cents("net_revenue").alias("net_revenue"),
    )


def country_share_of_region(enriched: DataFrame) -> DataFrame:
    """Each country's share of its region's daily net revenue.

    Country totals are aggregated first; the region total is a window over
    those few rows per (day, region), so the raw rows are shuffled once."""
    by_country = enriched.groupBy("event_date", "region", "country").agg(
        F.sum("net_amount").alias("_net")
    )
    w = Window.partitionBy("event_date", "region")
    out = by_country.select(
        "event_date",
        "region",
        "country",
        round_cents("_net").alias("net_revenue"),
        round_cents(F.sum("_net").over(w)).alias("region_net_revenue"),
    )
    share = F.when(
        F.col("region_net_revenue") != 0, F.col("net_revenue") / F.col("region_net_revenue")
    )
    return out.withColumn("share", share)


def status_mix_by_category(enriched: DataFrame) -> DataFrame:
    """Refunded and chargeback counts and their share per month and product
    category; statuses compare exactly."""
    grouped = enriched.groupBy(month_start("event_date").alias("month"), "product_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("status") == "refunded").alias("refunded"),
        F.count_if(F.col("status") == "chargeback").alias("chargebacks"),
    )
    return grouped.select(
        "month",
        "product_category",
        F.col("transactions").cast("long").alias("transactions"),
        F.col("refunded").cast("long").alias("refunded"),
        F.col("chargebacks").cast("long").alias("chargebacks"),
        ((F.col("refunded") + F.col("chargebacks")) / F.col("transactions")).alias("refund_share"),
    )


def _duck_summary_sql(keys: str, source: str, key_exprs: str | None = None) -> str:
    from ledgerline.operators.validate import DUCK_ROUND_CENTS, VALID_TRANSACTIONS_SQL

    select_keys = key_exprs or keys
    return (
        f"WITH v AS ({VALID_TRANSACTIONS_SQL}) "
        f"SELECT {select_keys}, count(transaction_id)::BIGINT AS transaction_count, "
        "count(DISTINCT customer_id)::BIGINT AS unique_customers, "
        "sum(quantity)::BIGINT AS units_sold, "
        + DUCK_ROUND_CENTS("fsum(gross_amount)")
        + " AS gross_revenue, "
        + DUCK_ROUND_CENTS("fsum(net_amount)")
        + f" AS net_revenue FROM {source} GROUP BY {keys}"
    )


# Expected-result SQL (DuckDB) of the daily report over txn_raw.
DAILY_SUMMARY_SQL = _duck_summary_sql(
    "event_date, region, country, product_category, status", "v"
) + " ORDER BY event_date NULLS FIRST, region NULLS FIRST, country NULLS FIRST, product_category NULLS FIRST, status NULLS FIRST"

# Expected-result SQL (DuckDB) of the per-day totals.
DAILY_TOTALS_SQL = _duck_summary_sql("event_date", "v") + " ORDER BY event_date"

# Expected-result SQL (DuckDB) of the monthly report.
MONTHLY_SUMMARY_SQL = _duck_summary_sql(
    "month, region, country, product_category, status",
    "(SELECT *, date_trunc('month', event_date)::DATE AS month FROM v)",
)

# Expected-result SQL (DuckDB) of the per-product daily report.
PRODUCT_DAILY_SUMMARY_SQL = _duck_summary_sql("event_date, product_id", "v")

# Expected-result SQL (DuckDB) of the report over de-duplicated records.
DEDUPLICATED_DAILY_SUMMARY_SQL = _duck_summary_sql(
    "event_date, region, country, product_category, status", "(SELECT DISTINCT * FROM v)"
)


def _duck_valid_cte() -> str:
    from ledgerline.operators.validate import VALID_TRANSACTIONS_SQL

    return f"WITH v AS ({VALID_TRANSACTIONS_SQL}) "


def _duck_round(x: str) -> str:
    from ledgerline.operators.validate import DUCK_ROUND_CENTS

    return DUCK_ROUND_CENTS(x)


# Expected-result SQL (DuckDB): transactions and net revenue per day and payment method.
PAYMENT_METHOD_DAILY_SQL = (
    _duck_valid_cte()
    + "SELECT event_date, payment_method, count(transaction_id)::BIGINT AS transaction_count, "
    + _duck_round("fsum(net_amount)")
    + " AS net_revenue FROM v GROUP BY event_date, payment_method"
)

# Expected-result SQL (DuckDB): refund and chargeback share per month and category.
STATUS_MIX_BY_CATEGORY_SQL = (
    _duck_valid_cte()
    + "SELECT month, product_category, transactions, refunded, chargebacks, "
    "((refunded + chargebacks) / transactions)::DOUBLE AS refund_share FROM ("
    "SELECT date_trunc('month', event_date)::DATE AS month, product_category, "
    "count(*)::BIGINT AS transactions, "
    "count(*) FILTER (WHERE status = 'refunded')::BIGINT AS refunded, "
    "count(*) FILTER (WHERE status = 'chargeback')::BIGINT AS chargebacks "
    "FROM v GROUP BY 1, 2)"
)
