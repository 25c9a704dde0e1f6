"""Sales that look charged twice, for refunding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import SECONDS_PER_HOUR
from ledgerline.operators.validate import DUCK_ROUND_CENTS, VALID_ROW_PREDICATE_SQL

#: Charges this close together are suspected; at most an hour.
WINDOW_SECONDS = 600


def suspected_double_charges(enriched: DataFrame, within_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Sales whose customer, product and net amount were charged before, under
    another transaction id and at most ``within_seconds`` earlier, with the
    last such earlier sale. Sales without a product, and net amounts of zero or
    NaN, are never suspected. Sales are ordered by event time, then record id.

    Sales are compared within one hour of the clock, and those at an hour's end
    are also shown to the next hour. So even an account that many people share
    puts no more than an hour's sales of one product and price in a group."""
    if not 0 < within_seconds <= SECONDS_PER_HOUR:
        raise ValueError("within_seconds must be from 1 to 3600")
    seconds = F.unix_seconds("event_time")
    hour = F.floor(seconds / SECONDS_PER_HOUR)
    at_end = F.pmod(seconds, F.lit(SECONDS_PER_HOUR)) >= SECONDS_PER_HOUR - within_seconds
    own = F.struct(hour.alias("hour"), F.lit(True).alias("own"))
    following = F.struct((hour + 1).alias("hour"), F.lit(False).alias("own"))
    sales = (
        enriched.where(F.col("product_id").isNotNull() & (F.col("net_amount") != 0) & ~F.isnan("net_amount"))
        .select("record_id", "transaction_id", "customer_id", "product_id", "event_time", "net_amount")
        .withColumn("place", F.explode(F.when(at_end, F.array(own, following)).otherwise(F.array(own))))
    )
    in_order = Window.partitionBy("customer_id", "product_id", "net_amount", "place.hour").orderBy(
        "event_time", "record_id", "transaction_id"
    )
    sale = F.struct("record_id", "event_time", "transaction_id")
    # The sale before a run of rows with one transaction id serves the whole run.
    marked = sales.withColumn("before", F.lag(sale).over(in_order)).withColumn(
        "before", F.when(F.col("before.transaction_id") != F.col("transaction_id"), F.col("before"))
    )
    earlier = F.last("before", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        marked.withColumn("earlier", earlier)
        .withColumn("seconds_apart", seconds - F.unix_seconds("earlier.event_time"))
        .where(F.col("place.own") & (F.col("seconds_apart") <= within_seconds))
        .select(
            "record_id", "transaction_id", "customer_id", "product_id", "event_time", "net_amount",
            F.col("earlier.record_id").alias("earlier_record_id"), "seconds_apart",
        )
    )


# Expected-result SQL (DuckDB): every sale of txn_settled with the last earlier one like it.
SUSPECTED_DOUBLE_CHARGES_SQL = f"""
WITH sales AS (
  SELECT record_id, transaction_id, customer_id, product_id,
    strptime(event_ts, '%Y-%m-%dT%H:%M:%S') AS event_time,
    {DUCK_ROUND_CENTS("(quantity * unit_price * (1.0::DOUBLE - discount_pct))")} AS net_amount
  FROM (SELECT *, NULL AS _corrupt_record FROM txn_settled)
  WHERE {VALID_ROW_PREDICATE_SQL}
), placed AS (
  SELECT *, row_number() OVER (ORDER BY event_time, record_id, transaction_id) AS place FROM sales
)
SELECT b.record_id, b.transaction_id, b.customer_id, b.product_id, b.event_time, b.net_amount,
  arg_max(a.record_id, a.place) AS earlier_record_id,
  date_diff('second', arg_max(a.event_time, a.place), b.event_time) AS seconds_apart
FROM placed a JOIN placed b
  ON a.customer_id = b.customer_id AND a.product_id = b.product_id AND a.net_amount = b.net_amount
WHERE a.place < b.place AND a.transaction_id <> b.transaction_id
  AND b.event_time <= a.event_time + INTERVAL {WINDOW_SECONDS} SECOND
  AND b.net_amount <> 0 AND NOT isnan(b.net_amount)
GROUP BY b.place, b.record_id, b.transaction_id, b.customer_id, b.product_id, b.event_time, b.net_amount
"""
