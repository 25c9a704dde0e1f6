"""Market-basket analysis: product pairs bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_pairs_same_basket(enriched: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Unordered product pairs (a < b) found together in at least
    ``min_baskets`` baskets, a basket being the distinct non-null products of
    one customer on one day. Ordered by baskets descending, then a, b.

    Basket items are de-duplicated first, so repeated purchases of a product
    add nothing; a basket's size is bounded by the product catalogue. The
    self-join on the basket key is a sort-merge join whose hot baskets (the
    guest account's days) adaptive execution splits across tasks, and the
    pair counts are partial-aggregated before their exchange."""
    items = (
        enriched.where(F.col("product_id").isNotNull())
        .select("customer_id", "event_date", "product_id")
        .distinct()
    )
    a = items.select("customer_id", "event_date", F.col("product_id").alias("product_a"))
    b = items.select("customer_id", "event_date", F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["customer_id", "event_date"]).where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("long").alias("baskets"))
    return counted.where(F.col("baskets") >= min_baskets).orderBy(
        F.col("baskets").desc(), "product_a", "product_b"
    )
