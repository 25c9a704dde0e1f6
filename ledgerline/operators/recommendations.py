"""Products that customers are likely to buy next.

All sales teach how popular each product is within its category; a customer's own
sales say how much they buy from each category. A product's score is the
customer's share of its category times the product's share of that category's
sales. Categories a customer has not bought from count by what all customers buy,
with the weight of ``PRIOR_SALES`` sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import staged

PRIOR_SALES = 1.0
HORIZON_DAYS = 28


def _best(rows: DataFrame, keys: list[str], score: str, most: int) -> DataFrame:
    """The ``most`` rows of each key with the highest score; smaller product ids first."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), "product_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def product_recommendations(sales: DataFrame, most: int = 10) -> DataFrame:
    """(customer_id, made_on, rank, product_id): for each customer the ``most``
    products with the highest scores, as of the last date of ``sales`` (enriched
    records) and as of four weeks before, each from the sales up to then.

    Candidates are the best products of the categories a customer buys from and
    those of all categories together, which hold every product that can reach
    the list. Sales are counted by customer and product before anything is
    joined, so a busy account has no more rows than there are products."""
    sales = sales.where("product_id is not null")
    last = sales.agg(F.max("event_date")).scalar()
    dated = sales.select(
        "customer_id",
        "product_id",
        "event_date",
        F.lower(F.trim(F.coalesce("product_category", F.lit("")))).alias("category"),
        F.explode(F.array(F.date_sub(last, HORIZON_DAYS), last)).alias("made_on"),
    ).where("event_date <= made_on")
    bought = dated.groupBy("made_on", "customer_id", "product_id", "category").agg(F.count("*").alias("n"))
    bought = staged(bought, "bought-products")

    spelled = bought.groupBy("made_on", "product_id", "category").agg(F.sum("n").alias("n"))
    products = spelled.groupBy("made_on", "product_id").agg(
        F.max_by("category", F.struct("n", "category")).alias("own_category"), F.sum("n").alias("sold")
    )
    totals = products.groupBy("made_on", "own_category").agg(F.sum("sold").alias("category_sold"))
    everything = totals.groupBy("made_on").agg(F.sum("category_sold").alias("all_sold"))
    shares = products.join(totals, ["made_on", "own_category"]).join(everything, "made_on").select(
        "made_on",
        "product_id",
        "own_category",
        (F.col("sold") / F.col("category_sold")).alias("share"),
        (F.col("category_sold") / F.col("all_sold")).alias("category_share"),
        (F.col("sold") / F.col("all_sold")).alias("overall"),
    )
    products = staged(shares, "product-shares")
    tastes = (
        bought.join(products.select("made_on", "product_id", "own_category"), ["made_on", "product_id"])
        .groupBy("made_on", "customer_id", "own_category")
        .agg(F.sum("n").alias("n"))
    )
    tastes = staged(tastes, "customer-tastes")
    in_category = _best(products, ["made_on", "own_category"], "share", most).drop("rank", "overall")
    liked = tastes.join(in_category, ["made_on", "own_category"]).select(
        "made_on", "customer_id", "product_id", ((F.col("n") + PRIOR_SALES * F.col("category_share")) * F.col("share")).alias("score")
    )
    popular = _best(products, ["made_on"], "overall", most).select(
        "made_on", F.struct("product_id", (PRIOR_SALES * F.col("overall")).alias("score")).alias("product")
    )
    popular = popular.groupBy("made_on").agg(F.collect_list("product").alias("products"))
    customers = tastes.select("made_on", "customer_id").distinct()
    others = customers.join(F.broadcast(popular), "made_on").select("made_on", "customer_id", F.inline("products"))
    # a product on both lists keeps its score in the category the customer buys from
    candidates = liked.unionByName(others).groupBy("made_on", "customer_id", "product_id").agg(F.max("score").alias("score"))
    best = _best(candidates, ["made_on", "customer_id"], "score", most)
    return best.select("customer_id", "made_on", F.col("rank").cast("int").alias("rank"), "product_id")
