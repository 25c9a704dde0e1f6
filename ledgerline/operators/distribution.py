"""Distribution statistics of per-row net amounts and sampling.

Exact percentiles are found inside narrow brackets that Spark's fixed-size
quantile summaries give, so no group's values are gathered in one place.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start
from ledgerline.operators.validate import valid_transactions
from ledgerline.schema import RECORD_COLUMNS

PERCENTILES = {"p50_net": 50, "p90_net": 90, "p99_net": 99}


def exact_lower_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    percents: dict[str, int],
    count_name: str,
    accuracy: int = 10000,
    others: dict[str, Column] | None = None,
) -> DataFrame:
    """For each group and percent p, the least ``value`` v with at least p% of
    the group's rows <= v; ``count_name`` holds the rows counted. ``others``
    names more aggregates of each group, taken in the same pass.

    A fixed-size quantile summary, off by at most 1/``accuracy`` of a group's
    rows, brackets each answer. Values below the bracket are only counted;
    those inside it, a few in ten thousand rows and their ties, are counted one
    by one and ranked. Integer arithmetic keeps the rank test exact."""
    around = [min(1.0, max(0.0, p / 100 + side * 2 / accuracy)) for p in percents.values() for side in (-1, 1)]
    figures = {count_name: F.count("*")} | (others or {})
    brackets = df.groupBy(*keys).agg(
        *(figure.alias(name) for name, figure in figures.items()),
        F.percentile_approx(value, around, accuracy).alias("_around"),
    )
    named = [
        F.struct(F.lit(name).alias("name"), F.lit(p).alias("p"), F.col("_around")[2 * i].alias("low"), F.col("_around")[2 * i + 1].alias("high"))
        for i, (name, p) in enumerate(percents.items())
    ]
    own = {k: f"_group_{k}" for k in keys}
    brackets = brackets.select(*(F.col(k).alias(own[k]) for k in keys), *figures, F.array(*named).alias("_brackets"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(own[k])) for k in keys))
    v, low, high = F.col("v"), F.col("b.low"), F.col("b.high")
    counted = (
        df.join(brackets, same)
        .select(*keys, *figures, F.col(value).alias("v"), F.explode("_brackets").alias("b"))
        .where(v <= high)
        .groupBy(*keys, *figures, "b.name", "b.p", F.when(v >= low, v).alias("v"))
        .agg(F.count("*").alias("n"))
    )
    rank = Window.partitionBy(*keys, "name").orderBy(F.col("v").asc_nulls_first())
    reached = counted.withColumn("running", F.sum("n").over(rank)).where(F.col("running") * 100 >= F.col(count_name) * F.col("p"))
    return reached.groupBy(*keys, *figures).agg(
        *(F.min(F.when(F.col("name") == name, F.col("v"))).alias(name) for name in percents)
    )


def _region_month(enriched: DataFrame) -> DataFrame:
    return enriched.where(~F.isnan("net_amount")).select(
        "region", month_start("event_date").alias("month"), "net_amount"
    )


def order_value_percentiles(enriched: DataFrame) -> DataFrame:
    """Exact p50/p90/p99 of net amount per region and month, NaN left out."""
    out = exact_lower_percentiles(
        _region_month(enriched), ["region", "month"], "net_amount", PERCENTILES, "rows"
    )
    return out.select("region", "month", "rows", *PERCENTILES)


def approx_net_percentiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of net amount per region and month: a rank
    error of at most 1/``accuracy`` of the group's rows, from a fixed-size
    quantile summary per group."""
    pcts = [p / 100 for p in PERCENTILES.values()]
    out = _region_month(enriched).groupBy("region", "month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.percentile_approx("net_amount", pcts, accuracy).alias("_p"),
    )
    return out.select(
        "region", "month", "rows", *[F.col("_p")[i].alias(n) for i, n in enumerate(PERCENTILES)]
    )


def approx_monthly_customers(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact transactions and a HyperLogLog++ distinct-customer estimate per
    region and month."""
    out = enriched.groupBy("region", month_start("event_date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.approx_count_distinct("customer_id", rsd).alias("_u"),
    )
    return out.select(
        "region",
        "month",
        "transaction_count",
        F.greatest(F.col("_u"), F.lit(1)).cast("long").alias("unique_customers"),
    )


SAMPLE_COLUMNS_TAIL = ["event_date", "net_amount"]


def sampled_transactions(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Valid rows of ``raw``, each kept independently with probability
    ``fraction``. ``raw`` must come straight from files: a row's file and place
    in it decide, so the same files and seed give the same rows however the
    files are split among tasks."""
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    chosen = raw.where(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000))
    return valid_transactions(chosen).select(*RECORD_COLUMNS, *SAMPLE_COLUMNS_TAIL)
