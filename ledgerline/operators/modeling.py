"""Models over the report's history: customer segments, refund risk and a
daily revenue forecast. Features are aggregated with DataFrame operations and
models are fitted with Spark ML's distributed estimators."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import round_cents
from ledgerline.session import staged

REFUND_STATUSES = ["refunded", "chargeback"]


def customer_features(enriched: DataFrame) -> DataFrame:
    """Recency (days before the last event date in the data), frequency and
    spend (finite net revenue) per customer."""
    last_day = enriched.agg(F.max("event_date")).scalar()
    finite = F.when(~F.isnan("net_amount"), F.col("net_amount")).otherwise(F.lit(0.0))
    per = enriched.groupBy("customer_id").agg(
        F.max("event_date").alias("_last"),
        F.count(F.lit(1)).cast("long").alias("frequency"),
        F.sum(finite).alias("monetary"),
    )
    return per.select(
        "customer_id",
        F.datediff(last_day, F.col("_last")).alias("recency_days"),
        "frequency",
        round_cents("monetary").alias("monetary"),
    )


def customer_segments(enriched: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of customers on standardised log recency, frequency and spend."""
    feats = customer_features(enriched).withColumns(
        {
            "_r": F.log1p(F.col("recency_days").cast("double")),
            "_f": F.log1p(F.col("frequency").cast("double")),
            "_m": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
        }
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment")
    )


def _label_text(c: str):
    """Category text usable as a feature value: null and empty become "(none)"."""
    return F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit("(none)")).otherwise(F.col(c))


def _with_history(rows: DataFrame, history: DataFrame, total: int) -> DataFrame:
    """``rows`` with their customer's record. Customers with more than a
    thousandth of all sales, of whom there are fewer than a thousand, are joined
    by broadcast, so that no task gathers a shared account's sales."""
    busy = F.broadcast(history.where(F.col("sales") * 1000 > total))
    others = rows.join(busy.select("customer_id"), "customer_id", "left_anti").join(history, "customer_id", "left")
    return rows.join(busy, "customer_id").unionByName(others)


def refund_risk_model(enriched: DataFrame, horizon_days: int = 28) -> DataFrame:
    """(record_id, risk): the probability that a sale ends refunded or as a
    chargeback, for all sales of the last ``horizon_days``. A logistic model learns
    it from the earlier ones: category, country, payment method, amounts and the
    customer's record, the smoothed refund share of their earlier sales. A sale that
    is learned from doesn't count in its own record; sales without a status teach
    nothing."""
    last = enriched.agg(F.max("event_date")).scalar()
    finite = F.when(F.isnan("gross_amount"), F.lit(0.0)).otherwise(F.col("gross_amount"))
    sales_rows = enriched.select(
        "record_id",
        "customer_id",
        *(F.lower(F.trim(_label_text(c))).alias(c) for c in ("product_category", "country", "payment_method")),
        F.log1p(finite).alias("log_gross"),
        F.col("quantity").cast("double").alias("units"),
        "discount_pct",
        F.lower("status").isin(REFUND_STATUSES).cast("double").alias("label"),
        (F.col("event_date") <= F.date_sub(last, horizon_days)).alias("known"),
    )
    rows = staged(sales_rows, "refund-rows")
    learned = rows.where("known and label is not null")
    history = learned.groupBy("customer_id").agg(F.count("*").alias("sales"), F.sum("label").alias("refunds"))
    total, average = learned.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    if average in (0.0, 1.0):  # nothing to tell apart
        return rows.where("not known").select("record_id", F.lit(average).alias("risk"))
    own = (F.col("known") & F.col("label").isNotNull()).cast("double")
    sales = F.coalesce("sales", F.lit(0)) - own
    refunds = F.coalesce("refunds", F.lit(0.0)) - own * F.coalesce("label", F.lit(0.0))
    share = (refunds + 4 * average) / (sales + 4)
    rows = _with_history(rows, history, total).withColumns(
        {"refund_share": share, "refund_odds": F.log(share / (1 - share)), "log_history": F.log1p(sales)}
    )
    labels = ["product_category", "country", "payment_method"]
    numbers = ["log_gross", "units", "discount_pct", "refund_share", "refund_odds", "log_history"]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=labels, outputCols=[f"{c}_i" for c in labels], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_i" for c in labels], outputCols=[f"{c}_v" for c in labels]),
            VectorAssembler(inputCols=[f"{c}_v" for c in labels] + numbers, outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.001),
        ]
    ).fit(rows.where("known and label is not null"))
    scored = model.transform(rows.where("not known"))
    return scored.select("record_id", vector_to_array("probability")[1].alias("risk"))


def daily_revenue_forecast(enriched: DataFrame, horizon_days: int = 28, half_life_weeks: float = 8.0) -> DataFrame:
    """Per region, daily net revenue for the ``horizon_days`` after the
    report's last date: the mean of the same weekday over the region's whole
    history, each week weighing half as much as ``half_life_weeks`` later.
    Days without sales count as zero from the region's first sale to the
    report's last date; sales without a region are a region of their own."""
    daily = enriched.where(~F.isnan("net_amount")).groupBy("region", "event_date").agg(F.sum("net_amount").alias("net"))
    last = enriched.agg(F.max("event_date")).scalar()
    fade = 0.5 ** (1 / half_life_weeks)
    age = F.datediff(last, F.col("event_date"))
    aged = daily.select("region", "net", age.alias("age"), F.pow(F.lit(fade), F.floor(age / 7)).alias("weight"))
    weekdays = [F.coalesce(F.sum(F.when(F.col("age") % 7 == day, F.col("net") * F.col("weight"))), F.lit(0.0)) for day in range(7)]
    regions = aged.groupBy("region").agg(F.array(*weekdays).alias("sums"), F.max("age").alias("oldest"))
    rows = regions.select("region", "sums", "oldest", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("ahead"))
    day = F.pmod(-F.col("ahead"), F.lit(7))  # of the ages that share the weekday
    weeks = F.greatest(F.lit(1), F.floor((F.col("oldest") - day) / 7) + 1)
    weights = (1 - F.pow(F.lit(fade), weeks)) / (1 - fade)
    return rows.select(
        "region",
        F.date_add(last, F.col("ahead")).alias("forecast_date"),
        round_cents(F.element_at("sums", day + 1) / weights).alias("forecast_net_revenue"),
    )
