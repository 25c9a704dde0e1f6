"""Segments, the refund model and the forecast on the odd-rows tables."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline import reports
from ledgerline.operators.modeling import daily_revenue_forecast
from ledgerline.operators.recommendations import product_recommendations


def test_segments_cover_each_customer_once(spark, data_dir):
    d = f"{data_dir}/odd"
    seg = reports.customer_segments(spark, d).toPandas()
    customers = reports.valid_transactions(spark, d).select("customer_id").distinct().count()
    assert len(seg) == customers and seg["customer_id"].is_unique
    assert set(seg["segment"]) <= set(range(4))


def test_refund_risks_of_later_sales(spark, data_dir):
    """Closer to what happened than the mean of the earlier sales, by a fifth."""
    sales = reports.settled_transactions(spark, f"{data_dir}/sf0.01")
    outcome = F.lower("status").isin("refunded", "chargeback").cast("double")
    rows = sales.select("record_id", "event_date", outcome.alias("outcome")).toPandas()
    risk = reports.refund_risk_model(spark, f"{data_dir}/sf0.01").toPandas()
    later = rows["event_date"] > rows["event_date"].max() - dt.timedelta(days=28)
    assert sorted(risk["record_id"]) == sorted(rows["record_id"][later]) and risk["risk"].between(0, 1).all()
    scored = risk.merge(rows.dropna(), on="record_id")
    error = ((scored["risk"] - scored["outcome"]) ** 2).mean()
    assert error <= 0.8 * ((rows["outcome"][~later].mean() - scored["outcome"]) ** 2).mean()


def test_recommendations_beat_the_popular_list(spark, data_dir):
    sales = reports.settled_transactions(spark, f"{data_dir}/sf0.01").where("product_id is not null")
    rows = sales.select("customer_id", "product_id", "event_date").toPandas()
    found = reports.product_recommendations(spark, f"{data_dir}/sf0.01").toPandas()
    last = rows["event_date"].max()
    for made_on in (last - dt.timedelta(days=28), last):
        own = found[found["made_on"] == made_on]
        known = rows[rows["event_date"] <= made_on]
        assert set(own["customer_id"]) == set(known["customer_id"]) and set(own["product_id"]) <= set(known["product_id"])
        assert (own.groupby("customer_id")["rank"].apply(sorted).map(tuple) == tuple(range(1, 11))).all()
        assert not own.duplicated(["customer_id", "product_id"]).any()
    early = found[found["made_on"] < last]
    known = rows[rows["event_date"] <= early["made_on"].iloc[0]]
    bought = rows[rows["event_date"] > early["made_on"].iloc[0]].drop_duplicates(["customer_id", "product_id"])
    bought = bought[bought["customer_id"].isin(known["customer_id"])]
    popular = sorted(known["product_id"].value_counts().items(), key=lambda x: (-x[1], x[0]))[:10]
    hits = bought.merge(early, on=["customer_id", "product_id"])
    assert len(hits) >= 1.25 * bought["product_id"].isin([product for product, _ in popular]).sum() > 0


def test_recommendations_by_hand(spark):
    """Two categories; c3 buys only tools, whose best product leads their list."""
    sales = [("c1", "p1", "Toys"), ("c1", "p2", "toys "), ("c2", "p1", "toys"), ("c2", None, "toys"), ("c3", "t1", "tools"), ("c3", "t1", "tools")]
    frame = spark.createDataFrame(sales, "customer_id string, product_id string, product_category string")
    found = product_recommendations(frame.withColumn("event_date", F.lit("2026-05-01").cast("date")), most=2)
    assert {tuple(row)[0:4:3] + (row.rank,) for row in found.collect()} == {
        ("c1", "p1", 1), ("c1", "p2", 2), ("c2", "p1", 1), ("c2", "p2", 2), ("c3", "t1", 1), ("c3", "p1", 2)
    }
    assert product_recommendations(frame.limit(0).withColumn("event_date", F.lit(None).cast("date"))).count() == 0


def test_forecast_by_hand(spark):
    """EMEA sold 70 each Monday for three weeks, the null region 30 once on
    the report's last date, a Monday, and a stale region 10 three weeks before."""
    rows = [("EMEA", f"2026-06-{day:02d}", 70.0) for day in (1, 8, 15)] + [(None, "2026-06-22", 30.0), ("OLD", "2026-06-01", 10.0)]
    sales = spark.createDataFrame(rows, "region string, day string, net_amount double").selectExpr(
        "region", "date(day) AS event_date", "net_amount"
    )
    out = {(r.region, str(r.forecast_date)): r.forecast_net_revenue for r in daily_revenue_forecast(sales, half_life_weeks=1.0).collect()}
    assert len(out) == 3 * 28 and min(day for _, day in out) == "2026-06-23"
    weights = [1, 0.5, 0.25, 0.125]  # of the Mondays from the last date back
    assert out["EMEA", "2026-06-29"] == round(70 * sum(weights[1:]) / sum(weights), 2)
    assert out["OLD", "2026-06-29"] == round(10 * weights[3] / sum(weights), 2)
    assert out[None, "2026-06-29"] == out[None, "2026-07-20"] == 30.0
    assert out["EMEA", "2026-06-30"] == 0.0
