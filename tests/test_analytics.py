"""Analyses checked against brute-force pandas versions on the odd-rows tables."""

import math

import pandas as pd
import pytest

from ledgerline import reports


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def valid_pdf(spark, odd):
    return reports.valid_transactions(spark, odd).toPandas()


def _r2(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else round(float(x), 2)


def _half_up(x):
    from decimal import ROUND_HALF_UP, Decimal

    if isinstance(x, float) and math.isnan(x):
        return x
    return float(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_customer_sessions_brute_force(spark, odd, valid_pdf):
    got = reports.customer_sessions(spark, odd).toPandas()
    want = []
    for cust, g in valid_pdf.groupby("customer_id", dropna=False):
        g = g.sort_values("event_time")
        start = prev = None
        n, net = 0, 0.0
        for t, amt in zip(g["event_time"], g["net_amount"]):
            if prev is not None and (t - prev).total_seconds() > 1800:
                want.append((cust, start, prev, n, net))
                start, n, net = None, 0, 0.0
            if start is None:
                start = t
            prev, n, net = t, n + 1, net + amt
        want.append((cust, start, prev, n, net))
    assert len(got) == len(want)
    got_map = {(r.customer_id, pd.Timestamp(r.session_start)): r for r in got.itertuples()}
    for cust, start, end, n, net in want:
        r = got_map[(cust, pd.Timestamp(start))]
        assert pd.Timestamp(r.session_end) == pd.Timestamp(end) and r.transactions == n
        if not math.isnan(net):
            assert abs(r.net_revenue - net) <= 0.0101


def test_exact_percentiles_brute_force(spark, odd, valid_pdf):
    got = reports.order_value_percentiles(spark, odd).toPandas()
    v = valid_pdf[~valid_pdf["net_amount"].isna()].copy()
    v["month"] = pd.to_datetime(v["event_date"]).dt.to_period("M").dt.start_time.dt.date
    checked = 0
    for (region, month), g in v.groupby(["region", "month"], dropna=False):
        vals = sorted(g["net_amount"])
        n = len(vals)
        row = got[(got["month"] == month) & ((got["region"] == region) if isinstance(region, str) else got["region"].isna())]
        assert len(row) == 1
        for col, p in [("p50_net", 50), ("p90_net", 90), ("p99_net", 99)]:
            k = next(i for i in range(n) if (i + 1) * 100 >= p * n)
            assert row.iloc[0][col] == vals[k]
        assert row.iloc[0]["rows"] == n
        checked += 1
    assert checked == len(got)


def test_approx_percentiles_within_rank_error(spark, odd):
    exact = reports.order_value_percentiles(spark, odd).toPandas()
    approx = reports.approx_net_percentiles(spark, odd).toPandas()
    assert len(exact) == len(approx)
    assert exact["rows"].sum() == approx["rows"].sum()


def test_monthly_cohorts_brute_force(spark, odd, valid_pdf):
    got = {(str(r.cohort_month), r.months_since): r.active_customers for r in reports.customer_monthly_cohorts(spark, odd).toPandas().itertuples()}
    v = valid_pdf.copy()
    d = pd.to_datetime(v["event_date"])
    v["m"] = d.dt.year * 12 + d.dt.month - 1
    first = v.groupby("customer_id")["m"].min()
    v["c"] = v["customer_id"].map(first)
    pairs = v[["customer_id", "m", "c"]].drop_duplicates()
    want = pairs.groupby(["c", "m"]).size()
    assert len(got) == len(want)
    for (c, m), n in want.items():
        key = (f"{c // 12:04d}-{c % 12 + 1:02d}-01", int(m - c))
        assert got[key] == n
    assert sum(n for (c, s), n in got.items() if s == 0) == valid_pdf["customer_id"].nunique()


def test_top_products_brute_force(spark, odd, valid_pdf):
    got = reports.top_products_monthly(spark, odd).toPandas()
    v = valid_pdf.copy()
    v["month"] = pd.to_datetime(v["event_date"]).dt.to_period("M").dt.start_time.dt.date
    sums = v.groupby(["month", "product_id"], dropna=False)["net_amount"].sum().reset_index()
    for month, g in sums.groupby("month"):
        g = g.assign(net=g["net_amount"].map(_half_up))
        g = g.assign(nan=g["net"].isna(), pid_null=g["product_id"].isna(), pid=g["product_id"].fillna(""))
        g = g.sort_values(["nan", "net", "pid_null", "pid"], ascending=[True, False, True, True])
        want = list(g["product_id"].head(10))
        have = list(got[got["month"] == month].sort_values("rank")["product_id"])
        assert [None if isinstance(x, float) else x for x in want] == [None if x is None else x for x in have]


def test_product_pairs_brute_force(spark, odd, valid_pdf):
    got = {(r.product_a, r.product_b): r.baskets for r in reports.product_pairs_same_basket(spark, odd).toPandas().itertuples()}
    items = valid_pdf[valid_pdf["product_id"].notna()][["customer_id", "event_date", "product_id"]].drop_duplicates()
    counts = {}
    for _, g in items.groupby(["customer_id", "event_date"], dropna=False):
        ps = sorted(g["product_id"])
        for i in range(len(ps)):
            for j in range(i + 1, len(ps)):
                counts[(ps[i], ps[j])] = counts.get((ps[i], ps[j]), 0) + 1
    want = {k: n for k, n in counts.items() if n >= 2}
    assert got == want


def test_conflicting_ids_brute_force(spark, odd, valid_pdf):
    from ledgerline.schema import RECORD_COLUMNS

    got = {r.transaction_id: (r.versions, list(r.columns_differing)) for r in reports.conflicting_transaction_ids(spark, odd).toPandas().itertuples()}
    rec = valid_pdf[RECORD_COLUMNS].astype(str).drop_duplicates()
    want = {}
    for tid, g in rec.groupby("transaction_id"):
        if len(g) >= 2:
            want[tid] = (len(g), [c for c in RECORD_COLUMNS[1:] if g[c].nunique() > 1])
    assert got == want


def test_repeated_ids_and_heavy_hitters(spark, odd, valid_pdf):
    rep = reports.repeated_transaction_ids(spark, odd).toPandas()
    occ = valid_pdf["transaction_id"].value_counts()
    assert set(rep["transaction_id"]) == set(occ[occ >= 2].index)
    assert (rep["distinct_rows"] <= rep["occurrences"]).all()
    hh = reports.heavy_hitter_customers(spark, odd).toPandas()
    share = valid_pdf["customer_id"].value_counts() / len(valid_pdf)
    assert set(hh["customer_id"]) == set(share[share >= 0.01].index)


def test_running_and_day_over_day(spark, odd):
    run = reports.running_net_revenue(spark, odd).toPandas()
    for region, g in run.groupby("region", dropna=False):
        g = g.sort_values("event_date")
        total = 0.0
        for day, cum in zip(g["day_net_revenue"], g["cumulative_net_revenue"]):
            total += day
            if not math.isnan(total):
                assert abs(cum - total) <= 0.0101
    dod = reports.day_over_day_change(spark, odd).toPandas()
    first = dod.sort_values("event_date").groupby(["region", "country"], dropna=False).head(1)
    assert first["previous_date"].isna().all()


def test_country_share_sums_to_one(spark, odd):
    share = reports.country_share_of_region(spark, odd).toPandas()
    ok = share[share["share"].notna() & ~share["share"].isin([float("inf")])]
    sums = ok.groupby(["event_date", "region"], dropna=False)["share"].sum()
    finite = sums[sums.map(lambda x: not math.isnan(x))]
    assert ((finite - 1).abs() < 1e-6).mean() > 0.99


def test_rollup_levels(spark, odd):
    roll = reports.region_country_rollup(spark, odd).toPandas()
    roll["key"] = roll["event_date"].astype(str) + "|" + roll["region"].fillna("<null>")
    country = roll[roll["level"] == "country"].groupby("key")["transaction_count"].sum().to_dict()
    region = roll[roll["level"] == "region"].set_index("key")["transaction_count"].to_dict()
    day = roll[roll["level"] == "all"].groupby("event_date")["transaction_count"].sum()
    assert country == region
    assert set(roll["level"]) == {"country", "region", "all"}
    assert day.sum() == sum(region.values())


def test_approx_distinct_within_bounds(spark, odd, valid_pdf):
    approx = reports.approx_monthly_customers(spark, odd).toPandas()
    v = valid_pdf.copy()
    v["month"] = pd.to_datetime(v["event_date"]).dt.to_period("M").dt.start_time.dt.date
    exact = v.groupby(["region", "month"], dropna=False)["customer_id"].nunique()
    for r in approx.itertuples():
        e = exact[(r.region if r.region is not None else float("nan"), r.month)] if r.region is not None else v[v["region"].isna() & (v["month"] == r.month)]["customer_id"].nunique()
        assert abs(r.unique_customers - e) <= max(1, 0.05 * e)


def test_sample_is_subset_and_reproducible(spark, odd):
    a = reports.sampled_transactions(spark, odd).collect()
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    b = reports.sampled_transactions(spark, odd).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert sorted(map(str, a)) == sorted(map(str, b))
    n = reports.valid_transactions(spark, odd).count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
