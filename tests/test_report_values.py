"""Reports compared with plain Python over the same rows."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from ledgerline import reports
from ledgerline.operators import trends
from ledgerline.schema import REPORT_KEYS


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_summary_differs_in_customers_only(spark, data_dir, tables):
    d = f"{data_dir}/{tables}"

    def by_key(report):
        return {tuple(row[k] for k in REPORT_KEYS): row.asDict() for row in report.collect()}

    exact, estimated = by_key(reports.daily_summary(spark, d)), by_key(reports.approx_daily_summary(spark, d))
    assert exact.keys() == estimated.keys() and exact
    for key, row in exact.items():
        customers, estimate = row.pop("unique_customers"), estimated[key].pop("unique_customers")
        assert estimate >= 1 and abs(estimate - customers) <= (1 if customers < 10 else 0.1 * customers)
        other = estimated[key]
        assert row["transaction_count"] == other["transaction_count"] and row["units_sold"] == other["units_sold"]
        for column in ("gross_revenue", "net_revenue"):
            assert str(row[column]) == str(other[column]) or abs(row[column] - other[column]) < 0.0101


def _anomalies(days):
    """(region, day) -> mean and deviation of days far from their four weeks before."""
    found = {}
    for (region, day), net in days.items():
        before = [days[region, day - dt.timedelta(k)] for k in range(1, 29) if (region, day - dt.timedelta(k)) in days]
        if len(before) >= 7:
            mean, deviation = statistics.fmean(before), statistics.pstdev(before)
            if abs(net - mean) > 3 * deviation:
                found[region, day] = (mean, deviation)
    return found


def test_anomaly_days(spark):
    first = dt.date(2026, 1, 1)
    rows = [(region, first + dt.timedelta(k), 100.0 + k % 5) for region in ("NA", None) for k in range(60) if k % 9]
    rows += [("NA", first + dt.timedelta(40), 500.0), (None, first + dt.timedelta(50), -80.0)]
    rows += [("EMEA", first + dt.timedelta(k), 10.0) for k in range(6)] + [("EMEA", first + dt.timedelta(6), 999.0)]
    rows += [("APAC", first + dt.timedelta(k), math.nan if k == 3 else 7.0) for k in range(9)]
    rows += [("APAC", first + dt.timedelta(9), 7.01)]
    days = defaultdict(float)
    for region, day, net in rows:
        days[region, day] += net
    want = _anomalies({key: net for key, net in days.items() if not math.isnan(net)})
    enriched = spark.createDataFrame(rows, "region string, event_date date, net_amount double")
    got = {(r.region, r.event_date): (r.baseline_mean, r.baseline_std) for r in trends.revenue_anomaly_days(enriched).collect()}
    assert got.keys() == want.keys()
    assert {("NA", first + dt.timedelta(40)), (None, first + dt.timedelta(50)), ("APAC", first + dt.timedelta(9))} <= got.keys()
    assert all(got[key] == pytest.approx(want[key], abs=1e-6) for key in want)


def test_written_samples_hold_what_was_requested(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    requests = {r.request_id: r for r in spark.read.parquet(f"{d}/gen_requests.parquet").collect()}
    written = {r.request_id: r for r in reports.generated_csv_files(spark, d).collect()}
    back = {r.request_id: r for r in reports.generated_roundtrip_counts(spark, d).collect()}
    assert written.keys() == back.keys() == requests.keys()
    for request_id, request in requests.items():
        n = request.row_count
        last = dt.datetime(2026, 5, 1) + dt.timedelta(minutes=11 * (n - 1))
        assert tuple(written[request_id])[1:] == (request.output_name, n, n, "2026-05-01T00:00:00", last.isoformat())
        assert tuple(back[request_id])[1:] == (n, 0, n)


def test_latency_of_landed_records(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    landed = defaultdict(list)
    columns = ("landed_at", "event_time")
    lines = reports.landing_lines(spark, d)
    for landed_at, event_time in reports.validate.valid_transactions(reports.landing_records(lines)).select(*columns).collect():
        landed[landed_at.date()].append(int((landed_at.replace(microsecond=0) - event_time).total_seconds()))
    got = {r.landing_date: tuple(r)[1:] for r in reports.late_record_latency(spark, d).collect()}
    assert got == {
        day: (len(v), min(v), sorted(v)[(len(v) - 1) // 2], max(v), sum(x > 7 * 86400 for x in v)) for day, v in landed.items()
    }
