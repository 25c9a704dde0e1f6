"""Validation and enrichment on a small dirty input covering every rule."""

import math

from pyspark.sql import functions as F

from ledgerline import reports
from ledgerline.operators.summary import summarize_transactions
from ledgerline.operators.validate import rejection_counts, valid_transactions, with_reject_reason
from ledgerline.schema import CSV_HEADER, SUMMARY_COLUMNS
from ledgerline.sources.landing import landing_records, read_transactions

# Made-up records for the test: duplicates, boundaries, nulls, NaN,
# malformed numbers, short and long records and bad timestamps.
DIRTY_LINES = [
    "t01,c1,2026-05-01T10:00:00,NA,US,p1,hardware,2,10.00,0.10,card,completed",
    "t02,c1,2026-05-01T23:59:59,NA,US,p1,hardware,1,0.00,0.00,card,completed",
    "t03,c2,2026-05-01T00:00:00,NA,US,p1,hardware,3,5.00,1.00,wire,completed",
    "t01,c1,2026-05-01T10:00:00,NA,US,p1,hardware,2,10.00,0.10,card,completed",
    "t05,c3,2026-05-01T12:00:00,,,,,1,1.005,0.00,,",
    't06,c3,2026-05-02T12:00:00,EMEA,DE,p2,"soft,ware",1,20.00,0.25,card,refunded',
    ",c1,2026-05-01T10:00:00,NA,US,p1,hardware,1,1.00,0.00,card,completed",
    't08,"",2026-05-01T10:00:00,NA,US,p1,hardware,1,1.00,0.00,card,completed',
    "t09,c1,,NA,US,p1,hardware,1,1.00,0.00,card,completed",
    "t10,c1,2026-05-01T10:00:00,NA,US,p1,hardware,0,1.00,0.00,card,completed",
    "t11,c1,2026-05-01T10:00:00,NA,US,p1,hardware,,1.00,0.00,card,completed",
    "t12,c1,2026-05-01T10:00:00,NA,US,p1,hardware,1,-0.01,0.00,card,completed",
    "t13,c1,2026-05-01T10:00:00,NA,US,p1,hardware,1,,0.00,card,completed",
    "t14,c1,2026-05-01T10:00:00,NA,US,p1,hardware,1,1.00,-0.01,card,completed",
    "t15,c1,2026-05-01T10:00:00,NA,US,p1,hardware,1,1.00,1.01,card,completed",
    "t16,c1,2026-05-01T10:00:00,NA,US,p1,hardware,1,1.00,,card,completed",
    "t17,c1,2026-05-01T10:00:00,NA,US,p1,hardware,1,1.00,NaN,card,completed",
    "t18,c1,2026-05-01T10:00:00,NA,US,p1,hardware,1.5,1.00,0.00,card,completed",
    "t19,c1,2026-05-01T10:00:00,NA,US,p1,hardware,1,abc,0.00,card,completed",
    "t20,c1,2026-05-01T10:00:00,NA,US,p1,hardware,1,1.00,0.00,card",
    "t21,c1,2026-05-01T10:00:00,NA,US,p1,hardware,1,1.00,0.00,card,completed,extra",
    "t22,c1,not-a-time,NA,US,p1,hardware,1,1.00,0.00,card,completed",
    "t23,c1,2026-05-01 10:00:00,NA,US,p1,hardware,1,1.00,0.00,card,completed",
    "t24,c1,2026-02-30T10:00:00,NA,US,p1,hardware,1,1.00,0.00,card,completed",
    "t25,c4,2026-05-03T10:00:00,APAC,JP,p3,services,1,NaN,0.00,card,completed",
    "t26, ,2026-05-04T10:00:00,APAC,JP,p3,services,1,1.00,0.00,card,completed",
]

EXPECTED_SUMMARY = [
    ("2026-05-01", None, None, None, None, 1, 1, 1, 1.01, 1.01),
    ("2026-05-01", "NA", "US", "hardware", "completed", 4, 2, 8, 55.0, 36.0),
    ("2026-05-02", "EMEA", "DE", "soft,ware", "refunded", 1, 1, 1, 20.0, 15.0),
    ("2026-05-03", "APAC", "JP", "services", "completed", 1, 1, 1, float("nan"), float("nan")),
    ("2026-05-04", "APAC", "JP", "services", "completed", 1, 1, 1, 1.0, 1.0),
]


def _write_csv(tmp_path, lines):
    path = tmp_path / "in" / "part-1.csv"
    path.parent.mkdir(parents=True)
    path.write_text("\n".join([CSV_HEADER] + lines) + "\n", encoding="utf-8")
    return str(path.parent)


def _lines_df(spark, lines):
    rows = [("f1.csv", 1, CSV_HEADER)] + [("f1.csv", i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn(
        "landed_at", F.lit("2026-05-05 00:00:00").cast("timestamp")
    )


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or abs(a - b) < 1e-9
    return a == b


def _check_summary(df):
    rows = [tuple(str(v) if i == 0 else v for i, v in enumerate(r)) for r in df.collect()]
    assert len(rows) == len(EXPECTED_SUMMARY)
    for got, want in zip(rows, EXPECTED_SUMMARY):
        assert all(_same(g, w) for g, w in zip(got, want)), (got, want)


def test_file_reader_counts_and_summary(spark, tmp_path):
    raw = read_transactions(spark, _write_csv(tmp_path, DIRTY_LINES))
    assert raw.count() == 26
    assert len(raw.where(F.col("_corrupt_record").isNotNull()).collect()) == 4
    valid = valid_transactions(raw)
    assert valid.count() == 8
    summary = summarize_transactions(valid)
    assert summary.columns == SUMMARY_COLUMNS
    _check_summary(summary)


def test_narrow_select_still_rejects_short_and_long_records(spark, tmp_path):
    raw = read_transactions(spark, _write_csv(tmp_path, DIRTY_LINES))
    ids = {r[0] for r in valid_transactions(raw).select("transaction_id").collect()}
    assert "t20" not in ids and "t21" not in ids
    assert len(ids) == 7


def test_narrow_select_finds_every_malformed_record(spark, tmp_path):
    raw = read_transactions(spark, _write_csv(tmp_path, DIRTY_LINES))
    assert len(raw.where("_corrupt_record is not null").select("transaction_id").collect()) == 4


def test_each_line_is_parsed_once(spark, data_dir):
    plan = reports.valid_transactions_from_files(spark, f"{data_dir}/odd")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_csv") == 1


def test_line_table_parser_matches_file_reader(spark, tmp_path):
    records = landing_records(_lines_df(spark, DIRTY_LINES))
    assert records.count() == 26
    malformed = {r[0] for r in records.where(F.col("_corrupt_record").isNotNull()).select("transaction_id").collect()}
    assert malformed == {"t18", "t19", "t20", "t21"}
    _check_summary(summarize_transactions(valid_transactions(records)))
    from_file = read_transactions(spark, _write_csv(tmp_path, DIRTY_LINES))
    a = sorted(map(tuple, valid_transactions(records.drop("file_name", "line_no", "landed_at")).collect()), key=str)
    b = sorted(map(tuple, valid_transactions(from_file).collect()), key=str)
    assert [str(x) for x in a] == [str(x) for x in b]


def test_corrupt_text_is_the_whole_line(spark):
    records = landing_records(_lines_df(spark, DIRTY_LINES))
    texts = {r[0] for r in records.where(F.col("_corrupt_record").isNotNull()).select("_corrupt_record").collect()}
    assert texts == {line for line in DIRTY_LINES if line.split(",")[0] in {"t18", "t19", "t20", "t21"}}


def test_rounding_and_derived_columns(spark):
    valid = valid_transactions(landing_records(_lines_df(spark, DIRTY_LINES)))
    by_id = {r["transaction_id"]: r for r in valid.collect()}
    assert by_id["t05"]["net_amount"] == 1.01
    assert by_id["t01"]["gross_amount"] == 20.0 and by_id["t01"]["net_amount"] == 18.0
    assert math.isnan(by_id["t25"]["net_amount"])
    assert str(by_id["t06"]["event_date"]) == "2026-05-02"
    assert by_id["t26"]["customer_id"] == " "


def test_reject_reasons_and_rule_counts(spark):
    records = landing_records(_lines_df(spark, DIRTY_LINES))
    reasons = {r["transaction_id"]: r["reason"] for r in with_reject_reason(records).collect()}
    assert reasons["t18"] == "malformed" and reasons["t08"] == "missing_required"
    assert reasons["t10"] == "bad_quantity" and reasons["t12"] == "bad_price"
    assert reasons["t17"] == "bad_discount" and reasons["t24"] == "bad_timestamp"
    assert len(reasons) + 8 == 26
    counts = {r["rule"]: r["failing_rows"] for r in rejection_counts(records).collect()}
    assert counts["any"] == 18 and counts["malformed"] == 4 and counts["bad_timestamp"] >= 4


def test_event_time_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = valid_transactions(landing_records(_lines_df(spark, DIRTY_LINES))).select(
            "transaction_id", F.unix_seconds("event_time").alias("s"), "event_date"
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r[0]: (r[1], str(r[2])) for r in rows}
    assert got["t02"] == (1777679999, "2026-05-01")
