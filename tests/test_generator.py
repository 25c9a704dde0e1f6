"""The sample generator: exact bytes of the 100,000-row sample, parallelism
independence and a read-back through the report's reader."""

import glob
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.summary import summarize_transactions
from ledgerline.operators.validate import valid_transactions
from ledgerline.sources.generator import generate_transactions, sample_path, sample_row_columns, write_samples
from ledgerline.sources.landing import read_transactions

SHA_100K = "f831115f5621e7e58176a209441393baca94411bcc11746dca6d7fbb67b77fbc"


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, f"samples/run-{i}/transactions.csv", n) for i, n in enumerate(rows)],
        "request_id long, output_name string, row_count long",
    )


def test_first_rows(spark):
    rows = generate_transactions(_requests(spark, [3])).orderBy("n").collect()
    assert ",".join(rows[0][2:]) == "tx-000001,cust-00002,2026-05-01T00:00:00,NA,US,sku-1002,hardware,2,71.50,0.01,invoice,completed"
    assert ",".join(rows[2][2:]) == "tx-000003,cust-00004,2026-05-01T00:22:00,EMEA,DE,sku-2002,software,4,393.00,0.03,wallet,refunded"


def test_ids_grow_beyond_their_padding(spark):
    numbers = spark.range(999_999, 1_000_001).select(*sample_row_columns(F.col("id")))
    assert [tuple(row)[:3] for row in numbers.orderBy("id").collect()] == [
        ("tx-999999", "cust-05000", "2047-03-30T20:58:00"),
        ("tx-1000000", "cust-00001", "2047-03-30T21:09:00"),
    ]


def test_same_rows_whatever_the_parallelism(spark):
    req = _requests(spark, [12, 5001])
    a = generate_transactions(req, rows_per_task=7).orderBy("request_id", "n").collect()
    b = generate_transactions(req, rows_per_task=100000).orderBy("request_id", "n").collect()
    assert a == b and len(a) == 5013


def test_written_sample_bytes_and_summary(spark, tmp_path):
    root = str(tmp_path / "samples")
    write_samples(_requests(spark, [100000]), root)
    folder = f"{root}/samples/run-0/transactions.csv"
    parts = sorted(glob.glob(f"{folder}/part-*"))
    data = b"".join(open(p, "rb").read() for p in parts)
    assert len(data) == 9633687
    assert hashlib.sha256(data).hexdigest() == SHA_100K
    raw = read_transactions(spark, folder)
    summary = summarize_transactions(valid_transactions(raw))
    totals = summary.agg(
        F.count(F.lit(1)), F.sum("transaction_count"), F.sum("unique_customers"), F.sum("units_sold"),
        F.round(F.sum("gross_revenue"), 2), F.round(F.sum("net_revenue"), 2), F.countDistinct("event_date"),
    ).first()
    assert tuple(totals) == (18336, 100000, 100000, 300000, 55125873.03, 53701123.72, 764)
    first = summary.first()
    assert (str(first[0]), *first[1:]) == ("2026-05-01", "APAC", "JP", "hardware", "completed", 6, 6, 17, 2212.83, 2212.83)


def test_writing_one_sample_again_leaves_the_others(spark, tmp_path):
    root = str(tmp_path / "samples")
    requests = _requests(spark, [1, 3])
    write_samples(requests, root)
    before = sorted(glob.glob(f"{root}/samples/run-1/transactions.csv/part-*"))
    write_samples(requests.where("request_id = 1"), root)
    assert sorted(glob.glob(f"{root}/samples/run-1/transactions.csv/part-*")) == before
    text = "".join(open(p).read() for p in glob.glob(f"{root}/samples/run-0/transactions.csv/part-*"))
    assert text.count("\n") == 2


def test_output_names_stay_below_the_root():
    with pytest.raises(ValueError):
        sample_path("/out", "../elsewhere.csv")
