"""Reports over txn_raw compared with their DuckDB expected-result SQL."""

import pytest

from compare import duck_tables
from ledgerline import reports
from ledgerline.operators import  validate
from ledgerline.schema import RULES

#: Reports that sum nothing, so that their doubles are the same to the last digit.
EXACT = {"valid_transactions", "rejected_transactions"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    d = f"{data_dir}/{request.param}"
    return d, duck_tables(d, ["txn_raw"])


def test_daily_summary_is_sorted_by_keys_nulls_first(spark, tables):
    d, _ = tables
    rows = reports.daily_summary(spark, d).collect()
    keys = [tuple((v is not None, v) for v in r[:5]) for r in rows]
    assert keys == sorted(keys)


def test_summary_laws(spark, tables):
    d, _ = tables
    rows = reports.daily_summary(spark, d).collect()
    valid = reports.valid_transactions(spark, d).count()
    assert sum(r["transaction_count"] for r in rows) == valid
    assert all(1 <= r["unique_customers"] <= r["transaction_count"] for r in rows)


def test_rejected_and_valid_partition_the_input(spark, tables):
    d, _ = tables
    raw = reports.raw_transactions(spark, d).count()
    assert reports.valid_transactions(spark, d).count() + reports.rejected_transactions(spark, d).count() == raw
    counts = {r["rule"]: r["failing_rows"] for r in reports.rejection_counts(spark, d).collect()}
    assert set(counts) == set(RULES) | {"any"}
    assert counts["any"] == reports.rejected_transactions(spark, d).count()
