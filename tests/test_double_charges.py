"""Suspected double charges against SQL over the tables, and on small sales."""

import datetime as dt

import pytest
from compare import assert_matches_sql, duck_tables

from ledgerline import reports
from ledgerline.operators.double_charges import SUSPECTED_DOUBLE_CHARGES_SQL, suspected_double_charges

SCHEMA = (
    "record_id long, transaction_id string, customer_id string, product_id string, event_time timestamp, net_amount double"
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    found = reports.suspected_double_charges(spark, tables)
    assert assert_matches_sql(found, duck_tables(tables, ["txn_settled"]), SUSPECTED_DOUBLE_CHARGES_SQL, tol=0) > 0


def found(spark, rows):
    start = dt.datetime(2026, 3, 1, 9, 55)
    sales = [
        (number, name, customer, product, start + dt.timedelta(seconds=after), amount)
        for number, (name, customer, product, after, amount) in enumerate(rows)
    ]
    result = suspected_double_charges(spark.createDataFrame(sales, SCHEMA)).collect()
    return {row["record_id"]: (row["earlier_record_id"], row["seconds_apart"]) for row in result}


def test_sales_across_the_hour_and_repeated_records(spark):
    rows = [
        ("a", "c", "p", 0, 5.0),
        ("b", "c", "p", 600, 5.0),  # past the full hour, just close enough
        ("b", "c", "p", 600, 5.0),  # the same record again, paired with the other sale
        ("d", "c", "p", 1201, 5.0),  # too late
        ("a", "c", "p", 1300, 5.0),
    ]
    assert found(spark, rows) == {1: (0, 600), 2: (0, 600), 4: (3, 99)}


def test_what_never_matches(spark):
    rows = [(name, "c", product, 0, amount) for name in "ab" for product, amount in ((None, 5.0), ("p", 0.0), ("p", float("nan")))]
    assert found(spark, rows + [("e", "c", "p", 0, 5.0), ("f", "d", "p", 0, 5.0), ("g", "c", "q", 0, 5.0)]) == {}
