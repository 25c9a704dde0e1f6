"""The report's validation rules as null-safe boolean columns.

A record is valid when it breaks none of the rules. ``NaN`` compares greater
than every number in Spark, so a NaN price passes ``>= 0`` while a NaN
discount fails ``<= 1``, as the report requires.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.columns import parse_event_time
from ledgerline.schema import CORRUPT_COLUMN, RULES


def _not_true(c: Column) -> Column:
    return ~F.coalesce(c, F.lit(False))


def breaks_rule(rule: str) -> Column:
    """True when a raw row breaks ``rule``; never null."""
    if rule == "malformed":
        return F.col(CORRUPT_COLUMN).isNotNull()
    if rule == "missing_required":
        return (
            F.col("transaction_id").isNull()
            | F.col("customer_id").isNull()
            | F.col("event_ts").isNull()
        )
    if rule == "bad_quantity":
        return _not_true(F.col("quantity") > 0)
    if rule == "bad_price":
        return _not_true(F.col("unit_price") >= 0)
    if rule == "bad_discount":
        return _not_true((F.col("discount_pct") >= 0) & (F.col("discount_pct") <= 1))
    if rule == "bad_timestamp":
        return parse_event_time("event_ts").isNull()
    raise ValueError(f"unknown rule {rule!r}")


def is_valid() -> Column:
    """Filter condition of a valid record, written as a plain conjunction so
    the simple comparisons reach the scan as pushed filters."""
    parts = [
        F.col(CORRUPT_COLUMN).isNull(),
        F.col("transaction_id").isNotNull(),
        F.col("customer_id").isNotNull(),
        F.col("event_ts").isNotNull(),
        F.col("quantity") > 0,
        F.col("unit_price") >= 0,
        F.col("discount_pct") >= 0,
        F.col("discount_pct") <= 1,
        parse_event_time("event_ts").isNotNull(),
    ]
    return reduce(lambda a, b: a & b, parts)


def first_broken_rule() -> Column:
    """Name of the first rule a row breaks, in rule order; null for a valid row."""
    expr = F.lit(None).cast("string")
    for rule in reversed(RULES):
        expr = F.when(breaks_rule(rule), F.lit(rule)).otherwise(expr)
    return expr
