"""Validation and enrichment of raw transaction rows.

``validate`` keeps the rows that pass every rule; ``enrich`` adds the event
time, the UTC event date, the unrounded gross amount and the per-row rounded
net amount. Both are narrow transformations: no shuffle, and the simple
comparisons of the rule set are pushed into the Parquet or CSV scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import gross_amount, net_amount, parse_event_time, utc_date
from ledgerline.functions.rules import breaks_rule, first_broken_rule, is_valid
from ledgerline.schema import CORRUPT_COLUMN, ENRICHED_COLUMNS, RAW_SCHEMA, RECORD_COLUMNS, RULES


def validate(raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` that break no rule; all columns kept."""
    return raw.where(is_valid())


def rejected(raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` that break at least one rule, unchanged."""
    return raw.where(~F.coalesce(is_valid(), F.lit(False)))


def enrich(valid: DataFrame) -> DataFrame:
    """Add event_time, event_date, gross_amount and net_amount; drop the
    reader's corrupt-record column. Other columns keep their values."""
    out = (
        valid.withColumn("event_time", parse_event_time("event_ts"))
        .withColumn("event_date", utc_date("event_time"))
        .withColumn("gross_amount", gross_amount())
        .withColumn("net_amount", net_amount("gross_amount", "discount_pct"))
    )
    return out.drop(CORRUPT_COLUMN) if CORRUPT_COLUMN in out.columns else out


def valid_transactions(raw: DataFrame) -> DataFrame:
    """Validated and enriched rows with the twelve record columns first, then
    event_time, event_date, gross_amount and net_amount."""
    extra = [c for c in raw.columns if c not in RAW_SCHEMA.fieldNames()]
    return enrich(validate(raw)).select(*ENRICHED_COLUMNS, *extra)


def marked_transactions(raw: DataFrame) -> DataFrame:
    """All rows with ``valid``. Valid ones are enriched; of the others only a
    placeholder id is left, so that they can be counted together."""
    rows = enrich(raw.withColumn("valid", F.coalesce(is_valid(), F.lit(False))))
    empty = {"transaction_id": F.lit("")}
    return rows.select(
        "valid", *(F.when(F.col("valid"), F.col(c)).otherwise(empty.get(c, F.lit(None))).alias(c) for c in ENRICHED_COLUMNS)
    )


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Rejected rows with ``reason``: the first rule each one breaks."""
    return rejected(raw).withColumn("reason", first_broken_rule())


def rejection_counts(raw: DataFrame) -> DataFrame:
    """One row per rule (plus ``any``) with the number of rows breaking it.

    A single pass with conditional counts, then an unpivot of one row, so the
    scan is read once and only a one-row partial aggregate is exchanged.
    """
    flags = [F.count_if(breaks_rule(r)).alias(r) for r in RULES]
    flags.append(F.count_if(~F.coalesce(is_valid(), F.lit(False))).alias("any"))
    counts = raw.agg(*flags)
    names = RULES + ["any"]
    return counts.unpivot([], names, "rule", "failing_rows").select(
        "rule", F.col("failing_rows").cast("long").alias("failing_rows")
    )


def _duck_round_cents(x: str) -> str:
    """DuckDB expression rounding a double half-up to cents on its shortest
    decimal form, as Spark's round does; NaN and infinities, which have no
    decimal form, pass through unchanged."""
    return f"coalesce(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE, {x})"


DUCK_ROUND_CENTS = _duck_round_cents

# Expected-result SQL (DuckDB) for the validity test of a raw row of txn_raw.
VALID_ROW_PREDICATE_SQL = (
    "_corrupt_record IS NULL AND transaction_id IS NOT NULL AND customer_id IS NOT NULL "
    "AND event_ts IS NOT NULL AND quantity > 0 AND unit_price >= 0 "
    "AND discount_pct >= 0 AND discount_pct <= 1 "
    "AND regexp_full_match(event_ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') "
    "AND try_strptime(event_ts, '%Y-%m-%dT%H:%M:%S') IS NOT NULL"
)

# Expected-result SQL (DuckDB): validated and enriched rows of txn_raw.
VALID_TRANSACTIONS_SQL = (
    "SELECT transaction_id, customer_id, event_ts, region, country, product_id, "
    "product_category, quantity, unit_price, discount_pct, payment_method, status, "
    "strptime(event_ts, '%Y-%m-%dT%H:%M:%S') AS event_time, "
    "CAST(strptime(event_ts, '%Y-%m-%dT%H:%M:%S') AS DATE) AS event_date, "
    "quantity * unit_price AS gross_amount, "
    + _duck_round_cents("(quantity * unit_price * (1.0::DOUBLE - discount_pct))")
    + " AS net_amount FROM txn_raw WHERE "
    + VALID_ROW_PREDICATE_SQL
)

# Expected-result SQL (DuckDB): raw rows the validation rejects.
REJECTED_TRANSACTIONS_SQL = (
    "SELECT * FROM txn_raw WHERE NOT coalesce(" + VALID_ROW_PREDICATE_SQL + ", FALSE)"
)
