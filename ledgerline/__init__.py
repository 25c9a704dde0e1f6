"""ledgerline: batch and streaming sales-transaction analytics on Spark.

The package reads checkout records (typed tables or headered landing CSV files),
rejects malformed and invalid records, enriches the valid ones with event time,
date, gross and net amounts, and builds the daily revenue report and the
analyses around it. Every step is a DataFrame function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

from ledgerline.schema import (
    CORRUPT_COLUMN,
    ENRICHED_COLUMNS,
    RAW_SCHEMA,
    RECORD_COLUMNS,
    REPORT_KEYS,
    SUMMARY_COLUMNS,
)
from ledgerline.operators.validate import enrich, valid_transactions, validate
from ledgerline.operators.summary import summarize_transactions

__all__ = [
    "CORRUPT_COLUMN",
    "ENRICHED_COLUMNS",
    "RAW_SCHEMA",
    "RECORD_COLUMNS",
    "REPORT_KEYS",
    "SUMMARY_COLUMNS",
    "enrich",
    "summarize_transactions",
    "valid_transactions",
    "validate",
]
