"""Fixed record layout, report keys and formats shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve record columns of a transaction CSV, in file order.
RECORD_COLUMNS = [
    "transaction_id",
    "customer_id",
    "event_ts",
    "region",
    "country",
    "product_id",
    "product_category",
    "quantity",
    "unit_price",
    "discount_pct",
    "payment_method",
    "status",
]

CORRUPT_COLUMN = "_corrupt_record"

# Spark types of the record columns; every column is nullable because the
# reader cannot enforce presence and the validation rules do it instead.
RECORD_TYPES = {
    "quantity": T.IntegerType(),
    "unit_price": T.DoubleType(),
    "discount_pct": T.DoubleType(),
}

RECORD_SCHEMA = T.StructType(
    [T.StructField(c, RECORD_TYPES.get(c, T.StringType()), True) for c in RECORD_COLUMNS]
)

# Record columns plus the text of a record the reader could not parse.
RAW_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# The exact header line a landing file is expected to start with.
CSV_HEADER = ",".join(RECORD_COLUMNS)

# Strict event-time text format; anything else is rejected.
EVENT_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Columns added by enrichment.
DERIVED_COLUMNS = ["event_time", "event_date", "gross_amount", "net_amount"]
ENRICHED_COLUMNS = RECORD_COLUMNS + DERIVED_COLUMNS

# Grouping keys of the daily report, also its sort order.
REPORT_KEYS = ["event_date", "region", "country", "product_category", "status"]

METRIC_COLUMNS = [
    "transaction_count",
    "unique_customers",
    "units_sold",
    "gross_revenue",
    "net_revenue",
]
SUMMARY_COLUMNS = REPORT_KEYS + METRIC_COLUMNS

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("transaction_count", T.LongType(), True),
        T.StructField("unique_customers", T.LongType(), True),
        T.StructField("units_sold", T.LongType(), True),
        T.StructField("gross_revenue", T.DoubleType(), True),
        T.StructField("net_revenue", T.DoubleType(), True),
    ]
)

# Reader options for transaction CSV: header skipped, fields bound by position,
# malformed records kept with their text, "" as the escaped quote, and the
# field-count check applied to every record whichever columns a query reads.
CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "escape": '"',
    "enforceSchema": "true",
    "columnPruning": "false",
}

# Options for parsing a single record line with from_csv (no header there).
RECORD_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "escape": '"',
}

# Validation rules in the order a rejected record reports the first it breaks.
RULES = [
    "malformed",
    "missing_required",
    "bad_quantity",
    "bad_price",
    "bad_discount",
    "bad_timestamp",
]
