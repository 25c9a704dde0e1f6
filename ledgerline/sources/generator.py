"""Deterministic sample transactions, generated as a distributed Spark job.

Row ``n`` (1-based) of a sample depends only on ``n``, so rows are built from
column arithmetic with no UDF and no shuffle of generated rows. Each request
is cut into chunks of at most ``rows_per_task`` rows; every chunk is generated
by its own task and written as its own part file, in ``n`` order, so the work
spreads evenly however large one request is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import RECORD_COLUMNS

# Region and country pairs, cycled by (n - 1) mod 8.
SAMPLE_LOCATIONS = [
    ("NA", "US"),
    ("NA", "CA"),
    ("EMEA", "DE"),
    ("EMEA", "FR"),
    ("EMEA", "GB"),
    ("APAC", "JP"),
    ("APAC", "SG"),
    ("LATAM", "BR"),
]

# Product id, category and base price, picked by 7n mod 6.
SAMPLE_PRODUCTS = [
    ("sku-1001", "hardware", 129.99),
    ("sku-1002", "hardware", 79.50),
    ("sku-2001", "software", 249.00),
    ("sku-2002", "software", 399.00),
    ("sku-3001", "services", 150.00),
    ("sku-3002", "services", 95.00),
]

# Payment methods, picked by n mod 4.
SAMPLE_PAYMENT_METHODS = ["card", "invoice", "wire", "wallet"]

# Customers cycle through this many ids.
SAMPLE_CUSTOMERS = 5000

# First event time (UTC) and the step between consecutive rows.
SAMPLE_START = (2026, 5, 1)
SAMPLE_STEP_MINUTES = 11

DEFAULT_ROWS_PER_TASK = 500_000

GENERATED_COLUMNS = ["request_id", "n"] + RECORD_COLUMNS


def _pick(items: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in items]), (index + 1).cast("int"))


def _zero_padded(number: Column, width: int) -> Column:
    """The number's digits, with leading zeros up to ``width``."""
    digits = number.cast("string")
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)


def sample_row_columns(n: Column, step_minutes: int = SAMPLE_STEP_MINUTES) -> list[Column]:
    """The twelve text fields of sample row ``n`` (a long column)."""
    loc = F.element_at(
        F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r, c in SAMPLE_LOCATIONS]),
        ((n - 1) % len(SAMPLE_LOCATIONS) + 1).cast("int"),
    )
    prod = F.element_at(
        F.array(
            *[
                F.struct(F.lit(i).alias("i"), F.lit(c).alias("c"), F.lit(p).cast("decimal(9,2)").alias("p"))
                for i, c, p in SAMPLE_PRODUCTS
            ]
        ),
        ((n * 7) % len(SAMPLE_PRODUCTS) + 1).cast("int"),
    )
    minutes = (n - 1) * step_minutes
    y, m, d = SAMPLE_START
    start = F.make_timestamp_ntz(F.lit(y), F.lit(m), F.lit(d), F.lit(0), F.lit(0), F.lit(0))
    event = start + F.make_dt_interval(
        (minutes / 1440).cast("long").cast("int"), F.lit(0), (minutes % 1440).cast("int")
    )
    price = prod["p"] + (n % 19 - 9).cast("decimal(2,0)")
    return [
        F.concat(F.lit("tx-"), _zero_padded(n, 6)).alias("transaction_id"),
        F.concat(F.lit("cust-"), _zero_padded(n % SAMPLE_CUSTOMERS + 1, 5)).alias("customer_id"),
        F.translate(event.cast("string"), " ", "T").alias("event_ts"),
        loc["r"].alias("region"),
        loc["c"].alias("country"),
        prod["i"].alias("product_id"),
        prod["c"].alias("product_category"),
        (n % 5 + 1).cast("string").alias("quantity"),
        price.cast("string").alias("unit_price"),
        F.concat(F.lit("0.0"), n % 6).alias("discount_pct"),
        _pick(SAMPLE_PAYMENT_METHODS, n % 4).alias("payment_method"),
        F.when(n % 4 == 3, F.lit("refunded")).otherwise(F.lit("completed")).alias("status"),
    ]


def sample_rows(
    spark: SparkSession, row_count: int, rows_per_task: int = DEFAULT_ROWS_PER_TASK, step_minutes: int = SAMPLE_STEP_MINUTES
) -> DataFrame:
    """Rows ``n = 1 .. row_count`` of a sample as text fields, in ``n`` order
    over as many tasks as ``rows_per_task`` asks for."""
    tasks = max(1, -(-row_count // rows_per_task))
    numbers = spark.range(1, row_count + 1, 1, tasks).withColumnRenamed("id", "n")
    return numbers.select("n", *sample_row_columns(F.col("n"), step_minutes))


def requested_samples(requests: DataFrame) -> list[tuple[int, str, int]]:
    """The requests (request_id, output_name, row_count) as a list: each one
    names files to write, and becomes a job of its own."""
    rows = requests.select("request_id", "output_name", "row_count").orderBy("request_id").collect()
    return [tuple(row) for row in rows]


def generate_transactions(requests: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The rows of every request, with its request_id and ``n``."""
    spark = requests.sparkSession
    out = sample_rows(spark, 0).select(F.lit(None).cast("long").alias("request_id"), "*")
    for request_id, _, row_count in requested_samples(requests):
        rows = sample_rows(spark, row_count, rows_per_task)
        out = out.union(rows.select(F.lit(request_id).cast("long").alias("request_id"), "*"))
    return out


def sample_path(root: str, output_name: str) -> str:
    """Where a request's files go; names stay below ``root``."""
    parts = output_name.split("/")
    if ".." in parts or not all(parts):
        raise ValueError(f"not a relative path below the output folder: {output_name}")
    return f"{root.rstrip('/')}/{output_name}"


def write_samples(requests: DataFrame, root: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> None:
    """Write each request's rows at its output name under ``root`` as a
    headered UTF-8 CSV file set (part files in ``n`` order, LF endings),
    replacing earlier output of that name only."""
    for _, output_name, row_count in requested_samples(requests):
        (
            sample_rows(requests.sparkSession, row_count, rows_per_task)
            .select(*RECORD_COLUMNS)
            .write.mode("overwrite")
            .option("header", "true")
            .option("encoding", "UTF-8")
            .option("lineSep", "\n")
            .csv(sample_path(root, output_name))
        )
