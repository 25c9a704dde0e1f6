"""Runnable reports over a folder of tables.

Each function takes a session and the folder holding the Parquet tables
(``txn_raw.parquet``, ``txn_lines.parquet``, ...) and returns the report as a
lazy DataFrame. They only wire sources to operators; the logic lives in
``ledgerline.operators``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import (
    baskets,
    customers,
    distribution,
    double_charges,
    landing_audit,
    modeling,
    profile,
    quality,
    recommendations,
    summary,
    trends,
    validate,
)
from ledgerline.functions.columns import round_cents
from ledgerline.functions.rules import is_valid
from ledgerline.plans import exports, incremental, report_job, retention, sinks
from ledgerline.plans.folders import data_files, path_exists
from ledgerline.schema import CORRUPT_COLUMN, REPORT_KEYS, SUMMARY_COLUMNS
from ledgerline.session import work_dir
from ledgerline.sources import generator
from ledgerline.sources.landing import landing_records, read_transactions
from ledgerline.sources.tables import read_table


def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed raw transaction rows (``txn_raw``)."""
    return read_table(spark, tables_dir, "txn_raw")


def enriched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, enriched transaction rows of ``txn_raw``."""
    return validate.valid_transactions(raw_transactions(spark, tables_dir))


def settled_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, enriched rows of ``txn_settled``, sales whose status is final."""
    settled = read_table(spark, tables_dir, "txn_settled").withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))
    return validate.valid_transactions(settled)


def valid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated rows enriched with event time, date, gross and net amount."""
    return enriched_transactions(spark, tables_dir)


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily revenue report by date, region, country, category and status."""
    return summary.summarize_transactions(enriched_transactions(spark, tables_dir))


def approx_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report with an approximate distinct customer count."""
    return summary.approx_daily_summary(enriched_transactions(spark, tables_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day totals across all regions and categories."""
    return summary.daily_totals(enriched_transactions(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report by month, customers distinct over the month."""
    return summary.monthly_summary(enriched_transactions(spark, tables_dir))


def payment_method_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transactions and net revenue per payment method."""
    return summary.payment_method_daily(enriched_transactions(spark, tables_dir))


def product_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units and revenue per product."""
    return summary.product_daily_summary(enriched_transactions(spark, tables_dir))


def deduplicated_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report with exactly repeated records counted once."""
    return summary.deduplicated_daily_summary(enriched_transactions(spark, tables_dir))


def region_country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics per country, per region and per day."""
    return summary.region_country_rollup(enriched_transactions(spark, tables_dir))


def country_share_of_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of its region's daily net revenue."""
    return summary.country_share_of_region(enriched_transactions(spark, tables_dir))


def status_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund and chargeback share per category and month."""
    return summary.status_mix_by_category(enriched_transactions(spark, tables_dir))


def rejected_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the validation rejects, all thirteen columns unchanged."""
    return validate.rejected(raw_transactions(spark, tables_dir))


def rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each validation rule."""
    return validate.rejection_counts(raw_transactions(spark, tables_dir))


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last purchase, transactions, active days, net revenue."""
    return customers.customer_lifetime_summary(enriched_transactions(spark, tables_dir))


def customer_monthly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per cohort month and months since the first purchase."""
    return customers.customer_monthly_cohorts(enriched_transactions(spark, tables_dir))


def customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer sessions split at gaps over thirty minutes."""
    return customers.customer_sessions(enriched_transactions(spark, tables_dir))


def heavy_hitter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least one percent of all valid transactions."""
    return customers.heavy_hitter_customers(enriched_transactions(spark, tables_dir))


def running_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative net revenue per region over event dates."""
    return trends.running_net_revenue(enriched_transactions(spark, tables_dir))


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's net revenue beside the previous sales day, per region and country."""
    return trends.day_over_day_change(enriched_transactions(spark, tables_dir))


def revenue_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-days far from the trailing four-week mean."""
    return trends.revenue_anomaly_days(enriched_transactions(spark, tables_dir))


def top_products_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products with the highest net revenue per month."""
    return trends.top_products_monthly(enriched_transactions(spark, tables_dir))


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories differing only in case or surrounding white space."""
    return quality.category_spelling_variants(raw_transactions(spark, tables_dir))


def unparsed_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time texts failing the strict format, with counts."""
    return quality.unparsed_timestamps(raw_transactions(spark, tables_dir))


def repeated_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids used by more than one valid row."""
    return quality.repeated_transaction_ids(enriched_transactions(spark, tables_dir))


def conflicting_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids whose valid rows disagree, with the differing columns."""
    return quality.conflicting_transaction_ids(enriched_transactions(spark, tables_dir))


def order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact net-amount percentiles per region and month."""
    return distribution.order_value_percentiles(enriched_transactions(spark, tables_dir))


def approx_net_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate net-amount percentiles per region and month."""
    return distribution.approx_net_percentiles(enriched_transactions(spark, tables_dir))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per region and month."""
    return distribution.approx_monthly_customers(enriched_transactions(spark, tables_dir))


def sampled_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of valid transactions."""
    return distribution.sampled_transactions(raw_transactions(spark, tables_dir))


def product_pairs_same_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought by one customer on one day, in two or more baskets."""
    return baskets.product_pairs_same_basket(enriched_transactions(spark, tables_dir))


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing files as a line table (``txn_lines``)."""
    return read_table(spark, tables_dir, "txn_lines")


def parsed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landing files parsed with the fixed schema, malformed
    records kept with their text."""
    return landing_records(landing_lines(spark, tables_dir), keep=[])


def valid_transactions_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, enriched records of the landing files."""
    return validate.valid_transactions(landing_records(landing_lines(spark, tables_dir), keep=[]))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read from the landing files and records passing validation."""
    return landing_audit.ingest_counts(landing_records(landing_lines(spark, tables_dir), keep=[]))


def file_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, malformed and valid records per landing file."""
    return landing_audit.file_ingest_counts(landing_lines(spark, tables_dir))


def corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed landing record with its file and exact text."""
    records = landing_records(landing_lines(spark, tables_dir), keep=["file_name"])
    return landing_audit.corrupt_records(records)


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file's first line checked against the expected header."""
    return landing_audit.header_check(landing_lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files repeating an earlier file's exact content."""
    return landing_audit.redelivered_files(landing_lines(spark, tables_dir))


def daily_summary_without_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report over landing files, re-delivered copies skipped."""
    lines = landing_lines(spark, tables_dir)
    kept = landing_audit.without_files(lines, landing_audit.redelivered_files(lines))
    records = landing_records(kept, keep=[])
    return summary.summarize_transactions(validate.valid_transactions(records), ordered=False)


def late_record_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-to-landing latency of valid records per landing day."""
    return landing_audit.late_record_latency(landing_lines(spark, tables_dir))


def late_restated_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier event dates changed by late records, per landing day."""
    return landing_audit.late_restated_dates(landing_lines(spark, tables_dir))


def transactions_upsert_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing records merged year by year into a written table keyed by
    transaction id, later arrivals winning."""
    table = work_dir(spark, "transactions-by-id")
    for lines in landing_batches(landing_lines(spark, tables_dir), "year"):
        incremental.merge_batch(validate.valid_transactions(landing_records(lines)), table)
    return incremental.read_merged(spark, table).select(*landing_audit.UPSERT_COLUMNS)


def landing_batches(lines: DataFrame, unit: str) -> list[DataFrame]:
    """The landing files of each calendar ``unit``, in order."""
    landed = F.date_trunc(unit, "landed_at")
    starts = [row[0] for row in lines.select(landed.alias("start")).distinct().orderBy("start").collect()]
    return [lines.where(landed == F.lit(start)) for start in starts]


def enriched_transactions_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned landing records as a date-partitioned table and read it back."""
    out = work_dir(spark, "enriched")
    records = landing_records(landing_lines(spark, tables_dir), keep=[])
    sinks.write_enriched_records(records, out)
    return sinks.read_enriched(spark, out)


def inactive_customer_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned landing records as a date-partitioned table, erase
    customers without a sale in its last year, and read it back."""
    root = work_dir(spark, "retained")
    sinks.write_enriched_records(landing_records(landing_lines(spark, tables_dir), keep=[]), f"{root}/table")
    retention.erase_inactive_customers(spark, f"{root}/table", f"{root}/work")
    return sinks.read_enriched(spark, f"{root}/table")


def clean_table_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleaned landing records batch by batch to a date-partitioned
    table, merge its small files, and report each date's content and files."""
    root = work_dir(spark, "compacted")
    for lines in landing_batches(landing_lines(spark, tables_dir), "quarter"):
        sinks.write_enriched(validate.valid_transactions(landing_records(lines, keep=[])), f"{root}/table", "append")
    if not path_exists(spark, f"{root}/table"):
        sinks.write_enriched_records(landing_records(landing_lines(spark, tables_dir), keep=[]), f"{root}/table")

    def counted(name: str) -> DataFrame:
        files = data_files(spark, f"{root}/table", "event_date").groupBy("event_date").agg(F.count("*").alias(name))
        files.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    before = counted("files_before")
    retention.compact_table(spark, f"{root}/table", f"{root}/work")
    content = sinks.read_enriched(spark, f"{root}/table").groupBy("event_date").agg(
        F.count("*").alias("records"), round_cents(F.sum("net_amount")).alias("net_revenue")
    )
    return content.join(before, "event_date").join(counted("files_after"), "event_date")


def rejected_records_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair rejected landing records whose fault has one clear reading, and
    return those that are valid now."""
    root = work_dir(spark, "repairs")
    exports.write_repairs(landing_lines(spark, tables_dir), root)
    return exports.read_repaired(spark, root)


def monthly_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A profile of every record column per landing month."""
    return profile.monthly_column_profile(landing_lines(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer, on the last date and four weeks before."""
    return recommendations.product_recommendations(settled_transactions(spark, tables_dir))


def quarantined_rejects_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected landing records with their first broken rule to a
    quarantine folder (the valid summary is written beside it) and read the
    quarantine back."""
    root = work_dir(spark, "quarantine-run")
    records = landing_records(landing_lines(spark, tables_dir), keep=[])
    sinks.write_quarantine(records, f"{root}/quarantine")
    summary_rows = summary.summarize_transactions(validate.valid_transactions(records), ordered=False)
    report_job.write_partitioned_summary(summary_rows, f"{root}/summary")
    return sinks.read_quarantine(spark, f"{root}/quarantine")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gen_requests").select("request_id", "output_name", "row_count")


def generate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every requested sample as CSV files and return its rows as text fields."""
    requests, _ = _written_samples(spark, tables_dir)
    return generator.generate_transactions(requests)


def _written_samples(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    requests = _requests(spark, tables_dir)
    root = work_dir(spark, "samples")
    generator.write_samples(requests, root)
    return requests, root


def _read_samples(requests: DataFrame, root: str) -> DataFrame:
    """The written samples through the report's reader, with their request."""
    frames = [
        read_transactions(requests.sparkSession, generator.sample_path(root, output_name)).withColumns(
            {"request_id": F.lit(request_id).cast("long"), "output_name": F.lit(output_name)}
        )
        for request_id, output_name, _ in generator.requested_samples(requests)
    ]
    return reduce(DataFrame.union, frames)


def generated_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each requested sample as a headered CSV file set and report what
    was written, read back from the files."""
    requests, root = _written_samples(spark, tables_dir)
    written = _read_samples(requests, root).groupBy("request_id", "output_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows_written"),
        F.count_distinct("transaction_id").cast("long").alias("distinct_ids"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return written.select(
        "request_id", "output_name", "rows_written", "distinct_ids", "first_event_ts", "last_event_ts"
    )


def generated_roundtrip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate each sample, read it back with the report's reader and count
    raw, malformed and valid records."""
    requests, root = _written_samples(spark, tables_dir)
    back = _read_samples(requests, root)
    counts = back.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("long").alias("raw_rows"),
        F.count_if(F.col(CORRUPT_COLUMN).isNotNull()).cast("long").alias("malformed_rows"),
        F.count_if(F.coalesce(is_valid(), F.lit(False))).cast("long").alias("valid_rows"),
    )
    return counts.select("request_id", "raw_rows", "malformed_rows", "valid_rows")


def generated_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report over each generated sample, keyed by request."""
    requests, root = _written_samples(spark, tables_dir)
    enriched = validate.valid_transactions(_read_samples(requests, root))
    per_file = summary.summarize_transactions(enriched, ["request_id", *REPORT_KEYS], ordered=False)
    return per_file.select("request_id", *SUMMARY_COLUMNS)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments by recency, frequency and spend."""
    return modeling.customer_segments(enriched_transactions(spark, tables_dir))


def refund_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk that each sale of the last four weeks is refunded or charged
    back, learned from earlier sales whose final status is known."""
    return modeling.refund_risk_model(settled_transactions(spark, tables_dir))


def suspected_double_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that repeat another within ten minutes, with that other sale."""
    return double_charges.suspected_double_charges(settled_transactions(spark, tables_dir))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-week daily net revenue forecast per region."""
    return modeling.daily_revenue_forecast(enriched_transactions(spark, tables_dir))
