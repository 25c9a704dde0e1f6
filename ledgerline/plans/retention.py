"""Upkeep of the written transaction table: erasing customers who have left, and
merging small files. Both replace only the date folders that need it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.folders import FILE_BYTES, data_files, finish_replacement, folder_sizes, replace_folders
from ledgerline.plans.sinks import ENRICHED_SCHEMA, read_enriched

KEEP_DAYS = 365
SMALL_FILE_BYTES = 64 << 20
LARGE_FILE_BYTES = 2 * FILE_BYTES


def inactive_customers(table: DataFrame, keep_days: int = KEEP_DAYS) -> DataFrame:
    """(customer_id) of those whose latest sale is more than ``keep_days`` before
    the table's latest."""
    latest = table.agg(F.max("event_date")).scalar()
    own = table.groupBy("customer_id").agg(F.max("event_date").alias("last_date"))
    return own.where(F.col("last_date") < F.date_sub(latest, keep_days)).select("customer_id")


def erase_inactive_customers(spark: SparkSession, table_path: str, work_path: str, keep_days: int = KEEP_DAYS) -> int:
    """Erases all records of inactive customers from the date-partitioned table
    and returns how many date folders were replaced. Run again after a stop with
    the same ``work_path``, it completes what was begun."""
    done = finish_replacement(spark, table_path, work_path, ENRICHED_SCHEMA, "event_date")
    table = read_enriched(spark, table_path)
    gone = inactive_customers(table, keep_days)
    touched = table.select("event_date", "customer_id").join(gone, "customer_id", "left_semi")
    dates = [row[0] for row in touched.select("event_date").distinct().collect()]  # calendar days
    if not dates:
        return done
    sizes = folder_sizes(spark, table_path, "event_date")
    kept = table.where(F.col("event_date").isin(dates)).join(gone, "customer_id", "left_anti")
    return done + replace_folders(
        table_path, work_path, kept.select(table.columns), "event_date", {date: sizes[date] for date in dates}
    )


def compact_table(spark: SparkSession, table_path: str, work_path: str) -> int:
    """Merges the files of date folders that hold several small ones, or one that
    is too large, and returns how many folders were replaced. Afterwards no folder
    has more than one file under ``SMALL_FILE_BYTES``. The table must be one that
    batches append to; a streaming file sink lists its files in a log of its own."""
    done = finish_replacement(spark, table_path, work_path, ENRICHED_SCHEMA, "event_date")
    folders = data_files(spark, table_path, "event_date").groupBy("event_date").agg(
        F.sum("bytes").alias("size"), F.count_if(F.col("bytes") < SMALL_FILE_BYTES).alias("small"), F.max("bytes").alias("largest")
    )
    scattered = folders.where((F.col("small") > 1) | (F.col("largest") > LARGE_FILE_BYTES)).select("event_date", "size")
    sizes = dict(map(tuple, scattered.collect()))
    rows = read_enriched(spark, table_path).where(F.col("event_date").isin(list(sizes)))
    return done + replace_folders(table_path, work_path, rows, "event_date", sizes)
