"""Monthly profiles of the landing records' columns, to notice changes in what
senders deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start, utc_date
from ledgerline.schema import CORRUPT_COLUMN, RECORD_COLUMNS, RECORD_TYPES
from ledgerline.session import settings, staged
from ledgerline.sources.landing import landing_records

#: Most values of a month differ, and a task holds all that it reads: larger inputs get more tasks.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def _value(column: str) -> Column:
    """A column's name and value: numbers also as a double, where minus zero is
    zero, so that equal numbers have equal text."""
    number, text = F.lit(None).cast("double"), F.col(column)
    if column in RECORD_TYPES:
        number = F.col(column).cast("double") + F.lit(0.0)
        text = F.when(F.isnan(number), F.lit("NaN")).otherwise((F.col(column) + F.lit(0).cast(RECORD_TYPES[column])).cast("string"))
    return F.struct(F.lit(column).alias("column_name"), text.alias("text"), number.alias("number"))


def monthly_column_profile(lines: DataFrame) -> DataFrame:
    """Per landing month and record column, over the well-formed records of the
    landing files: records, nulls, blank and distinct values, the range of
    numbers and the commonest value (ties: the smallest).

    Records are parsed once. Equal values of a month are counted together before
    anything is compared, so a value that fills a column is one row a task.
    The profile is made at once, in tasks of bounded size, and kept in a work folder."""
    records = landing_records(lines, keep=["landed_at"]).where(F.col(CORRUPT_COLUMN).isNull())
    month = month_start(utc_date("landed_at")).alias("landing_month")
    values = records.select(month, F.inline(F.array(*map(_value, RECORD_COLUMNS))))
    counted = values.groupBy("landing_month", "column_name", "text", "number").agg(F.count("*").alias("n"))
    known, number = F.col("text").isNotNull(), F.when(~F.isnan("number"), F.col("number"))
    commonest = F.min(F.when(known, F.struct((-F.col("n")).alias("order"), "number", "text")))
    profile = counted.groupBy("landing_month", "column_name").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("text").rlike("^ +$"), F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("text").alias("distinct_values"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        commonest.alias("top"),
    )
    profile = profile.select(
        "landing_month", "column_name", "records", "nulls", "blanks", "distinct_values", "min_number", "max_number",
        F.col("top.text").alias("top_value"), F.coalesce(-F.col("top.order"), F.lit(0)).alias("top_count"),
    )
    with settings(lines.sparkSession, SMALL_TASKS):
        return staged(profile, "column-profile")
