"""Landing files held as a line table, and transaction CSV read from files.

A landing file is every ``(file_name, line_no, line, landed_at)`` row with one
file name, in line order. Records are parsed line by line with ``from_csv``,
the same CSV parser Spark's file reader uses, which keeps the file name, line
number and landing time next to each record and needs no shuffle: a file's
first line is its header and is skipped whatever it holds, empty lines are
skipped, and a record with the wrong field count or an unparsable number is
kept with its whole line in ``_corrupt_record``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schema import (
    CORRUPT_COLUMN,
    CSV_READ_OPTIONS,
    RAW_SCHEMA,
    RECORD_COLUMNS,
    RECORD_PARSE_OPTIONS,
)

FILE_COLUMNS = ["file_name", "line_no", "landed_at"]

_RAW_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)


def is_record_line() -> Column:
    """A line that holds a record: not a file's first line and not empty."""
    return (F.col("line_no") > 1) & (F.col("line") != "")


def parse_record(line: Column | str = "line") -> Column:
    """Struct of the thirteen raw columns parsed from one CSV record line."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, _RAW_DDL, RECORD_PARSE_OPTIONS)


def landing_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of the landing files: the thirteen raw columns, then
    the ``keep`` file columns (file_name, line_no, landed_at by default)."""
    keep = FILE_COLUMNS if keep is None else keep
    records = lines.where(is_record_line())
    # inline keeps later filters above the parser, so each line is parsed once
    return records.select(*keep, F.inline(F.array(parse_record()))).select(*RAW_SCHEMA.fieldNames(), *keep)


def read_transactions(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Headered transaction CSV files (a file, folder or list of them) with
    the fixed schema, fields bound by position and malformed records kept.

    Every record is judged whole, whichever columns a query selects: the
    always-true comparison below makes the reader convert all its fields."""
    reader = spark.read.schema(RAW_SCHEMA).options(**CSV_READ_OPTIONS)
    paths = [path] if isinstance(path, str) else list(path)
    converted = F.hash(*RECORD_COLUMNS) >= F.lit(-(1 << 31))
    frames = [reader.csv(p).select(*RAW_SCHEMA.fieldNames()).where(converted) for p in paths]
    return reduce(DataFrame.unionByName, frames)


def file_contents_key(lines: DataFrame) -> DataFrame:
    """Per file: landing time, line count and a 160-bit order-sensitive
    fingerprint of its content (line numbers hashed with the lines and
    combined with XOR, which merges map-side without collecting lines)."""
    h1 = F.xxhash64("line_no", "line")
    h2 = F.xxhash64("line", "line_no", F.lit("b"))
    h3 = F.hash("line_no", "line").cast("long")
    return lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.bit_xor(h1).alias("_h1"),
        F.bit_xor(h2).alias("_h2"),
        F.bit_xor(h3).alias("_h3"),
    )


__all__ = [
    "CORRUPT_COLUMN",
    "FILE_COLUMNS",
    "file_contents_key",
    "is_record_line",
    "landing_records",
    "parse_record",
    "read_transactions",
]
