"""Repairs of rejected landing records whose fault has one clear reading.

Repairs work on a record's text fields, and the repaired record is parsed and
validated like any other, so nothing passes that the report would reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.rules import is_valid
from ledgerline.operators.validate import rejected, valid_transactions
from ledgerline.schema import CORRUPT_COLUMN, RAW_SCHEMA, RECORD_COLUMNS, RECORD_PARSE_OPTIONS
from ledgerline.sources.landing import FILE_COLUMNS, is_record_line, parse_record

_EXTRA = "extra_field"
#: Date and time with the faults that are repaired: spaces around, a space for the
#: T, a month or day of one digit, fractions of a second and a final Z.
_TIME = r"^ *(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d+)?Z? *$"
_GROUPED = r"^\d{1,3}(,\d{3})+(\.\d+)?$"
_PERCENT = r"^\d+(\.\d+)?%$"
_WHOLE = r"^\d+(\.0+)?$"
#: Spaces are part of a field, as in the landing reader.
_WRITE_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _text_fields(line: Column) -> Column:
    """The twelve fields of a record line as text; null if it has more or fewer,
    unless it has one more that is empty."""

    def parsed(columns: list[str]) -> Column:
        ddl = ", ".join(f"{c} string" for c in [*columns, CORRUPT_COLUMN])
        return F.from_csv(line, ddl, RECORD_PARSE_OPTIONS)

    def fields(record: Column) -> Column:
        return F.struct(*(record[c].alias(c) for c in RECORD_COLUMNS))

    plain, longer = parsed(RECORD_COLUMNS), parsed([*RECORD_COLUMNS, _EXTRA])
    emptied = longer[CORRUPT_COLUMN].isNull() & (F.coalesce(longer[_EXTRA], F.lit("")) == "")
    return F.when(plain[CORRUPT_COLUMN].isNull(), fields(plain)).when(emptied, fields(longer))


def repaired_time(text: Column) -> Column:
    """An event time in the report's format where only its writing differs."""

    def part(group: int) -> Column:
        return F.regexp_extract(text, _TIME, group)

    date = F.concat_ws("-", part(1), F.lpad(part(2), 2, "0"), F.lpad(part(3), 2, "0"))
    return F.when(text.rlike(_TIME), F.concat(date, F.lit("T"), part(4))).otherwise(text)


def repaired_price(text: Column) -> Column:
    """A price without commas between groups of three digits."""
    return F.when(text.rlike(_GROUPED), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def repaired_discount(text: Column) -> Column:
    """A discount as a fraction where it was written as a percentage."""
    number = F.regexp_replace(text, "%", "").cast("decimal(30,10)")
    percent = text.rlike(_PERCENT) | (text.rlike(_WHOLE) & number.between(2, 100))
    return F.when(percent, (number / 100).cast("double").cast("string")).otherwise(text)


_REPAIRS = {"event_ts": repaired_time, "unit_price": repaired_price, "discount_pct": repaired_discount}


def attempted_repairs(lines: DataFrame) -> DataFrame:
    """Every rejected record of the landing files: file columns, ``record`` (its
    thirteen columns as parsed), ``fixed`` (after repair) and ``line``."""
    records = lines.where(is_record_line()).select(*FILE_COLUMNS, "line", F.inline(F.array(parse_record())))
    bad = rejected(records).select(*FILE_COLUMNS, "line", F.struct(*RAW_SCHEMA.fieldNames()).alias("record"))
    split = bad.withColumn("fields", F.element_at(F.transform(F.array("line"), _text_fields), 1))
    fields = F.struct(*(_REPAIRS.get(c, lambda text: text)(F.col("fields")[c]).alias(c) for c in RECORD_COLUMNS))
    text = F.when(F.col("fields").isNotNull(), F.to_csv(fields, _WRITE_OPTIONS))
    return split.select(*FILE_COLUMNS, "line", "record", F.element_at(F.transform(F.array(text), parse_record), 1).alias("fixed"))


def repaired_records(attempts: DataFrame) -> DataFrame:
    """The repaired records that are valid now, enriched, with their file columns."""
    return valid_transactions(attempts.where("fixed is not null").select(*FILE_COLUMNS, "fixed.*"))


def beyond_repair(attempts: DataFrame) -> DataFrame:
    """The records that stay rejected, as they were parsed."""
    own = attempts.select(*FILE_COLUMNS, "record", "fixed.*").withColumn("valid", F.coalesce(is_valid(), F.lit(False)))
    return own.where("not valid").select(*FILE_COLUMNS, "record.*")
