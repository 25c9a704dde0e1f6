"""Scalar column expressions, all built from Spark's codegen-able functions.

Dates and hours are derived from epoch seconds, so results do not depend on
the session time zone: event times are read as UTC wherever the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import EVENT_TS_FORMAT

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(event_ts: Column | str = "event_ts") -> Column:
    """Strictly parse ``yyyy-MM-dd'T'HH:mm:ss`` text as a UTC instant.

    Spaces, a trailing ``Z``, fractions, unpadded fields and impossible dates
    give null. A fixed ``+0000`` offset is appended to the text and parsed with
    it, which pins the instant to UTC whatever the session time zone is.
    """
    text = _col(event_ts)
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(EVENT_TS_FORMAT + "Z"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    secs = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_HOUR)) * F.lit(SECONDS_PER_HOUR)
    return F.timestamp_seconds(secs)


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def gross_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price, in double, not rounded."""
    return _col(quantity) * _col(unit_price)


def round_cents(amount: Column | str) -> Column:
    """Round half-up to cents on the double's shortest decimal form (1.005 -> 1.01)."""
    return F.round(_col(amount), 2)


def net_amount(gross: Column | str = "gross_amount", discount_pct: Column | str = "discount_pct") -> Column:
    """Discounted amount of one row, rounded to cents per row."""
    return round_cents(_col(gross) * (F.lit(1.0) - _col(discount_pct)))
