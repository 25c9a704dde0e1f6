"""Column expressions used by the jobs: parsing, dates, amounts and rules."""

from ledgerline.functions.columns import (
    gross_amount,
    hour_start,
    month_start,
    net_amount,
    parse_event_time,
    round_cents,
    utc_date,
)
from ledgerline.functions.rules import breaks_rule, first_broken_rule, is_valid

__all__ = [
    "breaks_rule",
    "first_broken_rule",
    "gross_amount",
    "hour_start",
    "is_valid",
    "month_start",
    "net_amount",
    "parse_event_time",
    "round_cents",
    "utc_date",
]
