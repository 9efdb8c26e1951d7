"""Text and time cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of event times in the raw feed (UTC wall clock).
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Trim spaces at both ends and lower-case; tabs and other white space stay."""
    return F.lower(F.trim(_col(c)))


def parse_event_time(c, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Text to timestamp; malformed or impossible times (2026-02-30) give null, never an error."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_event_time_ntz(c, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Like :func:`parse_event_time`, but a zone-less timestamp holding the same wall clock."""
    return parse_event_time(c, fmt).cast("timestamp_ntz")


def strip_bom(c) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(c), "^﻿", "")
