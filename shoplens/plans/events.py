"""Batch jobs over the raw shop event feed: cleaning, taxed paid events, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import events as ops
from shoplens.plans.common import table

# The raw feed cleaned: strict time parse, spaces trimmed and lower case, bad amounts out.
_CLEAN = """
SELECT try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time, user_id,
       lower(trim(category, ' ')) AS category, amount, lower(trim(status, ' ')) AS status, arrived_at
FROM shop_events
WHERE try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount) AND amount >= 0
"""

CLEAN_EVENTS_SQL = f"SELECT event_time, user_id, category, amount, status FROM ({_CLEAN})"

ADD_TAX_SQL = f"""
SELECT event_time, user_id, category, amount, status,
       CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) * 1.23, 2) AS DOUBLE) AS amount_with_tax
FROM ({_CLEAN}) WHERE status = 'paid'
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT category, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(timezone('UTC', event_time)) > 600000000) AS late_events,
       CAST(floor(max(epoch_us(arrived_at) - epoch_us(timezone('UTC', event_time))) / 1000000) AS BIGINT)
         AS max_lateness_seconds
FROM ({_CLEAN}) WHERE status = 'paid' GROUP BY category
"""


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw event feed cleaned: strict time parse, trimmed lower-case texts, unusable amounts dropped."""
    return ops.clean_events(table(spark, base_dir, "shop_events").select(*ops.EVENT_COLUMNS))


def add_tax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned paid events with the amount including 23% tax, rounded half up per row."""
    return ops.paid_events_with_tax(table(spark, base_dir, "shop_events"))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category of paid events: rows, rows arriving over 10 minutes late, worst lateness in seconds."""
    return ops.late_arrival_report(table(spark, base_dir, "shop_events"))
