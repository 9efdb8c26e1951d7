"""Warehouse jobs: load the raw event feed as a typed table, and revenue reports and KPI
cards over the warehouse transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import warehouse as ops
from shoplens.plans.common import table
from shoplens.session import new_work_dir
from shoplens.sources.files import json_sink, read_json_lines
from shoplens.sources.warehouse import warehouse_load as load, warehouse_scan

# Calendar days of the date-range listing and of the dashboard's shared filter.
RANGE_FIRST, RANGE_LAST = dt.date(2026, 4, 3), dt.date(2026, 4, 5)
DASHBOARD_FIRST, DASHBOARD_LAST = dt.date(2026, 4, 1), dt.date(2026, 4, 7)

# Mean of paid amounts in cents, rounded half up, as decimal(16,2).
_AVG_PAID = """CAST(sign(sum(amount) FILTER (WHERE status = 'paid'))
    * ((2 * abs(CAST(sum(amount) FILTER (WHERE status = 'paid') * 100 AS HUGEINT))
        + count(amount) FILTER (WHERE status = 'paid'))
       // (2 * count(amount) FILTER (WHERE status = 'paid'))) / 100 AS DECIMAL(16,2))"""

PAID_TRANSACTIONS_SQL = "SELECT * FROM ledger_txns WHERE status = 'paid'"

DASHBOARD_FILTER_CHOICES_SQL = """
SELECT day_filter, category_filter, status_filter, count(*) AS events,
  CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
  CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + count(amount)) // (2 * count(amount))) / 100
    AS DECIMAL(16,2)) AS avg_transaction_value
FROM (SELECT CAST(event_time AS DATE) AS day_filter, category AS category_filter, status AS status_filter, amount
      FROM ledger_txns)
GROUP BY CUBE (day_filter, category_filter, status_filter)
HAVING (grouping(day_filter) = 1 OR day_filter IS NOT NULL)
  AND (grouping(category_filter) = 1 OR category_filter IS NOT NULL)
  AND (grouping(status_filter) = 1 OR status_filter IS NOT NULL)
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS events, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM ledger_txns WHERE status = 'paid' GROUP BY category ORDER BY revenue DESC
"""

EXPORT_RESULT_JSON_SQL = REVENUE_BY_CATEGORY_SQL

DAILY_TREND_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS events,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM ledger_txns WHERE status = 'paid' GROUP BY 1 ORDER BY 1
"""

WEEKLY_TREND_SQL = """
SELECT CAST(date_trunc('week', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS week_start,
       count(*) AS events, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM ledger_txns WHERE status = 'paid' GROUP BY 1 ORDER BY 1
"""

KPI_TOTAL_REVENUE_SQL = """
SELECT CAST(sum(amount) FILTER (WHERE status = 'paid') AS DECIMAL(22,2)) AS total_revenue FROM ledger_txns
"""

KPI_AVG_TRANSACTION_SQL = f"SELECT {_AVG_PAID} AS avg_transaction_value FROM ledger_txns"

KPI_PAID_SHARE_SQL = """
SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 'paid') / count(*) END
       AS paid_share FROM ledger_txns
"""

FILTER_DATE_RANGE_SQL = """
SELECT * FROM ledger_txns
WHERE timezone('UTC', event_time) >= TIMESTAMP '2026-04-03 00:00:00'
  AND timezone('UTC', event_time) < TIMESTAMP '2026-04-06 00:00:00'
"""

REVENUE_DASHBOARD_SQL = f"""
WITH f AS (
  SELECT category, strftime(CAST(timezone('UTC', event_time) AS DATE), '%Y-%m-%d') AS day, amount, status
  FROM ledger_txns
  WHERE timezone('UTC', event_time) >= TIMESTAMP '2026-04-01 00:00:00'
    AND timezone('UTC', event_time) < TIMESTAMP '2026-04-08 00:00:00'),
cat AS (SELECT category AS key, count(*) AS events, sum(amount) AS revenue
        FROM f WHERE status = 'paid' GROUP BY category),
d AS (SELECT day AS key, count(*) AS events, sum(amount) AS revenue
      FROM f WHERE status = 'paid' GROUP BY day),
k AS (SELECT CAST(sum(amount) FILTER (WHERE status = 'paid') AS DOUBLE) AS total_revenue,
             CAST({_AVG_PAID} AS DOUBLE) AS avg_transaction_value,
             CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 'paid') / count(*) END
               AS paid_share
      FROM f)
SELECT 'revenue_by_category' AS card, key, 'events' AS metric, CAST(events AS DOUBLE) AS value FROM cat
UNION ALL SELECT 'revenue_by_category', key, 'revenue', CAST(revenue AS DOUBLE) FROM cat
UNION ALL SELECT 'daily_trend', key, 'events', CAST(events AS DOUBLE) FROM d
UNION ALL SELECT 'daily_trend', key, 'revenue', CAST(revenue AS DOUBLE) FROM d
UNION ALL SELECT 'kpi', NULL, 'total_revenue', total_revenue FROM k
UNION ALL SELECT 'kpi', NULL, 'avg_transaction_value', avg_transaction_value FROM k
UNION ALL SELECT 'kpi', NULL, 'paid_share', CAST(paid_share AS DOUBLE) FROM k
"""

WAREHOUSE_LOAD_SQL = """
SELECT CAST(try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time, user_id, category,
       CASE WHEN isnan(amount) THEN NULL ELSE CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) END AS amount,
       status
FROM shop_events
"""


def paid_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse transactions whose status is exactly 'paid'."""
    return ops.paid_transactions(table(spark, base_dir, "ledger_txns"))


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid rows and revenue per category, highest revenue first."""
    return ops.revenue_by_category(table(spark, base_dir, "ledger_txns"))


def daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid rows and revenue per UTC calendar day; days without paid rows are absent."""
    return ops.daily_trend(table(spark, base_dir, "ledger_txns"))


def weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid rows and revenue per calendar week starting on Monday."""
    return ops.weekly_trend(table(spark, base_dir, "ledger_txns"))


def kpi_total_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue of paid transactions."""
    return ops.kpi_total_revenue(table(spark, base_dir, "ledger_txns"))


def kpi_avg_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean paid amount, exact and rounded half up to cents."""
    return ops.kpi_avg_transaction(table(spark, base_dir, "ledger_txns"))


def kpi_paid_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid transactions as a percentage of all transactions."""
    return ops.kpi_paid_share(table(spark, base_dir, "ledger_txns"))


def filter_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions on 3 to 5 April 2026 (UTC), both days whole."""
    return ops.filter_date_range(table(spark, base_dir, "ledger_txns"), RANGE_FIRST, RANGE_LAST)


def dashboard_filter_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, revenue and mean amount for every choice of the day, category and status filters."""
    return ops.dashboard_filter_choices(table(spark, base_dir, "ledger_txns"))


def revenue_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard cards (revenue by category, daily trend, KPIs) for 1 to 7 April 2026, as one table."""
    return ops.revenue_dashboard(table(spark, base_dir, "ledger_txns"), DASHBOARD_FIRST, DASHBOARD_LAST)


def export_result_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export paid revenue per category as JSON lines (replacing earlier output) and read it back."""
    result = ops.revenue_by_category(table(spark, base_dir, "ledger_txns"))
    out = out_dir or f"{new_work_dir(spark, 'export_result_json')}/revenue_by_category"
    json_sink(result, out)
    return read_json_lines(spark, out, result.schema)


def warehouse_load(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Load the raw event rows as the typed warehouse table (replacing it) and read it back."""
    events = table(spark, base_dir, "shop_events")
    where = location or f"{new_work_dir(spark, 'warehouse')}/events"
    load(events, where)
    return warehouse_scan(spark, where)
