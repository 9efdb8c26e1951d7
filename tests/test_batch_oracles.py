"""Batch jobs against DuckDB oracles over the shop tables at two sizes."""

import pytest

from shoplens.plans import events, orders, sales, warehouse
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (sales.sales_totals, sales.SALES_TOTALS_SQL),
    (sales.sums_by_key, sales.SUMS_BY_KEY_SQL),
    (sales.category_summary, sales.CATEGORY_SUMMARY_SQL),
    (sales.category_sales, sales.CATEGORY_SALES_SQL),
    (sales.category_gender_sales, sales.CATEGORY_GENDER_SALES_SQL),
    (sales.filter_sales, sales.FILTER_SALES_SQL),
    (sales.top_transactions, sales.TOP_TRANSACTIONS_SQL),
    (sales.join_categories, sales.JOIN_CATEGORIES_SQL),
    (sales.department_summary, sales.DEPARTMENT_SUMMARY_SQL),
    (sales.parquet_sales_roundtrip, sales.PARQUET_SALES_ROUNDTRIP_SQL),
    (warehouse.paid_transactions, warehouse.PAID_TRANSACTIONS_SQL),
    (warehouse.dashboard_filter_choices, warehouse.DASHBOARD_FILTER_CHOICES_SQL),
    (sales.sql_over_views, sales.HIGH_MARGIN_CUSTOMERS_SQL.format(sales="retail_txns", categories="product_dims")),
    (warehouse.revenue_by_category, warehouse.REVENUE_BY_CATEGORY_SQL),
    (warehouse.daily_trend, warehouse.DAILY_TREND_SQL),
    (warehouse.weekly_trend, warehouse.WEEKLY_TREND_SQL),
    (warehouse.kpi_total_revenue, warehouse.KPI_TOTAL_REVENUE_SQL),
    (warehouse.kpi_avg_transaction, warehouse.KPI_AVG_TRANSACTION_SQL),
    (warehouse.kpi_paid_share, warehouse.KPI_PAID_SHARE_SQL),
    (warehouse.filter_date_range, warehouse.FILTER_DATE_RANGE_SQL),
    (warehouse.revenue_dashboard, warehouse.REVENUE_DASHBOARD_SQL),
    (warehouse.export_result_json, warehouse.EXPORT_RESULT_JSON_SQL),
    (warehouse.warehouse_load, warehouse.WAREHOUSE_LOAD_SQL),
    (sales.retail_sales_deduplicated, sales.RETAIL_SALES_DEDUPLICATED_SQL),
    (sales.customer_segments, sales.CUSTOMER_SEGMENTS_SQL),
    (orders.order_backlog_by_day, orders.ORDER_BACKLOG_BY_DAY_SQL),
    (events.clean_events, events.CLEAN_EVENTS_SQL),
    (events.add_tax, events.ADD_TAX_SQL),
    (events.late_arrival_report, events.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, sf):
    base = data_dir(sf)
    assert_same(job(spark, base), duck(base), sql)
