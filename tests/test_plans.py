"""Physical plans: pushdown, pruning, broadcast joins, top-k, and no Python in relational jobs."""

import contextlib
import io
import re

import pytest

from shoplens.plans import events, monitoring, sales, warehouse
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [sales.category_sales, sales.top_transactions, sales.department_summary,
                                 warehouse.revenue_dashboard, warehouse.kpi_avg_transaction, events.add_tax,
                                 events.late_arrival_report, monitoring.classification_report,
                                 monitoring.confusion_matrix], ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_reach_the_scan(spark):
    plan = plan_of(sales.filter_sales(spark, data_dir("sf0.001")))
    assert "EqualTo(product_category,Electronics)" in plan and "GreaterThan(total_amount,100)" in plan
    plan = plan_of(warehouse.filter_date_range(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(event_time" in plan and "LessThan(event_time" in plan


def test_projection_is_pruned(spark):
    plan = plan_of(sales.sums_by_key(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<product_category:string,quantity:int,total_amount:int>" in plan


def test_dimension_join_is_broadcast(spark):
    plan = plan_of(sales.join_categories(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_does_not_sort_everything(spark):
    plan = plan_of(sales.top_transactions(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_dashboard_scans_once(spark):
    plan = plan_of(warehouse.revenue_dashboard(spark, data_dir("sf0.001")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1 and "Expand" in plan


def test_dashboard_keeps_kpi_card_for_an_empty_window(spark):
    import datetime as dt

    from shoplens.operators.warehouse import revenue_dashboard
    tx = spark.read.parquet(f"{data_dir('sf0.001')}/ledger_txns.parquet")
    rows = revenue_dashboard(tx, dt.date(2030, 1, 1), dt.date(2030, 1, 7)).collect()
    assert sorted((r["card"], r["metric"], r["value"]) for r in rows) == [
        ("kpi", "avg_transaction_value", None), ("kpi", "paid_share", None), ("kpi", "total_revenue", None)]
