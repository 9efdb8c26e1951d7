"""General table operations on small made-up rows."""

import datetime as dt

from shoplens.functions.money import display_amount
from shoplens.operators import relational as rel
from shoplens.operators.registry import resolve_model


def _sales(spark):
    # made-up sales with spaced column names and nulls
    return spark.createDataFrame(
        [(1, "Beauty", 2, 100), (2, "Beauty", None, 50), (3, None, 1, None), (4, "Books", 3, 30)],
        "`Transaction ID` int, `Product Category` string, Quantity int, `Total Amount` int")


def test_sql_over_views(spark):
    out = rel.sql_over_views(spark, "SELECT `Product Category` AS c, sum(`Total Amount`) AS s FROM sales "
                                    "GROUP BY 1", sales=_sales(spark))
    assert {r["c"]: r["s"] for r in out.collect()} == {"Beauty": 150, None: None, "Books": 30}


def test_resolve_model_by_version_run_and_latest(spark):
    t = dt.datetime(2026, 3, 1)
    runs = spark.createDataFrame(
        [("a", "m", t, "FINISHED", "uri-a"), ("b", "m", t + dt.timedelta(hours=1), "FINISHED", "uri-b"),
         ("c", "m", t + dt.timedelta(hours=2), "FAILED", None)],
        "run_id string, model_name string, started_at timestamp, status string, model_uri string")
    assert resolve_model(runs, "m").first()["model_uri"] == "uri-b"
    assert resolve_model(runs, "m", version=1).first()["model_uri"] == "uri-a"
    assert resolve_model(runs, "m", run_id="b").first()["version"] == 2
