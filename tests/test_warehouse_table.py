"""The warehouse table: days in their own folders, and batches that can be written again."""

import datetime as dt

from shoplens.sources.warehouse import warehouse_add, warehouse_load, warehouse_scan
from tests.test_plans import plan_of


def batch(spark, *rows):
    """Made-up events (time, category, amount)."""
    return spark.createDataFrame([(t, "u1", c, a, "paid") for t, c, a in rows],
                                 "event_time string, user_id string, category string, amount double, status string") \
        .selectExpr("cast(event_time as timestamp_ntz) as event_time", "user_id", "category", "cast(amount as decimal(18,2)) as amount", "status")


def test_repeated_batch_adds_nothing(spark, scratch):
    first = batch(spark, ("2026-04-01 10:00:00", "toys", 1.0), ("2026-04-02 10:00:00", "toys", 2.0))
    second = batch(spark, ("2026-04-01 11:00:00", "books", 4.0), ("2026-04-01 11:00:00", "books", 4.0))
    for rows, batch_id in ((first, 0), (second, 1), (second, 1), (first, 0)):
        warehouse_add(rows, f"{scratch}/w", batch_id)
    assert sorted(float(r["amount"]) for r in warehouse_scan(spark, f"{scratch}/w").collect()) == [1.0, 2.0, 4.0, 4.0]


def test_date_filter_reads_only_its_days(spark, scratch):
    rows = [(f"2026-04-0{d} 0{d}:00:00", "u", "toys", float(d), "paid") for d in range(1, 8)] + [("not a time", "u", "toys", 9.0, "paid")]
    warehouse_load(spark.createDataFrame(rows, "event_time string, user_id string, category string, amount double, status string"), f"{scratch}/w")
    table = warehouse_scan(spark, f"{scratch}/w")
    assert table.count() == 8 and table.columns == ["event_time", "user_id", "category", "amount", "status"]
    some = warehouse_scan(spark, f"{scratch}/w", first=dt.date(2026, 4, 3), last=dt.date(2026, 4, 4))
    assert sorted(float(r["amount"]) for r in some.collect()) == [3.0, 4.0]
    assert "PartitionFilters: [isnotnull(day" in plan_of(some)
