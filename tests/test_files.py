"""File readers and writers: numbered lines across file splits, round trips."""

import os

from shoplens.sources.files import csv_sink, json_sink, parquet_sink, read_csv_report, read_json_lines, text_lines


def test_line_numbers_across_many_splits(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    # made-up lines: numbered text, empty lines, carriage returns before the newline
    expected = {}
    for f in range(3):
        lines = [("" if i % 97 == 0 else f"file {f} line {i + 1}" + ("\r" if i % 13 == 0 else ""))
                 for i in range(3000 + 500 * f)]
        with open(os.path.join(folder, f"part_{f}.txt"), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.update({(f"part_{f}.txt", i + 1): line.rstrip("\r") for i, line in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = text_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 10
        got = {(r["file_name"], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_round_trips_keep_values_and_types(spark, scratch):
    # made-up rows with a comma, a quote, leading blanks, a tab and nulls
    df = spark.createDataFrame([(1, " a, b", 1.5, None), (2, 'say "x"\t', None, "z")],
                               "id int, s string, d double, t string")
    csv_sink(df, f"{scratch}/csv")
    csv_sink(df, f"{scratch}/csv")
    assert sorted(read_csv_report(spark, f"{scratch}/csv", df.schema).collect()) == sorted(df.collect())
    json_sink(df, f"{scratch}/json")
    assert sorted(read_json_lines(spark, f"{scratch}/json", df.schema).collect()) == sorted(df.collect())
    parquet_sink(df, f"{scratch}/pq")
    parquet_sink(df, f"{scratch}/pq")
    back = spark.read.parquet(f"{scratch}/pq")
    assert back.schema == df.schema and sorted(back.collect()) == sorted(df.collect())


def test_warehouse_load_replaces_a_catalog_table(spark):
    from shoplens.sources.warehouse import warehouse_load, warehouse_scan
    # made-up raw rows: a valid time, an impossible date, a NaN and a half-cent amount
    raw = spark.createDataFrame([("2026-03-01 10:00:00", "u1", " Books", 2.675, "paid"),
                                 ("2026-02-30 10:00:00", None, "toys", float("nan"), "PAID")],
                                "event_time string, user_id string, category string, amount double, status string")
    warehouse_load(raw, table="shoplens_test_events")
    warehouse_load(raw, table="shoplens_test_events")
    back = warehouse_scan(spark, table="shoplens_test_events").orderBy("user_id").collect()
    assert len(back) == 2
    assert str(back[1]["amount"]) == "2.68" and back[1]["category"] == " Books"
    assert back[0]["event_time"] is None and back[0]["amount"] is None
    spark.sql("DROP TABLE shoplens_test_events")


def test_command_line_runs_a_job(spark, scratch, capsys):
    from shoplens.__main__ import main, resolve
    from shoplens.plans import sales
    from tests.conftest import data_dir
    assert resolve("sales.sales_totals") is sales.sales_totals
    main(["sales.sales_totals", data_dir("sf0.001"), "--out", f"{scratch}/totals"])
    assert spark.read.parquet(f"{scratch}/totals").count() == 1
