"""Exact running sums over buckets against a brute-force sort."""

import random

from pyspark.sql import functions as F

from shoplens.operators.ranking import running_sums


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # group "hot" holds most rows, as a skewed key would
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c", None])
        rows.append((g, i, rnd.randint(0, 5)))
    return rows


def test_running_sums_match_brute_force(spark, scratch):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k long, w long")
    out = running_sums(df, ["g"], ["k"], {"rank": F.lit(1), "w": F.col("w")}, next_of="k", buckets=7,
                       stage_dir=f"{scratch}/stage")
    got = {(r["g"], r["k"]): r for r in out.collect()}
    assert len(got) == len(rows)
    by_group = {}
    for g, k, w in rows:
        by_group.setdefault(g, []).append((k, w))
    for g, items in by_group.items():
        items.sort()
        before = 0
        for pos, (k, w) in enumerate(items):
            r = got[(g, k)]
            assert r["rank_before"] == pos
            assert r["rank_total"] == len(items)
            assert r["w_before"] == before
            assert r["w_total"] == sum(x for _, x in items)
            nxt = items[pos + 1][0] if pos + 1 < len(items) else None
            assert r["next_k"] == nxt
            before += w


def test_running_sums_do_not_depend_on_bucket_count(spark, scratch):
    df = spark.createDataFrame(_rows(200, 3), "g string, k long, w long")
    a = running_sums(df, ["g"], ["k"], buckets=1, stage_dir=f"{scratch}/a").collect()
    b = running_sums(df.repartition(5), ["g"], ["k"], buckets=13, stage_dir=f"{scratch}/b").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_large_input_plan_is_partitioned_by_bucket(spark, scratch):
    df = spark.createDataFrame(_rows(50), "g string, k long, w long")
    out = running_sums(df, ["g"], ["k"], buckets=4, stage_dir=f"{scratch}/stage")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan


def test_hot_group_spreads_over_buckets(spark, scratch):
    rows = _rows(2000, 13)
    df = spark.createDataFrame(rows, "g string, k long, w long")
    running_sums(df, ["g"], ["k"], buckets=8, stage_dir=f"{scratch}/stage").count()
    staged = spark.read.parquet(f"{scratch}/stage")
    hot = [r[0] for r in staged.where(F.col("g") == "hot").groupBy("_bucket").count().collect()]
    assert len(hot) >= 4
    biggest = staged.groupBy("_bucket").count().agg(F.max("count")).first()[0]
    assert biggest < 0.4 * len(rows)
