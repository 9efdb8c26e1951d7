"""Drift statistics against direct computations on small made-up samples."""

import math
import random

from shoplens.functions.stats import chi2_sf
from shoplens.operators.drift import column_drift, dataset_drift
from tests.conftest import data_dir


def _ecdf(xs, v):
    return sum(1 for x in xs if x <= v) / len(xs)


def _brute(ref, cur):
    vals = sorted(set(ref) | set(cur))
    ks = max(abs(_ecdf(ref, v) - _ecdf(cur, v)) for v in vals)
    w1 = sum(abs(_ecdf(ref, a) - _ecdf(cur, a)) * (b - a) for a, b in zip(vals, vals[1:]))
    mean = sum(ref) / len(ref)
    sd = math.sqrt(sum((x - mean) ** 2 for x in ref) / len(ref))
    return ks, w1 / max(sd, 0.001)


def _frames(spark, ref, cur):
    return (spark.createDataFrame([(x,) for x in ref], "x double"),
            spark.createDataFrame([(x,) for x in cur], "x double"))


def test_continuous_statistics(spark, scratch):
    rnd = random.Random(1)
    ref = [round(rnd.gauss(0, 1), 2) for _ in range(300)] + [float("nan")]
    cur = [round(rnd.gauss(0.3, 1), 2) for _ in range(200)]
    r, c = _frames(spark, ref, cur)
    ks, ws = _brute([x for x in ref if not math.isnan(x)], cur)
    got_ks = column_drift(r, c, [("x", "x")], [("x", "x")], "ks", stage_dir=f"{scratch}/a").first()
    got_w = column_drift(r, c, [("x", "x")], [("x", "x")], "wasserstein", stage_dir=f"{scratch}/b").first()
    assert abs(got_ks["score"] - ks) < 1e-12
    assert abs(got_w["score"] - ws) < 1e-9
    assert got_ks["threshold"] == 1.358 * math.sqrt((300 + 200) / (300 * 200))


def test_identical_sets_do_not_drift(spark, scratch):
    vals = [float(i % 17) for i in range(500)]
    r, c = _frames(spark, vals, vals)
    for method in ("ks", "wasserstein", "chisquare", "jensenshannon"):
        row = column_drift(r, c, [("x", "x")], [("x", "x")], method, stage_dir=f"{scratch}/{method}").first()
        assert not row["drifted"], method


def test_chi_squared_against_closed_forms(spark):
    assert abs(chi2_sf(3.84, 1) - math.erfc(math.sqrt(3.84 / 2))) < 1e-12
    assert abs(chi2_sf(5.0, 2) - math.exp(-2.5)) < 1e-12
    assert abs(chi2_sf(7.0, 4) - math.exp(-3.5) * (1 + 3.5)) < 1e-12
    ref = [0.0] * 60 + [1.0] * 40
    cur = [0.0] * 30 + [1.0] * 70
    r, c = _frames(spark, ref, cur)
    row = column_drift(r, c, [("x", "x")], [("x", "x")], "chisquare").first()
    n, m = 100, 100
    stat = 0.0
    for a, b in ((60, 30), (40, 70)):
        e1, e2 = n * (a + b) / (n + m), m * (a + b) / (n + m)
        stat += (a - e1) ** 2 / e1 + (b - e2) ** 2 / e2
    assert abs(row["score"] - math.erfc(math.sqrt(stat / 2))) < 1e-12
    assert row["drifted"]


def test_auto_picks_by_reference_size_and_distinct_values(spark, scratch):
    small_ref = spark.createDataFrame([(float(i % 50), float(i % 3)) for i in range(400)], "c double, d double")
    big_ref = spark.createDataFrame([(float(i % 50), float(i % 3)) for i in range(1500)], "c double, d double")
    cur = spark.createDataFrame([(float(i % 40), float(i % 2)) for i in range(300)], "c double, d double")
    pairs = [("c", "c"), ("d", "d")]
    small = {r["feature"]: r["method"] for r in column_drift(small_ref, cur, pairs, pairs, "auto",
                                                             stage_dir=f"{scratch}/s").collect()}
    big = {r["feature"]: r["method"] for r in column_drift(big_ref, cur, pairs, pairs, "auto",
                                                           stage_dir=f"{scratch}/b").collect()}
    assert small == {"c": "ks", "d": "chisquare"}
    assert big == {"c": "wasserstein", "d": "jensenshannon"}


def test_dataset_drift_share(spark):
    drift = spark.createDataFrame([("a", True), ("b", False), ("c", True), ("d", False)],
                                  "feature string, drifted boolean")
    row = dataset_drift(drift).first()
    assert (row["n_features"], row["n_drifted"], row["drift_share"], row["dataset_drift"]) == (4, 2, 0.5, True)


def test_training_rows_drift_against_production(spark):
    from shoplens.plans import drift
    rows = {r["feature"]: r for r in drift.column_drift_auto(spark, data_dir("sf0.01")).collect()}
    assert set(rows) == {f"feature_{i}" for i in range(5)}
    assert not rows["feature_1"]["drifted"]
    assert all(rows[f"feature_{i}"]["drifted"] for i in (0, 2, 3, 4))


def test_label_drift_jobs_against_direct_counts(spark):
    from collections import Counter

    from shoplens.plans import drift
    base = data_dir("sf0.01")
    fit = spark.read.parquet(f"{base}/fit_rows.parquet").collect()
    scored = spark.read.parquet(f"{base}/scored_rows.parquet").collect()
    chi = {r["feature"]: r for r in drift.column_drift_chi_squared(spark, base).collect()}
    js = {r["feature"]: r for r in drift.column_drift_jensen_shannon(spark, base).collect()}
    for name, ref_col, cur_col in (("label3", "label3", "target3"), ("target", "target", "target")):
        a = Counter(r[ref_col] for r in fit if r[ref_col] is not None)
        b = Counter(r[cur_col] for r in scored if r[cur_col] is not None)
        cats = sorted(set(a) | set(b))
        n, m = sum(a.values()), sum(b.values())
        stat = 0.0
        for c in cats:
            row = a[c] + b[c]
            for obs, tot in ((a[c], n), (b[c], m)):
                e = tot * row / (n + m)
                stat += (obs - e) ** 2 / e
        assert abs(chi[name]["score"] - chi2_sf(stat, len(cats) - 1)) < 1e-12
        assert chi[name]["drifted"] == (chi[name]["score"] < 0.05)
        p = {c: a[c] / n for c in cats}
        q = {c: b[c] / m for c in cats}
        kl = 0.0
        for c in cats:
            mid = (p[c] + q[c]) / 2
            kl += (p[c] * math.log(p[c] / mid) if p[c] else 0) + (q[c] * math.log(q[c] / mid) if q[c] else 0)
        assert abs(js[name]["score"] - math.sqrt(kl / 2)) < 1e-12


def test_approximate_quartiles_stay_within_one_percent_of_rank(spark):
    from shoplens.plans import profiling
    base = data_dir("sf0.01")
    fit = spark.read.parquet(f"{base}/fit_rows.parquet").collect()
    for r in profiling.describe_numeric_approx(spark, base).collect():
        vals = sorted(x[r["feature"]] for x in fit if x[r["feature"]] is not None and not math.isnan(x[r["feature"]]))
        n = len(vals)
        assert r["count"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and any((p - 0.01) * n <= k <= (p + 0.01) * n for k in ranks), (r["feature"], p)
