"""Column drift between a reference (training) table and a current (production) table.

Both tables are first reduced to counts per (feature, value, side) – one shuffle with
map-side combining, so repeated values and hot values cost one row per task.  From the
counts:

* Wasserstein-1 (area between the CDFs, scaled by the reference deviation) walks the values in order
  with exact cumulative counts (:func:`shoplens.operators.ranking.running_sums`);
* Kolmogorov–Smirnov (largest CDF gap) needs no order: see :func:`largest_gaps`;
* categorical tests aggregate per feature: Pearson chi-squared p-value over the
  2 × k table and the Jensen–Shannon distance of the category shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.stats import chi2_pvalue
from shoplens.operators.ranking import running_sums
from shoplens.operators.selection import step_of
from shoplens.session import new_work_dir, written

KS_COEFFICIENT = 1.358          # two-sample KS critical value factor at the 5% level
WASSERSTEIN_THRESHOLD = 0.1
WASSERSTEIN_MIN_STD = 0.001
CHI2_ALPHA = 0.05
JS_THRESHOLD = 0.1
SMALL_REFERENCE_ROWS = 1_000    # up to this many reference rows: KS or chi-squared
MAX_CATEGORIES = 5              # up to this many distinct reference values: categorical test


def _long(df: DataFrame, pairs: list[tuple[str, str]], side: int) -> DataFrame:
    cols = [F.struct(F.lit(name).alias("feature"), F.col(src).cast("double").alias("value")) for name, src in pairs]
    out = df.select(F.explode(F.array(*cols)).alias("kv")).select("kv.*", F.lit(side).alias("side"))
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def side_counts(reference: DataFrame, current: DataFrame, ref_cols: list[tuple[str, str]],
                cur_cols: list[tuple[str, str]]) -> DataFrame:
    """Counts per (feature, value): ``c_ref`` and ``c_cur`` (null and NaN values left out)."""
    both = _long(reference, ref_cols, 0).unionByName(_long(current, cur_cols, 1))
    return both.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == 0).alias("c_ref"), F.count_if(F.col("side") == 1).alias("c_cur"))


def _result(feature: Column, method: str, score: Column, threshold: float, drifted: Column) -> list[Column]:
    return [feature.alias("feature"), F.lit(method).alias("method"), score.cast("double").alias("score"),
            F.lit(float(threshold)).alias("threshold"), drifted.alias("drifted")]


def largest_gaps(counts: DataFrame) -> DataFrame:
    """Per feature: n, m and the exact KS statistic, without sorting the values.

    Both samples are counted into steps between the smallest and the largest value.  The gap between the CDFs is known
    at the end of each step, and inside one it can exceed that by no more than the step's own rows.  Only steps that could
    still hold a larger gap than the largest known one are cut into steps again, with their own values.
    """
    n, m = F.sum("c_ref"), F.sum("c_cur")
    totals = written(counts.groupBy("feature").agg(n.alias("n"), m.alias("m"), F.min("value").alias("low"),
                                                   F.max("value").alias("high")), "ks_totals")
    zero = F.lit(0).cast("bigint")
    open_ = totals.select("feature", F.lit("").alias("part"), "low", "high", zero.alias("ref"), zero.alias("cur"))
    values, best = counts.withColumn("part", F.lit("")), None
    while open_.count():
        step = F.when(F.col("low") == F.col("high"), 0).otherwise(step_of(F.col("value"), F.col("low"), F.col("high"), False))
        placed = values.join(open_, ["feature", "part"]).withColumn("step", step)
        steps = placed.groupBy("feature", "part", "ref", "cur", "step").agg(
            n.alias("c_ref"), m.alias("c_cur"), F.min("value").alias("_low"), F.max("value").alias("_high"))
        upto = Window.partitionBy("feature", "part").orderBy("step")
        steps = steps.select("feature", "part", "step", "_low", "_high", "c_ref", "c_cur", *[
            (F.col(side) + F.sum(f"c_{side}").over(upto)).alias(side) for side in ("ref", "cur")]).join(totals.select("feature", "n", "m"), "feature")
        f_ref, f_cur = F.col("ref") / F.col("n"), F.col("cur") / F.col("m")
        reach = F.greatest(f_ref - (F.col("cur") - F.col("c_cur")) / F.col("m"), f_cur - (F.col("ref") - F.col("c_ref")) / F.col("n"))
        steps = written(steps.select("*", F.abs(f_ref - f_cur).alias("gap"), reach.alias("reach")), "ks_steps")
        gaps = steps.select("feature", "gap")
        best = written((gaps if best is None else gaps.unionByName(best)).groupBy("feature").agg(F.max("gap").alias("gap")), "ks_gaps")
        left = steps.drop("gap").join(best, "feature").where((F.col("reach") > F.col("gap")) & (F.col("_low") < F.col("_high")))
        name = F.concat_ws(".", "part", F.col("step").cast("string"))
        open_ = written(left.select("feature", name.alias("part"), F.col("_low").alias("low"), F.col("_high").alias("high"),
                                    (F.col("ref") - F.col("c_ref")).alias("ref"), (F.col("cur") - F.col("c_cur")).alias("cur")), "ks_open")
        values = written(placed.select("feature", name.alias("part"), "value", "c_ref", "c_cur").join(
            open_.select("feature", "part"), ["feature", "part"]), "ks_values")
    return totals.join(best, "feature") if best is not None else totals.withColumn("gap", F.lit(None).cast("double"))


def continuous_stats(counts: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """Per feature: n, m, Wasserstein-1 distance and the reference population std."""
    cum = running_sums(counts, ["feature"], ["value"], {"ref": F.col("c_ref"), "cur": F.col("c_cur")},
                       next_of="value", stage_dir=stage_dir)
    f_ref = (F.col("ref_before") + F.col("c_ref")) / F.col("ref_total")
    f_cur = (F.col("cur_before") + F.col("c_cur")) / F.col("cur_total")
    gap = F.abs(f_ref - f_cur)
    step = F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0))
    per_feature = cum.groupBy("feature").agg(
        F.first("ref_total").alias("n"), F.first("cur_total").alias("m"),
        F.sum(gap * step).alias("w1"))
    means = counts.groupBy("feature").agg(
        (F.sum(F.col("c_ref") * F.col("value")) / F.sum("c_ref")).alias("_mean"))
    spread = counts.join(F.broadcast(means), "feature").groupBy("feature").agg(
        F.sqrt(F.sum(F.col("c_ref") * (F.col("value") - F.col("_mean")) ** 2) / F.sum("c_ref")).alias("ref_std"))
    return per_feature.join(spread, "feature")


def categorical_stats(counts: DataFrame) -> DataFrame:
    """Per feature: categories k, chi-squared statistic and Jensen–Shannon distance."""
    totals = counts.groupBy("feature").agg(F.sum("c_ref").alias("n"), F.sum("c_cur").alias("m"),
                                           F.count_if((F.col("c_ref") + F.col("c_cur")) > 0).alias("k"))
    cells = counts.join(F.broadcast(totals), "feature")
    row = F.col("c_ref") + F.col("c_cur")
    e_ref = F.col("n") * row / (F.col("n") + F.col("m"))
    e_cur = F.col("m") * row / (F.col("n") + F.col("m"))
    chi = (F.when(e_ref > 0, (F.col("c_ref") - e_ref) ** 2 / e_ref).otherwise(0.0)
           + F.when(e_cur > 0, (F.col("c_cur") - e_cur) ** 2 / e_cur).otherwise(0.0))
    p = F.col("c_ref") / F.col("n")
    q = F.col("c_cur") / F.col("m")
    mid = (p + q) / 2
    kl_p = F.when(p > 0, p * F.log(p / mid)).otherwise(0.0)
    kl_q = F.when(q > 0, q * F.log(q / mid)).otherwise(0.0)
    return cells.groupBy("feature").agg(
        F.first("k").alias("k"), F.sum(chi).alias("chi2"),
        F.sqrt(F.greatest(F.sum(kl_p + kl_q) / 2, F.lit(0.0))).alias("js"))


def ks_rows(stats: DataFrame) -> DataFrame:
    threshold = F.lit(KS_COEFFICIENT) * F.sqrt((F.col("n") + F.col("m")) / (F.col("n") * F.col("m")))
    return stats.select("feature", F.lit("ks").alias("method"), F.col("gap").alias("score"),
                        threshold.alias("threshold"), (F.col("gap") > threshold).alias("drifted"))


def wasserstein_rows(stats: DataFrame) -> DataFrame:
    score = F.col("w1") / F.greatest(F.col("ref_std"), F.lit(WASSERSTEIN_MIN_STD))
    return stats.select(*_result(F.col("feature"), "wasserstein", score, WASSERSTEIN_THRESHOLD,
                                 score >= F.lit(WASSERSTEIN_THRESHOLD)))


def chi_squared_rows(stats: DataFrame) -> DataFrame:
    pvalue = F.when(F.col("k") <= 1, F.lit(1.0)).otherwise(chi2_pvalue(F.col("chi2"), (F.col("k") - 1).cast("double")))
    return stats.select(*_result(F.col("feature"), "chisquare", pvalue, CHI2_ALPHA, pvalue < F.lit(CHI2_ALPHA)))


def jensen_shannon_rows(stats: DataFrame) -> DataFrame:
    return stats.select(*_result(F.col("feature"), "jensenshannon", F.col("js"), JS_THRESHOLD,
                                 F.col("js") >= F.lit(JS_THRESHOLD)))


def column_drift(reference: DataFrame, current: DataFrame, ref_cols: list[tuple[str, str]],
                 cur_cols: list[tuple[str, str]], method: str, stage_dir: str | None = None) -> DataFrame:
    """Drift per feature with one named method: 'ks', 'wasserstein', 'chisquare', 'jensenshannon' or 'auto'.

    ``ref_cols`` and ``cur_cols`` pair a feature name with its column in each table.
    'auto' picks per feature: with at most 1,000 reference rows KS (or chi-squared for at
    most 5 distinct reference values), otherwise Wasserstein (or Jensen–Shannon).
    """
    spark = reference.sparkSession
    stage = stage_dir or new_work_dir(spark, "column_drift")
    # Counted once and kept in the shared folder: every statistic below reads these rows.
    side_counts(reference, current, ref_cols, cur_cols).write.mode("overwrite").parquet(f"{stage}/counts")
    counts = spark.read.parquet(f"{stage}/counts")
    stage_dir = f"{stage}/ranks"
    if method == "ks":
        return ks_rows(largest_gaps(counts))
    if method == "wasserstein":
        return wasserstein_rows(continuous_stats(counts, stage_dir))
    if method == "chisquare":
        return chi_squared_rows(categorical_stats(counts))
    if method == "jensenshannon":
        return jensen_shannon_rows(categorical_stats(counts))
    if method != "auto":
        raise ValueError(f"unknown drift method {method!r}")
    ref_rows = reference.count()
    distinct = counts.groupBy("feature").agg(F.count_if(F.col("c_ref") > 0).alias("distinct_ref"))
    # Both families are computed from the same counts; each feature keeps the one that applies.
    cat = categorical_stats(counts)
    small = ref_rows <= SMALL_REFERENCE_ROWS
    cont_rows = ks_rows(largest_gaps(counts)) if small else wasserstein_rows(continuous_stats(counts, stage_dir))
    cat_rows = chi_squared_rows(cat) if small else jensen_shannon_rows(cat)
    pick = distinct.select("feature", (F.col("distinct_ref") <= MAX_CATEGORIES).alias("_categorical"))
    a = cont_rows.join(pick, "feature").where(~F.col("_categorical")).drop("_categorical")
    b = cat_rows.join(pick, "feature").where(F.col("_categorical")).drop("_categorical")
    return a.unionByName(b)


def dataset_drift(drift: DataFrame, share: float = 0.5) -> DataFrame:
    """Count and share of drifted features and the data-set verdict (share at or above ``share``)."""
    agg = drift.agg(F.count(F.lit(1)).alias("n_features"), F.count_if("drifted").alias("n_drifted"))
    ratio = F.try_divide(F.col("n_drifted").cast("double"), F.col("n_features"))
    return agg.select("n_features", "n_drifted", ratio.alias("drift_share"),
                      (ratio >= F.lit(share)).alias("dataset_drift"))
