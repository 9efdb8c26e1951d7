"""Experiment runs, model versions and retraining decisions as ordinary tables.

Runs, versions and promotion decisions are rows of Parquet tables; there is no tracking
service.  Per-model numbering and the replay of promotions are prefix computations, done
with :mod:`shoplens.operators.ranking` so a hot model name does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import running_sums


def run_leaderboard(runs: DataFrame, metric: str = "accuracy") -> DataFrame:
    """Best finished run per experiment by a metric; ties go to the smaller run_id.

    One ``min`` over a struct (negated metric, run_id, name) per experiment: a plain
    aggregation with map-side partial results, so a hot experiment costs nothing extra.
    """
    value = F.col("metrics")[metric]
    finished = runs.where((F.col("status") == "FINISHED") & value.isNotNull())
    best = finished.groupBy("experiment").agg(
        F.min(F.struct((-value).alias("neg"), F.col("run_id"), F.col("run_name"), value.alias("v"))).alias("b"))
    return best.select("experiment", F.col("b.run_id").alias("run_id"), F.col("b.run_name").alias("run_name"),
                       F.col("b.v").alias(metric))


def model_versions(runs: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """Number registered runs per model name by start time (ties by run_id), flag the latest."""
    registered = runs.where((F.col("status") == "FINISHED") & F.col("model_uri").isNotNull()) \
        .select("model_name", "run_id", "model_uri", "started_at")
    ranked = running_sums(registered, ["model_name"], ["started_at", "run_id"], stage_dir=stage_dir)
    version = (F.col("rank_before") + 1).cast("int")
    return ranked.select("model_name", version.alias("version"), "run_id", "model_uri",
                         (F.col("rank_before") + 1 == F.col("rank_total")).alias("is_latest"))


def version_labels(comparisons: DataFrame, prefix: str = "rf_model_") -> DataFrame:
    """A model name from a prefix and the comparison time to the second (UTC wall clock)."""
    return comparisons.select("run_id", "model_name",
                              F.concat(F.lit(prefix), F.date_format("compared_at", "yyyyMMdd_HHmmss"))
                              .alias("version_label"))


def _verdict(new, old):
    return (F.when(old.isNull(), F.lit(None).cast("string"))
            .when(new > old, F.lit("better")).when(new == old, F.lit("equal")).otherwise(F.lit("worse")))


def promotion_decisions(comparisons: DataFrame, places: int = 4) -> DataFrame:
    """Promote when there is no incumbent, or when the new accuracy, rounded, is strictly higher.

    Records of one run_id are copies and collapse to one.  ``report_verdict`` compares the
    unrounded values, so it can disagree with ``promoted`` (a gain after the 4th decimal).
    """
    once = comparisons.dropDuplicates(["run_id"])
    new, old = F.col("new_accuracy"), F.col("old_accuracy")
    promoted = old.isNull() | (F.round(new, places) > F.round(old, places))
    decision = F.when(old.isNull(), F.lit("first")).when(promoted, F.lit("promoted")).otherwise(F.lit("kept"))
    return once.select("run_id", "model_name", "new_accuracy", "old_accuracy", promoted.alias("promoted"),
                       decision.alias("decision"), _verdict(new, old).alias("report_verdict"))


def production_model_history(comparisons: DataFrame, places: int = 4, block_rows: int = 1_000_000,
                             stage_dir: str | None = None) -> DataFrame:
    """Replay each model's retraining records in time order and track the production run.

    A record is promoted when its rounded accuracy is strictly above the incumbent's, so
    the incumbent after any step is the record with the highest rounded accuracy so far
    (the earliest among equals): a prefix maximum.  Records are numbered exactly per model
    (:func:`shoplens.operators.ranking.running_sums`), cut into blocks of ``block_rows``
    consecutive records, and the maximum of all earlier blocks is carried in from a small
    table, so a hot model name never sits in one task.
    """
    once = comparisons.dropDuplicates(["run_id"]).select("model_name", "run_id", "compared_at", "new_accuracy")
    ranked = running_sums(once, ["model_name"], ["compared_at", "run_id"], stage_dir=stage_dir)
    # A record as a comparable struct: higher rounded accuracy wins, then the earlier record.
    rec = F.struct(F.round("new_accuracy", places).alias("r"), (-F.col("rank_before")).alias("neg_rank"),
                   F.col("new_accuracy").alias("acc"), F.col("run_id").alias("run"))
    keyed = ranked.withColumn("_rec", rec).withColumn(
        "_blk", F.floor(F.col("rank_before") / F.lit(block_rows)).cast("bigint"))
    per_block = keyed.groupBy("model_name", "_blk").agg(F.max("_rec").alias("_bmax"))
    before_blocks = Window.partitionBy("model_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("model_name", "_blk", F.max("_bmax").over(before_blocks).alias("_carry"))
    inside = Window.partitionBy("model_name", "_blk").orderBy("rank_before")
    local = keyed.select(
        "*", F.max("_rec").over(inside.rowsBetween(Window.unboundedPreceding, -1)).alias("_lprev"),
        F.max("_rec").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("_lcur"))
    joined = local.join(carry, ["model_name", "_blk"])
    prev = F.greatest(F.col("_carry"), F.col("_lprev"))
    cur = F.greatest(F.col("_carry"), F.col("_lcur"))
    promoted = prev.isNull() | (F.col("_rec.r") > prev.getField("r"))
    return joined.select(
        "model_name", "run_id", "compared_at",
        prev.getField("acc").alias("incumbent_accuracy"),
        promoted.alias("promoted"),
        cur.getField("run").alias("production_run_id"))
