"""Classifier quality from tables of labels and predictions.

Every metric is computed from counts in one aggregation, so a table of any size reduces
to a handful of numbers per group; conventions: class 1 is positive for binary metrics,
a zero denominator gives 0, and the classes of a multi-class report are the union of the
labels and predictions present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import running_sums
from shoplens.session import written



def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))


def labelled(df: DataFrame, label: str, pred: str) -> DataFrame:
    return df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())


def binary_counts(label: str = "target", pred: str = "prediction") -> list[Column]:
    """Aggregate expressions: n, tp, fp, fn, correct."""
    y, p = F.col(label), F.col(pred)
    return [F.count(F.lit(1)).alias("n"),
            F.count_if((p == 1) & (y == 1)).alias("tp"),
            F.count_if((p == 1) & (y != 1)).alias("fp"),
            F.count_if((p != 1) & (y == 1)).alias("fn"),
            F.count_if(p == y).alias("correct")]


def binary_scores(n="n", tp="tp", fp="fp", fn="fn", correct="correct") -> list[Column]:
    """accuracy, precision, recall, f1 from the count columns."""
    precision = _ratio(F.col(tp), F.col(tp) + F.col(fp))
    recall = _ratio(F.col(tp), F.col(tp) + F.col(fn))
    return [F.try_divide(F.col(correct).cast("double"), F.col(n)).alias("accuracy"),
            precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1")]


def accuracy(df: DataFrame, label: str = "target", pred: str = "prediction") -> DataFrame:
    """Rows used and the share whose prediction equals the label; null accuracy if none."""
    return labelled(df, label, pred).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"))


def binary_metrics(df: DataFrame, label: str = "target", pred: str = "prediction") -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1."""
    counts = labelled(df, label, pred).agg(*binary_counts(label, pred))
    return counts.select(*binary_scores())


def binary_metrics_by(df: DataFrame, keys: list, label: str = "target", pred: str = "prediction",
                      places: int | None = None) -> DataFrame:
    """:func:`binary_metrics` per group, with ``n_rows``, optionally rounded half up.

    Groups without labelled rows give no row.
    """
    counts = labelled(df, label, pred).groupBy(*keys).agg(*binary_counts(label, pred))
    key_cols = [c for c in counts.columns if c not in ("n", "tp", "fp", "fn", "correct")]
    scores = binary_scores()
    if places is not None:
        scores = [F.round(s, places).alias(name)
                  for s, name in zip(scores, ["accuracy", "precision", "recall", "f1"])]
    return counts.select(*key_cols, F.col("n").alias("n_rows"), *scores)


def pair_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Rows per (actual, predicted) pair, over rows with both present."""
    return (labelled(df, label, pred)
            .groupBy(F.col(label).cast("bigint").alias("actual"), F.col(pred).cast("bigint").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(df: DataFrame, label: str = "target3", pred: str = "prediction3") -> DataFrame:
    """Count per (actual, predicted) class pair, every pair of seen classes present (zeros too).

    One aggregation gives the (at most classes²) non-empty pairs; a window over those few
    rows gathers them so the first row can emit the full grid.  The table is read once.
    """
    pairs = pair_counts(df, label, pred)
    everything = Window.partitionBy()
    gathered = pairs.select(
        F.row_number().over(Window.orderBy("actual", "predicted")).alias("_k"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("actual", "predicted"), "n")).over(everything))
        .alias("_cells"),
        F.array_sort(F.array_distinct(F.concat(F.collect_set("actual").over(everything),
                                               F.collect_set("predicted").over(everything)))).alias("_classes"))
    grid = (gathered.where(F.col("_k") == 1)
            .select("_cells", "_classes", F.explode("_classes").alias("actual"))
            .select("_cells", "actual", F.explode("_classes").alias("predicted")))
    cell = F.element_at(F.col("_cells"), F.struct(F.col("actual"), F.col("predicted")))
    return grid.select("actual", "predicted", F.coalesce(cell, F.lit(0)).cast("bigint").alias("n"))


def per_class(df: DataFrame, label: str = "target3", pred: str = "prediction3") -> DataFrame:
    """Per class seen as a label or a prediction: tp, support, predicted count, precision, recall, f1.

    Each labelled row counts once for its actual class and once for its predicted class,
    so a single aggregation over the table gives every class's counts.
    """
    used = labelled(df, label, pred)
    y, p = F.col(label).cast("bigint"), F.col(pred).cast("bigint")
    roles = used.select(F.explode(F.array(
        F.struct(y.alias("cls"), F.lit(True).alias("as_actual"), (y == p).alias("hit")),
        F.struct(p.alias("cls"), F.lit(False).alias("as_actual"), (y == p).alias("hit")))).alias("r"))
    counts = roles.groupBy(F.col("r.cls").alias("cls")).agg(
        F.count_if(F.col("r.as_actual") & F.col("r.hit")).alias("tp"),
        F.count_if(F.col("r.as_actual")).alias("support"),
        F.count_if(~F.col("r.as_actual")).alias("predicted_n"))
    precision = _ratio(F.col("tp"), F.col("predicted_n"))
    recall = _ratio(F.col("tp"), F.col("support"))
    return counts.select("cls", "tp", "support", "predicted_n", precision.alias("precision"),
                         recall.alias("recall"), _f1(precision, recall).alias("f1"))


def macro_metrics(df: DataFrame, label: str = "target3", pred: str = "prediction3") -> DataFrame:
    """Accuracy and the unweighted means over classes of precision, recall and F1."""
    classes = per_class(df, label, pred)
    return classes.agg(
        F.try_divide(F.sum("tp").cast("double"), F.sum("support")).alias("accuracy"),
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"))


def classification_report(df: DataFrame, label: str = "target3", pred: str = "prediction3") -> DataFrame:
    """Per-class rows, then 'accuracy', 'macro avg' and 'weighted avg' rows.

    The summary rows come from windows over the few per-class rows, so the table is
    aggregated once and no branch reads it again.
    """
    classes = per_class(df, label, pred)
    everything = Window.partitionBy()
    total = F.sum("support").over(everything)

    def weighted(c: str) -> Column:
        return F.try_divide(F.sum(F.col(c) * F.col("support")).over(everything), total)

    acc = F.try_divide(F.sum("tp").over(everything).cast("double"), total)
    first = F.row_number().over(Window.orderBy("cls")) == 1
    own = F.struct(F.col("cls").cast("string").alias("label"), F.col("precision"), F.col("recall"), F.col("f1"),
                   F.col("support").cast("bigint").alias("support"))
    summary = F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                 total.cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.avg("precision").over(everything).alias("precision"),
                 F.avg("recall").over(everything).alias("recall"), F.avg("f1").over(everything).alias("f1"),
                 total.cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), weighted("precision").alias("precision"),
                 weighted("recall").alias("recall"), weighted("f1").alias("f1"),
                 total.cast("bigint").alias("support")))
    rows = F.when(first, F.concat(F.array(own), summary)).otherwise(F.array(own))
    return classes.select(rows.alias("_rows")).select(F.inline("_rows"))


def log_loss(df: DataFrame, label: str = "target3", probs: str = "probs", eps: float = 1e-7) -> DataFrame:
    """Mean cross-entropy of class probabilities against integer labels (p clipped at eps)."""
    used = df.where(F.col(label).isNotNull() & F.col(probs).isNotNull())
    p = F.coalesce(F.try_element_at(F.col(probs), (F.col(label) + 1).cast("int")), F.lit(0.0))
    return used.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.avg(-F.log(F.greatest(p, F.lit(eps)))).alias("log_loss"))


def compare_models(df: DataFrame, label: str = "target", new: str = "prediction",
                   old: str = "old_prediction") -> DataFrame:
    """Accuracy of two prediction columns on the same labelled rows, and a verdict."""
    used = df.where(F.col(label).isNotNull() & F.col(new).isNotNull() & F.col(old).isNotNull())
    acc = used.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.avg((F.col(new) == F.col(label)).cast("double")).alias("new_accuracy"),
                   F.avg((F.col(old) == F.col(label)).cast("double")).alias("old_accuracy"))
    verdict = (F.when(F.col("n_rows") == 0, F.lit("none"))
               .when(F.col("new_accuracy") > F.col("old_accuracy"), F.lit("better"))
               .when(F.col("new_accuracy") == F.col("old_accuracy"), F.lit("equal"))
               .otherwise(F.lit("worse")))
    return acc.withColumn("verdict", verdict)


def quality_gate(df: DataFrame, label: str = "target3", pred: str = "prediction3",
                 classes: int = 3, floor: float = 0.70) -> DataFrame:
    """Checks on labelled rows: predictions exist, one per label, in class range, accuracy floor."""
    used = df.where(F.col(label).isNotNull())
    p, y = F.col(pred), F.col(label)
    in_range = p.isin(list(range(classes)))
    agg = used.agg(
        F.count_if(p.isNotNull()).cast("double").alias("predictions_exist"),
        F.count_if(p.isNull()).cast("double").alias("one_per_label"),
        F.count_if(p.isNotNull() & ~in_range).cast("double").alias("in_class_range"),
        F.avg(F.coalesce((p == y), F.lit(False)).cast("double")).alias("accuracy_floor"))
    checks = F.array(
        F.struct(F.lit("predictions_exist").alias("check"), F.col("predictions_exist").alias("observed"),
                 (F.col("predictions_exist") > 0).alias("passed")),
        F.struct(F.lit("one_per_label").alias("check"), F.col("one_per_label").alias("observed"),
                 (F.col("one_per_label") == 0).alias("passed")),
        F.struct(F.lit("in_class_range").alias("check"), F.col("in_class_range").alias("observed"),
                 (F.col("in_class_range") == 0).alias("passed")),
        F.struct(F.lit("accuracy_floor").alias("check"), F.col("accuracy_floor").alias("observed"),
                 F.coalesce(F.col("accuracy_floor") >= F.lit(floor), F.lit(False)).alias("passed")))
    return agg.select(F.inline(checks))


class QualityGateFailed(AssertionError):
    """Raised when a quality gate has a failed check."""


def enforce_gate(gate: DataFrame) -> DataFrame:
    """Fail the run when any check failed; returns the (four-row) gate table otherwise."""
    failed = [r["check"] for r in gate.where(~F.col("passed")).select("check").collect()]
    if failed:
        raise QualityGateFailed(f"quality gate failed: {', '.join(failed)}")
    return gate


def decode_labels(df: DataFrame, names: DataFrame, index: str = "prediction3") -> DataFrame:
    """Replace a class index by its name (left join to the small name table; unknown -> null)."""
    lookup = names.select(F.col("class_index").alias(index), F.col("class_name").alias("predicted_name"))
    return df.join(lookup, index, "left").select(*df.columns, "predicted_name")


def roc_auc_by(rows: DataFrame, group: str, label: str = "target3", probs: str = "probs", classes: int = 3) -> DataFrame:
    """Per ``group`` and class: rows of the class, other rows, and the area under the ROC curve of the class against the rest.

    The area is the share of pairs of one row of each kind in which the row of the class has the higher probability,
    equal ones counting half.  Rows are counted per distinct probability; running counts then give each value's pairs.
    It is null where one kind has no rows.  Rows without a label or with an incomplete list of probabilities are left out.
    """
    complete = F.col(label).isNotNull() & (F.size(probs) == classes) & ~F.exists(probs, lambda p: p.isNull() | F.isnan(p))
    each = rows.where(complete).select(group, label, F.posexplode(probs).alias("class_index", "p"))
    own = F.col(label) == F.col("class_index")
    counted = written(each.groupBy(group, "class_index", "p").agg(F.count_if(own).alias("pos"), F.count_if(~own).alias("neg")), "roc_counts")
    ranked = running_sums(counted, [group, "class_index"], ["p"], {"negatives": F.col("neg")})
    won = F.sum(F.col("pos") * (2 * F.col("negatives_before") + F.col("neg")).cast("decimal(38,0)"))
    n = [F.sum(c).cast("double") for c in ("pos", "neg")]
    return ranked.groupBy(group, "class_index").agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                                    F.try_divide(won.cast("double"), 2 * n[0] * n[1]).alias("roc_auc"))
