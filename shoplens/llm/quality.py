"""Quality of documents: a text classifier whose verdict leans on the document's site and section."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import write_once

FEATURES = 1 << 16
TOKEN = r"(\p{L}+|[^\p{L}\s]+)"


def text_features(text: Column) -> Column:
    """The distinct words and runs of signs of a text in lower case, and how often they repeat (in tenths)."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN))
    distinct = F.array_distinct(tokens)
    fresh = F.floor(F.lit(10) * F.size(distinct) / F.greatest(F.size(tokens), F.lit(1)))
    return F.array_append(distinct, F.concat(F.lit("distinct tenths "), fresh.cast("string")))


def _hashed(df: DataFrame, text: str) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_tokens", outputCol="_features")
    return hashing.transform(df.withColumn("_tokens", text_features(F.col(text)))).drop("_tokens")


def fit_quality(docs: DataFrame, labels: DataFrame, good: Column, key: str = "doc_id", text: str = "text",
                most: int = 20_000) -> LogisticRegressionModel:
    """Fit the text classifier on about ``most`` labelled documents at most, chosen by a hash of the key.

    Without any, every text scores 0.5."""
    known = labels.where(good.isNotNull()).select(key, good.cast("double").alias("_label")).dropDuplicates([key])
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.col(key), F.lit(23)), F.lit(1_000_003)) < share * 1_000_003)
    rows = write_once(_hashed(docs.join(chosen, key), text).select("_label", "_features"), "labelled")
    if rows.isEmpty():  # nothing to learn from: one good and one bad text without words give even odds to all
        rows = docs.sparkSession.createDataFrame([(label, Vectors.sparse(FEATURES, {})) for label in (0.0, 1.0)], ["_label", "_features"])
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1e-3, standardization=False, maxIter=60)
    return model.fit(rows)


def _log_odds(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents a prior weighs as much as, judged by how far the groups' means (``total`` / ``n``) lie from it."""
    mean = F.sum("total") / F.sum("n")
    spread = F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - prior, 2)) / F.sum("n")
    noise = mean * (1 - mean) * F.count("*") / F.sum("n")
    # between groups: the spread of their means beyond what chance makes; none left means full shrinkage
    between = F.greatest(spread - noise, F.lit(1e-6))
    return groups.agg(F.greatest(mean * (1 - mean) / between - 1, F.lit(1.0))).first()[0] or 1.0


def quality_scores(docs: DataFrame, model: LogisticRegressionModel, site: Column, section: Column,
                   key: str = "doc_id", text: str = "text", threshold: float = 0.5,
                   labels: DataFrame | None = None, good: Column | None = None) -> DataFrame:
    """Score every document: one row with ``key``, ``text_score``, ``site_score``, ``section_score``, ``score``
    and ``kept`` (score at least ``threshold``).

    ``text_score`` is the classifier's probability that the document is good.  The evidence of a document for its
    neighbours is its label (``good`` over ``labels``, the mean of repeated ones) or, without one, that probability.  ``site_score`` is
    the mean evidence of the site's other documents, drawn to the mean of all; ``section_score`` that of the section's
    other documents, drawn to ``site_score``.  So no document counts for itself twice, and groups with few
    documents stay near what they are drawn to.  ``score`` moves the text's log-odds by how much the section's differ
    from everyone's.  Null sites and sections are groups of their own; a null or empty text is scored as one
    without words.  Repeated rows are scored alike.
    """
    narrow = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"),
                         F.coalesce(site.cast("string"), F.lit("\0")).alias("_site"),
                         F.coalesce(section.cast("string"), F.lit("\0")).alias("_section"))
    scored = model.transform(_hashed(narrow, "_text")).select(
        "_key", "_site", "_section", vector_to_array("probability")[1].alias("text_score"))
    if labels is None:
        scored = scored.withColumn("evidence", F.col("text_score"))
    else:
        known = labels.groupBy(F.col(key).alias("_key")).agg(F.avg(good.cast("double")).alias("_label"))
        scored = scored.join(known, "_key", "left").withColumn("evidence", F.coalesce("_label", "text_score")).drop("_label")
    scored = write_once(scored, "text_scores")
    sections = write_once(scored.groupBy("_site", "_section").agg(F.count("*").alias("n"), F.sum("evidence").alias("total")), "sections")
    everyone = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    sites = sections.groupBy("_site").agg(F.sum("n").alias("site_n"), F.sum("total").alias("site_total"))
    site_weight = _strength(sites.select(F.col("site_n").alias("n"), F.col("site_total").alias("total")), F.lit(everyone))
    groups = sections.join(sites, "_site")
    section_weight = _strength(groups, (F.col("site_total") + site_weight * everyone) / (F.col("site_n") + site_weight))
    site_score = (F.col("site_total") - F.col("evidence") + site_weight * everyone) / (F.col("site_n") - 1 + site_weight)
    section_score = (F.col("total") - F.col("evidence") + section_weight * F.col("site_score")) / (F.col("n") - 1 + section_weight)
    odds = _log_odds(F.col("text_score")) + _log_odds(F.col("section_score")) - _log_odds(F.lit(everyone))
    return (scored.join(groups, ["_site", "_section"]).withColumn("site_score", site_score).withColumn("section_score", section_score)
            .select(F.col("_key").alias(key), "text_score", "site_score", "section_score", (1 / (1 + F.exp(-odds))).alias("score"))
            .withColumn("kept", F.col("score") >= threshold))
