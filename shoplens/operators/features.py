"""Preparing labelled rows for training: repeatable splits, scaling and a training summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.selection import values_at
from shoplens.session import written

FEATURES = ["feature_0", "feature_1", "feature_2", "feature_3", "feature_4"]


def complete_rows(df: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Rows with every feature present and not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return df.where(cond)


def split_hash(key: str, seed: int) -> Column:
    """Repeatable pseudo-random order of rows: the first 60 bits of the md5 of the seed and the key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def stratified_split(df: DataFrame, key: str = "row_id", label: str = "label3", test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test'): each class of n rows gets exactly round-half-up(test·n) test rows.

    Rows are ordered within their class by a hash of (seed, key), then by key, and the first quota rows are test rows.
    Only the place of the cut is looked for, so the table is neither sorted nor written.  The result depends only on the
    keys, never on partitioning.  ``key`` must be unique.
    """
    tenths = round(test * 10_000)
    rows = df.select(F.col(label).alias("_class"), split_hash(key, seed).alias("_h"), F.col(key).alias("_key"))
    quota = F.call_function("div", F.count(F.lit(1)) * F.lit(2 * tenths) + F.lit(10_000), F.lit(20_000))
    # The first row after the quota is where the training rows begin; a class without one is all test.
    cut = values_at(rows, rows.groupBy("_class").agg(quota.alias("rank")), "_class", "_h").select(
        F.col("_class").alias("_cut"), F.col("value").alias("_first"), (F.col("rank") - F.col("before")).alias("_more"))
    # Rows that share the hash at the cut, hardly ever more than one, go by key.
    tied = rows.join(cut, rows["_class"].eqNullSafe(cut["_cut"]) & (rows["_h"] == cut["_first"])).groupBy("_cut", "_first", "_more").agg(
        F.array_sort(F.collect_list("_key")).alias("_keys"))
    tied = written(tied.select("_cut", "_first", F.get("_keys", F.col("_more").cast("int")).alias("_first_key")), "split_cuts")
    hashed = df.withColumn("_h", split_hash(key, seed))
    before = (F.col("_h") < F.col("_first")) | ((F.col("_h") == F.col("_first")) & (F.col(key) < F.col("_first_key")))
    return hashed.join(tied, hashed[label].eqNullSafe(tied["_cut"]), "left").select(
        *[hashed[c] for c in df.columns], F.when(F.coalesce(before, F.lit(True)), "test").otherwise("train").alias("split"))


def validation_holdout(df: DataFrame, key: str = "row_id", share: float = 0.2) -> DataFrame:
    """Add ``split``: the first floor((1−share)·n) rows by key are 'train', the rest 'validation'.

    ``key`` is a unique number; only the one at the cut is looked for.
    """
    keep = round((1 - share) * 10_000)
    rows = df.select(F.lit(0).alias("_all"), F.col(key).alias("value"))
    rank = F.call_function("div", F.count(F.lit(1)) * F.lit(keep), F.lit(10_000))
    cut = values_at(rows, rows.groupBy("_all").agg(rank.alias("rank")), "_all").first()
    first = None if cut is None else cut["value"]
    return df.withColumn("split", F.when(F.col(key) < F.lit(first), "train").otherwise("validation"))


def scaling_stats(train: DataFrame, cols: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per column (null and NaN left out; zero deviation -> 1).

    One aggregation; only 2 numbers per column reach the driver.
    """
    aggs = []
    for c in cols:
        v = F.when(~F.isnan(c), F.col(c))
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    row = train.agg(*aggs).first()
    stats = {}
    for c in cols:
        mean, std = row[f"{c}__mean"], row[f"{c}__std"]
        stats[c] = (mean if mean is not None else 0.0, std if std not in (None, 0.0) else 1.0)
    return stats


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Z-score the columns with the given (mean, deviation); null stays null, NaN stays NaN."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def training_summary(df: DataFrame, cols: list[str] = FEATURES, label: str = "target",
                     model_type: str = "LogisticRegression") -> DataFrame:
    """Model type, feature count, training rows and the sorted class list (distinct labels)."""
    return df.agg(F.lit(model_type).alias("model_type"), F.lit(len(cols)).cast("int").alias("number_of_features"),
                  F.count(F.lit(1)).alias("number_of_training_samples"),
                  F.sort_array(F.collect_set(label)).alias("classes"))
