"""From raw documents to training shards: language, near copies, benchmark passages, mix, shards.

Every stage takes (spark, documents, folder of the tables) and returns what goes on; :func:`run`
writes each result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import with_leaked_items
from shoplens.llm.jaccard_join import near_copies
from shoplens.llm.language import UNKNOWN, labelled_passages, language_of
from shoplens.llm.mixing import mixed_documents
from shoplens.llm.sharding import balanced_shards
from shoplens.llm.tables import write_once
from shoplens.sources.tables import read_table

SHARDS = 24
CLEAR = 0.3  # how much cheaper a text must be to describe in one language than in any other to overrule its label


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a text or a letter in it; name the language that the text is in.

    A text that clearly reads as one language counts more than its label, so that mislabelled documents are placed with
    their like; where it is less clear, the label stands.  Without any label to learn from, the language stays missing."""
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    read = lettered.withColumn("_read", language_of(F.col("text"), labelled_passages(docs)))
    found = F.nullif(F.col("_read.lang"), F.lit(UNKNOWN))
    lang = F.coalesce(F.when(F.col("_read.score") >= CLEAR, found), "lang", found)
    return read.withColumn("lang", lang).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies, and one row of repeated rows."""
    copies = near_copies(docs).where("not kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = with_leaked_items(docs, read_table(spark, sf_dir, "benchmark"), "_items")
    return found.where(F.size("_items") == 0).select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out or repeat whole documents so that the sources meet their target weights."""
    return mixed_documents(docs).select(*docs.columns)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and slot, in place of earlier columns of these names; shards are near equal in bytes.

    A document without an id is known by its text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256), F.lit(""))
    places = balanced_shards(docs.select(key.alias("key"), "text", "source", "lang"), SHARDS, key="key")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    texts = docs.select(key.alias("key"), crc.alias("text_crc32"), F.struct(*docs.columns).alias("row")).dropDuplicates(["key", "text_crc32"])
    return texts.join(places, ["key", "text_crc32"]).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("benchmark", without_benchmarks),
    ("mix", weighted_mix),
    ("shards", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
