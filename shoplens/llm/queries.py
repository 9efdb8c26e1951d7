"""Ready-made jobs over the text tables: each reads ``<base_dir>/<table>.parquet`` whole and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.byte_repeats import without_repeats
from shoplens.llm.decontamination import with_leaked_items
from shoplens.llm.jaccard_join import near_copies
from shoplens.llm.language import labelled_passages, language_of
from shoplens.llm.line_runs import without_repeated_runs
from shoplens.llm.mixing import mixed_pieces, taken_words
from shoplens.llm.piece_codec import piece_ids, piece_text
from shoplens.llm.quality import fit_quality, quality_scores
from shoplens.llm.sharding import balanced_shards
from shoplens.llm.token_alignment import align_vocabularies
from shoplens.llm.token_store import read_token_store, write_token_store
from shoplens.llm.vector_links import linked_vectors
from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share five-word shingles to 0.8 or more: links, class and the one to keep."""
    return near_copies(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = language_of(F.col("text"), labelled_passages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return taken_words(*mixed_pieces(read_table(spark, sf_dir, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, equal texts together."""
    return balanced_shards(read_table(spark, sf_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark items every document holds passages of."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_leaked_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", (F.size("items") > 0).alias("leaked"), "items")


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more: links, component and the one to keep."""
    return linked_vectors(read_table(spark, sf_dir, "embeddings"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as a token store and read back where each begins, its length and a checksum.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; id 2 ends a document.
    """
    path = new_work_dir(spark, "llm/token_store")
    write_token_store(read_table(spark, sf_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_store(spark, path, with_ids=False)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document: good ones are labelled of quality and not toxic.  Sources are the sites, their languages the sections."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return quality_scores(docs, fit_quality(docs, labels, good), F.col("source"), F.col("lang"), labels=labels, good=good)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier in the corpus: three lines, 50 words or a whole text, or more."""
    return without_repeated_runs(read_table(spark, sf_dir, "documents"))


def documents_without_long_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that stand elsewhere too."""
    found = without_repeats(read_table(spark, sf_dir, "documents"))
    # A cut can fall inside a character; what is left of one becomes U+FFFD.
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies in the folder TOKENIZER_DIR, a byte-level and a piece one, line up in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    documents, _ = align_vocabularies(read_table(spark, sf_dir, "documents"), *files, with_groups=False)
    return documents


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the piece vocabulary in the folder TOKENIZER_DIR and decode it again: length and checksums."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    encoded = read_table(spark, sf_dir, "documents").select("doc_id", piece_ids(spark, text, model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(piece_text(spark, F.col("ids"), model), 256).alias("decoded_sha256"))
