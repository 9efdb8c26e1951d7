"""How the tokens of two vocabularies line up over a corpus, and which ids stand for each other.

A byte-level vocabulary (A, a ``tokenizers`` file) and a piece vocabulary (B, a ``sentencepiece``
model) cut the same bytes at different places.  Two tokens are linked where their bytes overlap;
places where both end a token cut the links into groups.  Equal texts are brought together by a
shuffle on the full text, so each distinct text is tokenized and aligned once, and its pairs of ids
count once for every copy.

The distinct texts pass in blocks.  A block sends each of its pairs once to be counted over the
corpus and gets the totals back, so what is shuffled grows with blocks times pairs, not with tokens.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.piece_codec import codec, shared_model
from shoplens.llm.tables import small_batches, write_once
from shoplens.llm.token_store import Encoder

BLOCK_BYTES = 16 << 20
TOGETHER = 1 << 20  # characters of texts that are aligned at once; a longer text is alone
PAIR_BITS = 20  # a pair of ids is one number: the id of A, then these many bits for that of B

_ALIGNED = ("text_key string, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "groups string, steps array<long>, times array<long>, docs array<long>")


def byte_characters() -> dict[str, int]:
    """The character that stands for every byte in a byte-level vocabulary: itself if visible, else from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Aligns whole texts, many at once: token ends are marks on the bytes, and a pair of tokens overlaps before each mark."""

    def __init__(self, a_definition: str, b_model: bytes):
        from tokenizers import Tokenizer

        self._a, self._b = Encoder(a_definition), codec(b_model)
        value = byte_characters()
        vocabulary = Tokenizer.from_str(a_definition).get_vocab()
        self._a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._a_sizes[i] = len(token) if all(c in value for c in token) else len(token.encode())
        self._b_sizes = np.array([len(x) for x in self._b.surfaces])
        self._text = [f"{i}{mark}" for marks, n in ((",|", len(self._a_sizes)), (",;", len(self._b_sizes)))
                      for i in range(n) for mark in marks]

    def _tokens(self, ids: list[bytes], width: int, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of all texts in a row, where each ends in bytes, and how many tokens come before each text."""
        flat = np.frombuffer(b"".join(ids), f"<u{width}").astype(np.int64)
        return flat, np.cumsum(sizes[flat]), np.cumsum([0] + [len(x) // width for x in ids])

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray]]:
        """Per text, read with a blank before it: A tokens, B tokens, groups, links, groups as text, linked pairs.

        All are zero or empty where the tokens of a vocabulary do not have the text's bytes.
        """
        part = np.cumsum([len(t) for t in texts]) // TOGETHER
        for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
            yield from self._align([texts[k] for k in some])

    def _align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray]]:
        a = self._a.encode(pa.array([" " + t for t in texts], pa.large_string()))
        b = self._b.encode(texts)
        n_bytes = np.array([len(t.encode()) + 1 for t in texts])
        while True:
            a_ids, a_ends, a_at = self._tokens(a, self._a.width, self._a_sizes)
            b_ids, b_ends, b_at = self._tokens(b, 4, self._b_sizes)
            start = np.append(0, np.cumsum(n_bytes))
            wrong = np.flatnonzero((np.diff(np.append(0, a_ends)[a_at]) != n_bytes) | (np.diff(np.append(0, b_ends)[b_at]) != n_bytes))
            if not len(wrong):
                break
            n_bytes[wrong] = 0
            for k in wrong:
                a[k] = b[k] = b""
        marks = np.zeros(start[-1] + 1, np.uint8)
        marks[a_ends] = 1
        marks[b_ends] += 2
        places = np.flatnonzero(marks)
        marks = marks[places]
        of_a, of_b, both = marks & 1 > 0, marks > 1, marks == 3
        pairs = a_ids[np.cumsum(of_a) - of_a] << PAIR_BITS | b_ids[np.cumsum(of_b) - of_b]
        links, groups = np.searchsorted(places, start, "right"), np.append(0, np.cumsum(both))
        # In the written form the A ids of a group come first, then its B ids; the last of each has its own mark.
        group = groups[:-1]
        a_group, b_group = group[of_a], group[of_b]
        order = np.zeros(len(a_ids) + len(b_ids), np.int64)
        order[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = 2 * a_ids + last_of(a_group)
        order[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = (
            2 * (len(self._a_sizes) + b_ids) + last_of(b_group))
        for k in range(len(texts)):
            i, j = links[k], links[k + 1]
            written = order[a_at[k] + b_at[k]:a_at[k + 1] + b_at[k + 1]].tolist()
            yield (int(a_at[k + 1] - a_at[k]), int(b_at[k + 1] - b_at[k]), int(groups[j] - groups[i]), int(j - i),
                   "".join(map(self._text.__getitem__, written))[:-1], pairs[i:j])


def last_of(group: np.ndarray) -> np.ndarray:
    """1 for the last token of every group."""
    return np.append(group[1:] != group[:-1], True)[:len(group)].astype(np.int64)


@functools.lru_cache(maxsize=1)
def _aligner(a_definition: str, b_model: bytes) -> Aligner:
    return Aligner(a_definition, b_model)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(x) for x in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _aligned_texts(docs: DataFrame, text: str, a_file: str, b_file: str, with_groups: bool) -> DataFrame:
    """One row per distinct text, and one per block with its pairs and the number of documents that hold each."""
    a_model, b_model = (shared_model(docs.sparkSession, f) for f in (a_file, b_file))
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64()}.get(kind, pa.list_(pa.int64())))
                        for name, kind in (c.split() for c in _ALIGNED.split(", "))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_model.value.decode(), b_model.value)
        block, size, pairs, copies = None, 0, [], []

        def totals() -> pa.RecordBatch:
            found, place = np.unique(np.concatenate(pairs), return_inverse=True)
            docs = np.zeros(len(found), np.int64)
            np.add.at(docs, place, np.repeat(copies, [len(p) for p in pairs]))
            row = {"block": pa.array([block]), "steps": _lists([found]), "docs": _lists([docs])}
            return pa.RecordBatch.from_arrays([row.get(f.name, pa.nulls(1, f.type)) for f in schema], schema=schema)

        for batch in batches:
            keys, texts, times, parts = (c.to_pylist() for c in batch.columns)
            block = parts[0] << 32 if block is None else block
            steps, counts, rows = [], [], []
            for t, n, (n_a, n_b, n_groups, n_links, groups, linked) in zip(texts, times, aligner.align(texts)):
                own, often = np.unique(linked, return_counts=True)
                pairs.append(own)
                copies.append(n)
                steps.append(np.diff(own, prepend=0))  # small numbers, which Parquet packs well
                counts.append(often)
                rows.append((n_a, n_b, n_groups, n_links, hashlib.sha256(groups.encode()).hexdigest() if groups else "",
                             groups if with_groups else None))
                size += len(t)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([block] * len(keys), pa.int64()),
                 *[pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[2:8])],
                 _lists(steps), _lists(counts), pa.nulls(len(keys), schema.field("docs").type)], schema=schema)
            if size >= BLOCK_BYTES:
                yield totals()
                block, size, pairs, copies = block + 1, 0, [], []
        if pairs:
            yield totals()

    distinct = docs.where(F.length(text) > 0).groupBy(F.col(text).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    rows = distinct.select(F.sha2("t", 256), "t", "n", F.spark_partition_id())
    return write_once(rows.mapInArrow(work, _ALIGNED), "alignments")


def _measured(key: tuple, texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Per text of a block: links whose count is the highest of their A id, and the sum of the counts."""
    totals = totals.sort_by("pair")
    pair, docs, best = (totals[c].to_numpy() for c in ("pair", "n_docs", "best"))
    texts = texts.combine_chunks()
    steps, times = (pa.concat_arrays(texts[c].chunks) if texts[c].num_chunks != 1 else texts[c].chunk(0)
                    for c in ("steps", "times"))
    at = steps.offsets.to_numpy().astype(np.int64) - steps.offsets[0].as_py()
    sums = np.append(0, np.cumsum(steps.flatten().to_numpy()))
    linked = sums[1:] - np.repeat(sums[at[:-1]], np.diff(at))
    often, place = times.flatten().to_numpy(), np.searchsorted(pair, linked)

    def per_text(values: np.ndarray) -> pa.Array:
        upto = np.append(0, np.cumsum(values))
        return pa.array(upto[at[1:]] - upto[at[:-1]])

    return texts.drop_columns(["block", "steps", "times"]).append_column("n_best", per_text(often * best[place])) \
        .append_column("count_sum", per_text(often * docs[place]))


def align_vocabularies(docs: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text",
                       with_groups: bool = True) -> tuple[DataFrame, DataFrame]:
    """Align both vocabularies over all texts.  Returns two tables.

    * One row per document: ``key``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair
      is the most frequent of its A id, ties included), ``count_sum`` (the links' pair counts added up), ``groups_sha256``
      and, ``with_groups``, the ``groups`` themselves: ``a1,a2|b1;a3|b2,b3``, ids in order.
    * One row per linked pair: ``a_id``, ``b_id``, ``n_docs`` (documents that hold it), ``best`` (1 for the A id's most frequent).

    Texts are read with a blank before them.  Null and empty texts, and texts whose bytes a vocabulary changes (those
    with a U+2581, which B takes for a blank), have no tokens: zeros and ''.  Repeated rows are documents of their own.
    """
    small_batches(docs.sparkSession)
    aligned = _aligned_texts(docs, text, a_file, b_file, with_groups)
    in_block = aligned.where("text_key is null").select("block", F.explode(F.arrays_zip("steps", "docs")).alias("p")) \
        .select("block", F.col("p.steps").alias("pair"), F.col("p.docs").alias("docs"))
    counts = in_block.groupBy("pair").agg(F.sum("docs").alias("n_docs")) \
        .withColumn("a_id", F.shiftright("pair", PAIR_BITS).cast("int"))
    # One row for each id of vocabulary A at most, so it is small however large the corpus is.
    most = F.broadcast(counts.groupBy("a_id").agg(F.max("n_docs").alias("most")))
    counts = write_once(counts.join(most, "a_id").select(
        "pair", "a_id", (F.col("pair") % (1 << PAIR_BITS)).cast("int").alias("b_id"), "n_docs",
        (F.col("n_docs") == F.col("most")).cast("long").alias("best")), "pair_counts")
    totals = in_block.select(F.col("block").alias("in_block"), "pair").join(counts.select("pair", "n_docs", "best"), "pair")
    texts = aligned.where("text_key is not null").drop("docs")
    measures = "text_key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string"
    found = texts.groupBy("block").cogroup(totals.groupBy("in_block")).applyInArrow(
        _measured, measures + ", n_best long, count_sum long")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    names = ["groups_sha256", *(["groups"] if with_groups else [])]
    keyed = docs.select(F.col(key).alias("_key"), F.sha2(text, 256).alias("text_key"))
    return (keyed.join(found, "text_key", "left").select(
        F.col("_key").alias(key), *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers],
        *[F.coalesce(c, F.lit("")).alias(c) for c in names]), counts.drop("pair"))
