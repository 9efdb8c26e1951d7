"""Documents whose word shingles overlap: a set-similarity join by chosen paths.

Sets are first turned into ``TOKENS`` MinHash tokens each, so that two sets share about as many
tokens as their Jaccard similarity says.  From a common root every set then moves to the children
named by a random sample of its tokens; the sample is the same for all sets at a node, so similar
sets keep meeting while others part.  Nodes with few sets are compared by brute force.  Each repeat of the
descent misses a similar pair with a known probability, which gives the number of repeats for a
wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.hashing import mix, shingle_sets
from shoplens.llm.tables import components, pair_units, small_batches, write_once

TOKENS = 128
BUCKET = 128  # nodes of at most this many sets are not split further
UNIT = 1024  # sets compared with one another at once
_rng = np.random.default_rng(5)
_MULTIPLY = _rng.integers(1, 1 << 31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACE = _rng.integers(1, 1 << 63, TOKENS, dtype=np.uint64)


def repeats(recall: float, depth: int) -> int:
    """Descents needed to bring a pair at the threshold into one bucket with probability ``recall``.

    Such a pair shares one sampled token per node on average, so it stays together for d levels
    with probability p(d) = 1 - exp(-p(d - 1)), p(0) = 1.
    """
    together = 1.0
    for _ in range(depth):
        together = 1 - math.exp(-together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """``TOKENS`` MinHash values of a non-empty set of 64-bit hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TOKENS, np.uint32(0xFFFFFFFF))
    for start in range(0, len(low), 2048):
        np.minimum(least, (_MULTIPLY[:, None] * low[start:start + 2048]).min(1), out=least)
    return least


def descend(tokens: np.ndarray, nodes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The children (row, node) that each row of MinHash tokens moves to from its node."""
    draw = mix(mix(tokens.astype(np.uint64) ^ _PLACE) ^ nodes[:, None])
    row, column = np.nonzero(draw < np.uint64(2**64 / (threshold * TOKENS)))
    return row, mix(draw[row, column])


def _prepare(threshold: float, runs: int, n_words: int):
    roots = mix(np.arange(1, runs + 1, dtype=np.uint64))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                sets = shingle_sets(part.column(1).cast(pa.large_string()), n_words)
                full = [k for k, s in enumerate(sets) if len(s)]
                tokens = np.stack([minhash(sets[k]) for k in full]) if full else np.zeros((0, TOKENS), np.uint32)
                nodes: list[list[int]] = [[] for _ in full]
                for root in roots:
                    for row, node in zip(*descend(tokens, np.full(len(full), root), threshold)):
                        nodes[row].append(int(node.astype(np.int64)))
                blank = [None] * len(sets)
                content, sketch, paths = list(blank), list(blank), list(blank)
                for row, k in enumerate(full):
                    content[k] = mix(sets[k].sum(keepdims=True) ^ np.uint64(len(sets[k]))).tobytes() + mix(sets[k]).sum().tobytes()
                    sketch[k], paths[k] = tokens[row].tobytes(), nodes[row]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(content, pa.binary()), pa.array(sketch, pa.binary()),
                     pa.array(paths, pa.list_(pa.int64()))], ["id", "content", "sketch", "nodes"])

    return work


def _roots(near: np.ndarray) -> np.ndarray:
    """Of a symmetric boolean matrix: each row's smallest connected row."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(label, np.where(near, label, len(near)).min(1, initial=len(near)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(alike):
    """A task over whole units of rows (id, weight, data): per row, the weight of its links and the
    smallest id that they lead to.  ``alike`` gives the boolean matrix between the rows of a unit."""

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, unit in rows.sort_values(["unit", "id"]).groupby("unit", sort=False):
            if len(unit) < 2:
                continue
            side = unit["side"].to_numpy()
            near = alike(unit["data"].tolist())
            if side.any():  # two chunks: pairs within either are another unit's
                near &= side[:, None] != side[None, :]
            np.fill_diagonal(near, False)
            ids, weight = unit["id"].to_numpy(), unit["weight"].to_numpy()
            linked = near.any(1)
            found.append(pd.DataFrame({"id": ids[linked], "links": (near @ weight)[linked],
                                       "root": ids[_roots(near)][linked]}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")

    return work


def _similar_tokens(least: int):
    def alike(sketches: list[bytes]) -> np.ndarray:
        tokens = np.frombuffer(b"".join(sketches), np.uint32).reshape(len(sketches), TOKENS)
        shared = np.zeros((len(tokens), len(tokens)), np.int16)
        for column in tokens.T:
            shared += column[:, None] == column[None, :]
        return shared >= least

    return alike


def _similar_sets(threshold: float):
    def alike(sets: list[bytes]) -> np.ndarray:
        sizes = np.array([len(s) // 8 for s in sets])
        shingles, column, count = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        kept = np.cumsum(count > 1) - 1
        used = count[column] > 1
        row, column = row[used], kept[column[used]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        width = 8192  # shingles at a time
        bounds = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if a < b:
                held = np.zeros((len(sets), width), np.float32)
                held[row[a:b], column[a:b] - k * width] = 1
                shared += held @ held.T
        union = sizes[:, None] + sizes[None, :] - shared
        return shared >= threshold * union - 1e-6

    return alike


_LINKS = "id long, links long, root long"


def _within(df: DataFrame, group: str, alike) -> DataFrame:
    """Compare all pairs within each group of ``df`` (group, size, id, weight, data), in units of bounded size."""
    shared = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4)
    units = pair_units(df, group, "id", "size", UNIT, shared)
    return units.groupBy("bin").applyInPandas(lambda rows: _compare(alike)(rows), _LINKS)


def _with_sizes(df: DataFrame, group: str) -> DataFrame:
    sizes = df.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    return df.join(sizes, group)


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
                n_words: int = 5, recall: float = 0.99, depth: int = 3) -> DataFrame:
    """Join documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    One row per distinct ``key``: ``n_links`` (other documents linked directly; equal texts count),
    ``class_id`` (smallest key reachable over links) and ``kept`` (it is that key).  The join finds
    a pair at the threshold with probability ``recall``, nearly always above it; pairs below it
    are never linked, and within a class all pairs are compared exactly.  Texts without
    words, null texts included, link with nothing; texts under ``n_words`` words link when all
    their words agree.  A repeated key counts once, by its first text in order; rows with a null key are
    left out.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text")).where("id is not null")
    sets = write_once(rows.mapInArrow(_prepare(threshold, repeats(recall, depth), n_words),
                                      "id long, content binary, sketch binary, nodes array<long>"), "shingles")
    content = sets.groupBy("id").agg(F.min("content").alias("content"))
    copies = write_once(content.groupBy(F.coalesce("content", F.col("id").cast("string").cast("binary")).alias("same"),
                                        F.col("content").isNull().alias("blank"))
                        .agg(F.min("id").alias("id"), F.count("*").alias("weight")), "copies")
    first = copies.where("not blank").select("id", "weight", F.col("same").alias("content"))
    # a repeated key may stand on several rows of one text
    leaders = write_once(sets.join(first, ["id", "content"]).dropDuplicates(["id"])
                         .select("id", "weight", "sketch", "nodes"), "leaders")

    at = leaders.select("id", F.explode("nodes").alias("node"))
    leaves = None
    for level in range(1, depth + 1):
        met = write_once(_with_sizes(at.distinct(), "node"), "nodes")
        small = met if level == depth else met.where(F.col("size") <= BUCKET)
        leaves = small if leaves is None else leaves.union(small)
        if level < depth:
            large = met.where(F.col("size") > BUCKET).select("id", "node")
            at = large.join(leaders.select("id", "sketch"), "id").mapInArrow(_children(threshold), "id long, node long")
    # similar sets meet again and again: compare each group of sets once
    few = leaves.where(F.col("size") <= BUCKET)
    groups = (few.groupBy("node").agg(F.array_sort(F.collect_list("id")).alias("ids"))
              .groupBy(F.xxhash64("ids").alias("node"), "ids").agg(F.size("ids").cast("long").alias("size"))
              .select("node", "size", F.explode("ids").alias("id")))
    met = groups.union(leaves.where(F.col("size") > BUCKET).select("node", "size", "id"))
    sketches = leaders.select("id", "weight", F.col("sketch").alias("data"))
    margin = 3.5 * math.sqrt(threshold * (1 - threshold) / TOKENS)
    likely = _within(met.join(sketches, "id"), "node", _similar_tokens(math.floor((threshold - margin) * TOKENS)))
    clusters = components(likely.select(F.col("id").alias("a"), F.col("root").alias("b")), "likely")

    members = _with_sizes(clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "cluster")
    shingles = (rows.join(members.select("id"), "id").dropDuplicates(["id"])
                .select("id", _shingle_bytes(n_words)("_text").alias("data")))
    exact = write_once(_within(members.join(shingles, "id").join(leaders.select("id", "weight"), "id"),
                               "cluster", _similar_sets(threshold)), "links")
    classes = components(exact.select(F.col("id").alias("a"), F.col("root").alias("b")), "classes")
    links = exact.groupBy("id").agg(F.sum("links").alias("links"))
    per_text = (copies.join(links, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left")
                .select("same", "blank", F.coalesce("component", "id").alias("class_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    named = content.select("id", F.coalesce("content", F.col("id").cast("string").cast("binary")).alias("same"),
                           F.col("content").isNull().alias("blank"))
    return (named.join(per_text, ["same", "blank"])
            .select(F.col("id").alias(key), "n_links", "class_id", (F.col("id") == F.col("class_id")).alias("kept")))


def _children(threshold: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, TOKENS)
            nodes = batch.column(1).to_numpy().astype(np.uint64)
            row, node = descend(tokens, nodes, threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(node.astype(np.int64))],
                                             ["id", "node"])

    return work


def _shingle_bytes(n_words: int):
    @F.arrow_udf("binary")
    def udf(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(texts.cast(pa.large_string()), n_words)], pa.binary())

    return udf
