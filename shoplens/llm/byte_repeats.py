"""Bytes that belong to long strings standing elsewhere in the corpus too."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.hashing import Q, RangeHashes, column_bytes, grams, mix, pieces
from shoplens.llm.tables import small_batches, write_once

GROUP = 4096  # surroundings of one core compared by a task
_PLACE = np.uint64((1 << 28) - 1)


def window_minima(data: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes: where its q-gram with the smallest hash starts (the first of equals)."""
    width = length - Q + 1
    keys = grams(data)
    keys = (keys & ~_PLACE) | np.arange(len(keys), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.uint64(2**64 - 1))
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return (np.minimum(onward[:n], upto[width - 1:width - 1 + n]) & _PLACE).astype(np.int64)


def cores_of(data: np.ndarray, at: np.ndarray, length: int, reach: int) -> tuple[np.ndarray, ...]:
    """Sort the strings of ``length`` bytes of some texts by a core that they share.

    The strings that have their smallest q-gram at one place, at a distance between two multiples
    of ``reach``, all hold the bytes from a fixed place on; equal strings have equal cores.
    Returns per core (text, hash, place, least and most bytes that its strings start before it).
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    place = window_minima(data, length)
    start = np.arange(len(place))
    text = np.searchsorted(at, start, "right") - 1
    inside = start + length <= at[text + 1]
    start, text, place = start[inside], text[inside], place[inside]
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    core = place - (place - start) // reach * reach
    first = np.flatnonzero(np.append(True, (core[1:] != core[:-1]) | (text[1:] != text[:-1])))
    last = np.append(first[1:], len(start)) - 1
    core, text = core[first], text[first]
    hashes = RangeHashes(data).of(core, core + length - reach + 1).view(np.int64)
    return text, hashes, core - at[text], core - start[last], core - start[first]


def _scan(length: int, reach: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch.column(1).cast(pa.large_binary())):
                data, at = column_bytes(part)
                text, *columns = cores_of(data, at, length, reach)
                bounds = pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(c.astype(np.int64 if k == 0 else np.int32)))
                         for k, c in enumerate(columns)]
                digest = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(part)), pa.array(np.diff(at)), pa.array(digest), *lists],
                                                 ["id", "n_bytes", "sha256", "core", "place", "least", "most"])

    return work


def _surroundings(length: int, reach: int):
    """The bytes around each core that its strings may hold: reach - 1 before it and as many after."""
    size = length - reach + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, parts = batch.column(1)[row].as_py(), batch.column(2)[row].values
                padded = np.frombuffer(bytes(reach) + text + bytes(reach), np.uint8)
                place = parts.field("place").to_numpy()[:, None] + reach
                around = np.arange(reach - 1)
                held = np.concatenate([padded[place - reach + 1 + around], padded[place + size + around]], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1).take(pa.array(np.zeros(len(parts), np.int32))), *[parts.field(n) for n in ("core", "place", "least", "most")],
                     pa.array([x.tobytes() for x in held], pa.binary())], ["id", "core", "place", "least", "most", "around"])

    return work


def _repeated(reach: int):
    """Which of the strings around equal cores stand twice: per kind of surroundings, the fewest and the most
    bytes that such strings start before the core."""

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = RangeHashes(np.frombuffer(b"".join(rows["around"]), np.uint8))
        core, stands, least, most, slices, nth = (rows[c].to_numpy() for c in ("core", "stands", "least", "most", "slices", "slice"))
        before = np.arange(reach)  # bytes of a string that stand before the core
        row, x = np.nonzero((before >= least[:, None]) & (before <= most[:, None]) & (before % slices[:, None] == nth[:, None]))
        start = (row * 2 + 1) * (reach - 1) - x
        name = mix(hashes.of(start, start + reach - 1) ^ mix(core[row].astype(np.uint64) + x.astype(np.uint64)))
        _, which = np.unique(name, return_inverse=True)
        twice = np.bincount(which, stands[row])[which] > 1 if len(row) else np.zeros(0, bool)
        row, x = row[twice], x[twice]
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(row))[:len(first)] - 1
        return pd.DataFrame({"kind": rows["kind"].to_numpy()[row[first]], "fewest": x[first], "furthest": x[last]})

    return work


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without some spans, which may overlap."""
    rows = []
    for t, found in zip(text.to_pylist(), spans.to_pylist()):
        kept, at, removed, runs = [], 0, 0, 0
        for span in sorted((s["start"], s["end"]) for s in found):
            start, end = max(span[0], at), span[1]
            if end <= at:
                continue
            runs += start > at or not runs
            kept.append(t[at:start])
            removed, at = removed + end - start, end
        rest = b"".join([*kept, t[at:]])
        rows.append({"n_removed": removed, "n_spans": runs, "sha256": hashlib.sha256(rest).hexdigest(), "kept": rest})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("sha256", pa.string()), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which starts anywhere else as well.

    Texts are UTF-8 bytes; strings never cross texts, may overlap, and are judged on the input.  One row
    per key: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept`` (the bytes left).  A null text is empty.  A
    key on several rows is one document, whose text is the smallest; null keys are left out.

    Equal texts of ``length`` bytes or more go whole, and one of them stands for all.  Equal strings have
    their smallest q-gram at the same place, and so share a core around it.  Cores that stand once
    are done with; around the others all strings are compared by hash.
    """
    small_batches(docs.sparkSession)
    reach = -(-(length - Q + 1) // 3)
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    repeated = rows.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    rows = rows.join(repeated, "id", "left_anti").union(rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")))
    scanned = write_once(rows.mapInArrow(_scan(length, reach), "id long, n_bytes long, sha256 string, core array<long>, "
                                         "place array<int>, least array<int>, most array<int>"), "cores")
    copies = write_once(scanned.groupBy("sha256").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "text_copies")
    parts = scanned.select("id", F.explode(F.arrays_zip("core", "place", "least", "most")).alias("p")).select("id", "p.*")
    # joined as a written table, so that Spark can split the rows of a very common core over tasks
    shared = write_once(parts.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "shared_cores")
    asked = (parts.join(shared, "core").groupBy("id").agg(F.collect_list(F.struct("core", "place", "least", "most")).alias("parts"))
             .join(copies.select("id"), "id"))
    marked = write_once(rows.join(asked, "id").select("id", "text", "parts"), "marked_texts")
    around = write_once(marked.mapInArrow(_surroundings(length, reach), "id long, core long, place int, least int, most int, around binary"), "around")
    # the same surroundings are compared once, however often they stand
    around = around.withColumn("kind", F.xxhash64("core", "around", "least", "most"))
    kinds = write_once(around.groupBy("core", "kind").agg(
        F.count("*").alias("stands"), *[F.any_value(c).alias(c) for c in ("least", "most", "around")]), "kinds")
    sizes = kinds.groupBy("core").agg(F.count("*").alias("n"), F.sum("stands").alias("all")).where("all > 1").drop("all")
    tasks = max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4)
    slices = F.least(F.ceil(F.col("n") / GROUP), F.lit(reach)).cast("int")
    units = (kinds.join(sizes, "core").withColumn("slices", slices).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .withColumn("bin", F.when(F.col("slices") == 1, F.pmod("core", F.lit(tasks))).otherwise(F.xxhash64("core", "slice"))))
    twice = write_once(units.groupBy("bin").applyInPandas(_repeated(reach), "kind long, fewest long, furthest long")
                       .groupBy("kind").agg(F.min("fewest").alias("fewest"), F.max("furthest").alias("furthest")), "repeated_kinds")
    # strings around one core overlap: together they cover one span
    spans = around.select("id", "kind", "place").join(twice, "kind").select(
        "id", (F.col("place") - F.col("furthest")).alias("start"), (F.col("place") - F.col("fewest") + length).alias("end"))
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cutting = F.arrow_udf(_cut, "struct<n_removed: long, n_spans: long, sha256: string, kept: binary>")
    cut = marked.join(spans, "id").select("id", cutting("text", "spans").alias("c")).select("id", "c.*")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return (scanned.select("id", "n_bytes", "sha256").join(copies.select("sha256", "copies"), "sha256")
            .join(cut.withColumnRenamed("sha256", "left_sha256"), "id", "left").join(rows.select("id", "text"), "id")
            .select(F.col("id").alias(key), "n_bytes",
                    F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(whole, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(whole, none).otherwise(F.coalesce("left_sha256", "sha256")).alias("kept_sha256"),
                    F.when(whole, F.lit(b"")).when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")).alias("kept")))
