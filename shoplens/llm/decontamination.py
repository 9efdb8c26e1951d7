"""Documents that hold passages of a benchmark: shared q-grams in diagonal bands, then banded alignment."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.hashing import Q, RangeHashes, grams, letters, pieces
from shoplens.llm.tables import small_batches, write_once

PASSAGE = 96  # bytes of a passage: every part of an item of that length is one
SHORTEST = 40  # bytes of an item that may differ by edits; a shorter one must stand word for word
MOST_BYTES = 256 << 20
INDEX_BYTES = 2 << 20  # of a benchmark that every task holds: its index takes some ninety times as much memory
_BITS = 22
_SHARES = 16  # rows that the items to look for in one text are dealt out to, at most


def bounds(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For passages of ``size`` bytes: the edits allowed, one in twenty characters, and the q-grams that these leave."""
    budget = size // 20
    return budget, size + 1 - Q * (budget + 1)


def crowded(at: np.ndarray, fewest: int) -> np.ndarray:
    """Of ascending places, those with enough others around them: ``fewest`` within a passage's length."""
    if len(at) < fewest:
        return at[:0]
    close = np.flatnonzero(at[fewest - 1:] - at[:len(at) - fewest + 1] <= PASSAGE + PASSAGE // 20)
    useful = np.zeros(len(at) + 1, np.int64)
    np.add.at(useful, close, 1)
    np.add.at(useful, close + fewest, -1)
    return at[np.cumsum(useful[:-1]) > 0]


def whole_words(data: np.ndarray, starts: np.ndarray, sizes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, hash) of all stretches of whole words that have one of ``sizes`` in bytes."""
    if not len(data) or not sizes:
        return
    hashes, blank = RangeHashes(data), np.append(data == 32, True)
    opens = ~blank[:-1] & np.append(True, blank[:-2])
    opens[starts[:-1][starts[:-1] < len(data)]] = True
    place = np.flatnonzero(opens & ~blank[:-1])
    doc = np.searchsorted(starts, place, "right") - 1
    for size in sizes:
        end, stop = place + size, starts[doc + 1]
        whole = (end == stop) | ((end < stop) & blank[np.minimum(end, len(data))])
        yield doc[whole], place[whole], hashes.of(place[whole], end[whole])


class Passages:
    """The q-grams of all benchmark items, sorted by hash.  A passage is any ``PASSAGE`` bytes of an item, or a shorter item."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        data, at = letters(pa.array([t for _, t in items], pa.large_string()), digits=True)
        whole = [(item, data[a:b].tobytes().strip()) for (item, _), a, b in zip(items, at[:-1], at[1:])]
        self.short: dict[bytes, list[int]] = {}
        for item, t in whole:
            if 0 < len(t) < SHORTEST:
                self.short.setdefault(t, []).append(item)
        self.names = {size: np.concatenate([RangeHashes(np.frombuffer(t, np.uint8)).of(np.array([0]), np.array([size]))
                                            for t in self.short if len(t) == size]) for size in sorted({len(t) for t in self.short})}
        self.item = [item for item, t in whole if len(t) >= SHORTEST]
        self.text = [np.frombuffer(t, np.uint8) for _, t in whole if len(t) >= SHORTEST]
        self.size = np.minimum([len(t) for t in self.text], PASSAGE).astype(np.int64)
        self.budget, self.least = bounds(self.size)
        each = [grams(t) for t in self.text]
        owner = np.repeat(np.arange(len(each)), [len(g) for g in each])
        place = np.concatenate([np.arange(len(g)) for g in each]) if each else np.zeros(0, np.int64)
        gram = np.concatenate(each) if each else np.zeros(0, np.uint64)
        order = np.argsort(gram, kind="stable")
        self.gram, self.owner, self.place = gram[order], owner[order], place[order]
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[self.gram >> np.uint64(64 - _BITS)] = True

    def regions(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """(text, item, diagonal, places in the item) of passages of which a diagonal band of a text holds the q-grams
        that the edit budget leaves.  ``starts`` says where each text begins in ``data``, and where the last ends."""
        if not self.text or len(data) < Q:
            return
        shared = grams(data)
        # q-grams that have too few others within a passage's length are of no use
        at = crowded(np.flatnonzero(self.seen[shared >> np.uint64(64 - _BITS)]), int(self.least.min()))
        if not len(at):
            return
        doc = np.searchsorted(starts, at, "right") - 1
        at, doc = at[at + Q <= starts[doc + 1]], doc[at + Q <= starts[doc + 1]]
        low, high = np.searchsorted(self.gram, shared[at], "left"), np.searchsorted(self.gram, shared[at], "right")
        hits = high - low
        entry = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
        item, place, doc = self.owner[entry], self.place[entry], np.repeat(doc, hits)
        # bands of twice the width, each half over the next: hits that lie close share one
        band = (np.repeat(at, hits) - place) // (self.budget[item] + 1)
        band = np.concatenate([band, band + 1])
        item, place, doc = np.tile(item, 2), np.tile(place, 2), np.tile(doc, 2)
        order = np.lexsort((place, band, item, doc))
        item, place, doc, band = item[order], place[order], doc[order], band[order]
        last = np.arange(len(item)) + self.least[item] - 1
        inside = np.minimum(last, len(item) - 1)
        span = self.size[item] - Q
        full = np.flatnonzero((last < len(item)) & (doc[inside] == doc) & (item[inside] == item) & (band[inside] == band)
                              & (place[inside] - place <= span))
        new = np.flatnonzero((np.diff(doc[full]) != 0) | (np.diff(item[full]) != 0) | (np.diff(band[full]) != 0)) + 1
        for some in np.split(full, new) if len(full) else []:
            i = some[0]
            size, most = self.size[item[i]], len(self.text[item[i]]) - self.size[item[i]]
            begin = np.zeros(most + 2, np.int64)  # a passage begins where one of the full stretches fits in it
            np.add.at(begin, np.clip(place[inside[some]] - span[i], 0, most), 1)
            np.add.at(begin, np.clip(place[some], 0, most) + 1, -1)
            places = np.flatnonzero(np.cumsum(begin[:-1]) > 0)
            held = place[i:inside[some[-1]] + 1]
            count = np.searchsorted(held, places + size - Q, "right") - np.searchsorted(held, places, "left")
            yield int(doc[i]), int(item[i]), int((band[i] - 1) * (self.budget[item[i]] + 1)), places[np.argsort(-count, kind="stable")]

    def short_items(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """(text, item) of the items under ``SHORTEST`` bytes that stand in a text word for word."""
        for (size, names), (doc, place, found) in zip(self.names.items(), whole_words(data, starts, list(self.names))):
            known = np.flatnonzero(np.isin(found, names))
            _, first = np.unique(np.stack([doc[known].astype(np.uint64), found[known]]), axis=1, return_index=True)
            for k in known[first]:
                for item in self.short.get(data[place[k]:place[k] + size].tobytes(), []):
                    yield int(doc[k]), item

    def occurs(self, item: int, places: np.ndarray, diagonal: int, text: np.ndarray) -> bool:
        """Does ``text`` hold a passage of the item that begins at one of ``places``, near the diagonal, with at most
        the budget of insertions, deletions and substitutions?"""
        size, budget = int(self.size[item]), int(self.budget[item])
        whole = text.tobytes()
        if self.text[item][places[0]:places[0] + size].tobytes() in whole:
            return True
        steps = np.arange(size + 5 * budget + 3)
        for some in np.array_split(places, -(-len(places) // 256)):
            where = some[:, None] + diagonal - budget + steps[:-1]
            region = np.where((where >= 0) & (where < len(text)), text[np.clip(where, 0, len(text) - 1)], np.int16(256))
            cost = np.zeros((len(some), len(steps)), np.int64)
            for k in range(size):
                after = cost + 1
                after[:, 1:] = np.minimum(after[:, 1:], cost[:, :-1] + (region != self.text[item][some + k][:, None]))
                cost = np.minimum.accumulate(after - steps, axis=1) + steps
            if cost.min() <= budget:
                return True
        return False


@functools.lru_cache(maxsize=1)
def _passages(items: tuple[tuple[int, str], ...]) -> Passages:
    return Passages(items)


def find_items(texts: pa.Array, passages: Passages) -> list[list[int]]:
    """Per text, the benchmark items of which it holds a passage."""
    found: list[list[int]] = []
    for _, part in pieces(texts, 1 << 20):
        data, at = letters(part, digits=True)
        here: list[set[int]] = [set() for _ in range(len(part))]
        for doc, item, diagonal, places in passages.regions(data, at):
            if passages.item[item] not in here[doc] and passages.occurs(item, places, diagonal - int(at[doc]), data[at[doc]:at[doc + 1]]):
                here[doc].add(passages.item[item])
        for doc, item in passages.short_items(data, at):
            here[doc].add(item)
        found += [sorted(x) for x in here]
    return found


def leaked_items(text: Column, benchmark: DataFrame, item: str = "item_id", item_text: str = "text") -> Column:
    """The sorted ids of the benchmark items that a text column holds passages of (empty: clean).

    Texts are compared in lower case, with other characters than letters and digits as blanks.
    Any 96 bytes of an item are a passage (a shorter item is one); a text holds a passage if
    some part of it is at most one edit in twenty bytes away.  So every excerpt of an item is found from 96 bytes on.
    An item under 40 bytes must stand in the text word for word: one of a single common word marks every text that holds it.
    Items without letters and digits match nothing; null items and texts neither.  The benchmark is sent to every task and may hold 256 MB; :func:`with_leaked_items` takes any size.
    """
    small_batches(benchmark.sparkSession)
    rows = benchmark.select(F.col(item).cast("long").alias("i"), F.col(item_text).alias("t")).where("i is not null and t is not null")
    held = rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    if held > MOST_BYTES:
        raise ValueError(f"the benchmark holds {held} bytes; compare it in parts of at most {MOST_BYTES}")
    items = tuple(sorted((r["i"], r["t"]) for r in rows.distinct().collect()))

    @F.arrow_udf("array<long>")
    def udf(texts: pa.Array) -> pa.Array:
        return pa.array(find_items(texts.cast(pa.large_string()), _passages(items)), pa.list_(pa.int64()))

    return udf(text)


def _item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per q-gram of an item (n, text) its place, the width of its diagonal bands and how many a band must hold.  A short item has one hash."""
    for batch in batches:
        for begin, part in pieces(batch.column(1).cast(pa.large_string())):
            data, at = letters(part, digits=True)
            for n, a, b in zip(batch.column(0).slice(begin, len(part)).to_pylist(), at[:-1], at[1:]):
                text = np.frombuffer(data[a:b].tobytes().strip(), np.uint8)
                if not len(text):
                    continue
                short = len(text) < SHORTEST
                budget, least = bounds(np.int64(min(len(text), PASSAGE)))
                gram = RangeHashes(text).of(np.array([0]), np.array([len(text)])) if short else grams(text)
                ones = np.ones(len(gram), np.int64)
                yield pa.RecordBatch.from_pydict({
                    "gram": gram.view(np.int64), "n": ones * n, "place": np.arange(len(gram)), "width": ones if short else ones * (budget + 1),
                    "least": ones if short else ones * least, "short": ones * (len(text) if short else 0)})


def _text_grams(seen: np.ndarray, bits: int, fewest: int | None, sizes: list[int]):
    """Per text (row, text), the q-grams that a benchmark may hold too, where they stand close enough to make up a passage."""
    def known(gram: np.ndarray) -> np.ndarray:
        slot = gram >> np.uint64(64 - bits)
        return np.flatnonzero(seen[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, part in pieces(batch.column(1).cast(pa.large_string())):
                row, (data, starts) = batch.column(0).slice(begin, len(part)).to_numpy(), letters(part, digits=True)
                gram = grams(data)
                at = crowded(known(gram), fewest) if fewest else np.zeros(0, np.int64)
                doc = np.searchsorted(starts, at, "right") - 1
                inside = at + Q <= starts[doc + 1]
                at, doc = at[inside], doc[inside]
                yield pa.RecordBatch.from_pydict({"row": row[doc], "gram": gram[at].view(np.int64), "at": at - starts[doc]})
                for doc, _, name in whole_words(data, starts, sizes):
                    held = known(name)
                    doc, name = np.unique(np.stack([doc[held].astype(np.uint64), name[held]]), axis=1)
                    yield pa.RecordBatch.from_pydict({"row": row[doc.astype(np.int64)], "gram": name.view(np.int64), "at": np.zeros(len(doc), np.int64)})

    return work


def _likely_items(texts: DataFrame, items: DataFrame, held: int) -> DataFrame:
    """Pairs (row, n) of ``texts`` (row, text) and ``items`` (n, text) of ``held`` bytes, one diagonal band of which shares enough q-grams.

    The q-grams of the items are a table.  A bitmap of them, of at most 64 MB, goes to every task and keeps most of the
    texts' q-grams out of the join; when it fills up, more are joined, and the pairs stay the same.
    """
    of_items = write_once(items.mapInArrow(_item_grams, "gram long, n long, place long, width long, least long, short long"), "item_grams")
    about = of_items.agg(F.min(F.when(F.col("short") == 0, F.col("least"))).alias("fewest"), F.collect_set("short").alias("sizes")).first()
    bits = min(max(math.ceil(math.log2(held + 1)) + 3, 16), 29)
    slot = F.shiftrightunsigned("gram", 64 - bits) + 1
    seen = np.zeros(1 << bits - 3, np.uint8)
    for part in (of_items.groupBy(F.bitmap_bucket_number(slot).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
                 .toLocalIterator()):
        piece = np.frombuffer(part["bits"], np.uint8)
        seen[(part["k"] - 1) * len(piece):part["k"] * len(piece)] = piece
    of_texts = write_once(texts.mapInArrow(_text_grams(seen, bits, about["fewest"], sorted(set(about["sizes"]) - {0})),
                                           "row long, gram long, at long"), "text_grams")
    band = F.floor((F.col("at") - F.col("place")) / F.col("width"))
    return (of_texts.join(of_items, "gram").select("row", "n", "least", F.explode(F.array(band, band + 1)).alias("band"))
            .groupBy("row", "n", "band").agg(F.count("*").alias("shared"), F.first("least").alias("least"))
            .where("shared >= least").select("row", "n").distinct())


def _confirmed(texts: pa.Array, likely: pa.Array) -> pa.Array:
    found = []
    for begin, part in pieces(texts.cast(pa.large_string())):
        items = likely.slice(begin, len(part)).flatten()
        found += find_items(part, Passages(tuple(sorted(set(zip(items.field("i").to_pylist(), items.field("t").to_pylist()))))))
    return pa.array(found, pa.list_(pa.int64()))


def with_leaked_items(docs: DataFrame, benchmark: DataFrame, name: str = "items", text: str = "text", item: str = "item_id",
                      item_text: str = "text", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``docs`` with the column ``name``: the benchmark items that ``text`` holds passages of, as :func:`leaked_items` finds them.

    A benchmark of at most ``index_bytes`` bytes is sent to every task.  The q-grams of a larger one are joined with those
    of the texts, which are read once for any size of it, and only pairs that share enough in a diagonal band are aligned.
    """
    held = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if held <= index_bytes:
        return docs.withColumn(name, leaked_items(F.col(text), benchmark, item, item_text))
    small_batches(docs.sparkSession)
    rows = write_once(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_texts")
    texts = rows.select(F.col("_row").alias("row"), F.col(text).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item).cast("long").alias("i"), F.col(item_text).alias("t")).where("i is not null and t is not null")
    items = write_once(items.distinct().withColumn("n", F.monotonically_increasing_id()), "numbered_items")
    likely = (_likely_items(texts, items.select("n", "t"), held).join(items, "n")
              .groupBy("row", F.pmod("n", F.lit(_SHARES)).alias("share")).agg(F.collect_list(F.struct("i", "t")).alias("likely")))
    found = (texts.join(likely, "row").select("row", F.explode(F.arrow_udf(_confirmed, "array<long>")("text", "likely")).alias("i"))
             .groupBy(F.col("row").alias("_row")).agg(F.array_sort(F.collect_set("i")).alias("_found")))
    return (rows.join(found, "_row", "left").withColumn(name, F.coalesce("_found", F.array().cast("array<long>")))
            .drop("_row", "_found"))
