"""Token ids of documents in one long array, with the documents' boundaries in Elias-Fano code.

A store is a folder of Parquet files; each row is a block of consecutive documents in key order:
their keys, their ids one after the other (little-endian, ``width`` bytes each), and where each
document ends.  The n ends below u take about 2 + log2(u / n) bits each: the low bits stand in
fixed width in ``low``, the high bits in unary in ``high``; ``marks`` holds the place of every 64th
one bit of ``high``, so that any boundary is found without reading the block.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.hashing import RangeHashes, column_bytes, pieces
from shoplens.llm.tables import small_batches

BLOCK_IDS = 1 << 18
EVERY = 64
WORDS_KEPT = 2_000_000  # about 60 MB
SCHEMA = ("part int, block int, keys array<long>, n_ids long, width int, low_bits int, low binary, high binary, "
          "marks array<int>, ids binary")


def pack_ends(ends: np.ndarray) -> tuple[int, bytes, bytes, np.ndarray]:
    """Elias-Fano code of ascending numbers: (low_bits, low, high, marks)."""
    n, top = len(ends), int(ends[-1]) if len(ends) else 0
    low_bits = max(0, int(np.floor(np.log2(max(1, top) / max(1, n))))) if n else 0
    low = (ends[:, None] >> np.arange(low_bits)) & 1
    ones = (ends >> low_bits) + np.arange(n)
    high = np.zeros((int(ones[-1]) + 1) if n else 0, np.uint8)
    high[ones] = 1
    return (low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(), ones[::EVERY].astype(np.int32))


def end_of(k: int, low_bits: int, low: bytes, high: bytes, marks: list[int]) -> int:
    """The k-th number, from the mark before it and the bits that follow."""
    at, left = int(marks[k // EVERY]), k % EVERY
    while left:
        at += 1
        left -= high[at >> 3] >> (at & 7) & 1
    bits = int.from_bytes(low[k * low_bits >> 3:(k + 1) * low_bits + 7 >> 3], "little") >> (k * low_bits & 7)
    return (at - k << low_bits) | (bits & (1 << low_bits) - 1)


def all_ends(n: int, low_bits: int, low: bytes, high: bytes) -> np.ndarray:
    """All n numbers at once."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little"))[:n]
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=n * low_bits, bitorder="little").reshape(n, low_bits)
    return (ones - np.arange(n) << low_bits) | (bits.astype(np.int64) << np.arange(low_bits)).sum(1)


class Encoder:
    """Encodes texts with a tokenizer, and each distinct word of them once.

    The tokenizer splits before every single blank, so the ids of a text are those of its
    blank-led words in a row.  Texts with a blank between other white space are encoded whole.
    """

    _runs = r"[\s\v\x{85}\p{Z}] ([\s\v\x{85}\p{Z}]|$)"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._forget()

    def _forget(self) -> None:
        self._hash = np.zeros(0, np.uint64)  # of the known words, ascending
        self._start, self._size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # their ids' places in the pool
        self._pool = np.zeros(0, f"<u{self.width}")

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._ids(words)
        size = np.array([len(x) for x in ids], np.int64)
        start = len(self._pool) + np.cumsum(size) - size
        self._pool = np.concatenate([self._pool, np.fromiter(itertools.chain.from_iterable(ids), self._pool.dtype, size.sum())])
        at = np.searchsorted(self._hash, hashes)
        self._hash = np.insert(self._hash, at, hashes)
        self._start, self._size = np.insert(self._start, at, start), np.insert(self._size, at, size)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian bytes; null is empty."""
        found: list[bytes] = []
        for _, part in pieces(texts.cast(pa.large_string()), 4 << 20):
            data, at = column_bytes(part)
            starts = data == 32
            starts[at[:-1][at[:-1] < len(data)]] = True
            start = np.flatnonzero(starts)
            end = np.append(start[1:], len(data))[:len(start)]
            hashes, first, word = np.unique(RangeHashes(data).of(start, end), return_index=True, return_inverse=True)
            new = np.flatnonzero(~np.isin(hashes, self._hash, assume_unique=True))
            if len(self._hash) + len(new) > WORDS_KEPT:
                self._forget()
                new = np.arange(len(hashes))
            self._learn(hashes[new], [data[start[k]:end[k]].tobytes().decode() for k in first[new]])
            entry = np.searchsorted(self._hash, hashes)[word]
            size = self._size[entry]
            after = np.cumsum(size)
            ids = self._pool[np.arange(size.sum()) + np.repeat(self._start[entry] - after + size, size)]
            bounds = np.append(0, after)[np.searchsorted(start, at)]
            here = [ids[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
            whole = np.flatnonzero(pc.fill_null(pc.match_substring_regex(part, self._runs), False).to_numpy(zero_copy_only=False))
            for k, other in zip(whole, self._ids([part[int(k)].as_py() for k in whole])):
                here[k] = np.array(other, self._pool.dtype).tobytes()
            found += here
        return found


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Tokenize whole texts and write them as a token store, in ascending order of ``key``.

    ``end_id`` follows every document.  Null texts are empty; null keys come first; repeated rows are
    documents of their own.  An empty table gives an empty store.
    """
    small_batches(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        part, number, keys, held, size = 0, 0, [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // encoder.width for x in held])
            low_bits, low, high, marks = pack_ends(ends)
            row = [part, number, keys, int(ends[-1]), encoder.width, low_bits, low, high, marks.tolist(), b"".join(held)]
            return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)

        names = [c.split()[0] for c in SCHEMA.split(", ")]
        kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
                 "array<int>": pa.list_(pa.int32())}
        schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in SCHEMA.split(", ")])
        for batch in batches:
            for k, ids, part in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)),
                                    batch.column(2).to_pylist()):
                keys.append(k)
                held.append(ids + end)
                size += len(ids) // encoder.width + 1
                if size >= BLOCK_IDS:
                    yield block()
                    number, keys, held, size = number + 1, [], [], 0
        if keys:
            yield block()

    ordered = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t")).repartitionByRange("k").sortWithinPartitions("k")
    ordered.withColumn("p", F.spark_partition_id()).mapInArrow(work, SCHEMA).write.parquet(path)


def read_token_store(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Every document of a store: ``key``, ``start`` (ids before it in the store), ``n_tokens``, ``ids_crc32`` (unsigned,
    of the ids as little-endian 32-bit integers) and, with ``with_ids``, the ``ids`` as an array."""
    small_batches(spark)
    blocks = spark.read.schema(SCHEMA).parquet(path)
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_part"))
    starts = (sizes.withColumn("_block", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(parts, "part")
              .select("part", "block", (F.col("_part") + F.col("_block")).alias("first")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {n: batch.column(n)[row].as_py() for n in batch.schema.names}
                ends = all_ends(len(b["keys"]), b["low_bits"], b["low"], b["high"])
                begin = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(b["ids"], f"<u{b['width']}").astype("<u4")
                each = [ids[i:j] for i, j in zip(begin, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["keys"], pa.int64()), pa.array(begin), pa.array(ends - begin),
                     pa.array([zlib.crc32(x) for x in each], pa.int64()), pa.array([b["part"]] * len(ends), pa.int32()),
                     pa.array([b["block"]] * len(ends), pa.int32()),
                     *([pa.array(each, pa.list_(pa.int32()))] if with_ids else [])], names)

    schema = "k long, at long, n_tokens long, ids_crc32 long, part int, block int" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    read = blocks.drop("marks", "n_ids").mapInArrow(work, schema)
    return read.join(starts, ["part", "block"]).select(
        F.col("k").alias(key), (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32",
        *(["ids"] if with_ids else []))
