"""SentencePiece ids of texts and back, for merge-type (BPE) vocabularies with byte fallback.

A text starts as single characters.  All adjacent pairs that form a piece stand in an agenda ordered
by the piece's score, then by place; the best pair is merged, its new neighbours join the agenda, and
so on until it is empty.  No piece of such a vocabulary has a blank after another character, so every
stretch of blanks with the word behind it is encoded for itself, and each distinct one only once.
"""

from __future__ import annotations

import codecs
import functools
import re
from array import array
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import small_batches

BLANK = "▁"  # stands for a space in the vocabulary
WORDS_KEPT = 1 << 19  # twice about 100 MB
LONGEST_KEPT = 64

# The library gives one replacement character for every byte that is not part of a character.
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class Known(dict):
    """Results of a function of one word, each computed when it is first asked for.

    When ``limit`` are held, those not asked for since the last time that happened are forgotten.
    ``new`` lists what has been computed since the caller last emptied it.
    """

    def __init__(self, compute, limit: int):
        super().__init__()
        self._compute, self._limit, self._older = compute, limit, {}
        self.new: list[tuple] = []

    def __missing__(self, word: str):
        found = self._older.get(word)
        if found is None:
            found = self._compute(word)
            self.new.append((word, found))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            self[word] = found
        return found


class PieceCodec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._library = library = SentencePieceProcessor(model_proto=model)
        count = library.get_piece_size()
        special = [i for i in range(count) if library.is_control(i) or library.is_unknown(i)]
        of_byte = [i for i in range(count) if library.is_byte(i)]
        probe = " ｱ  b "
        if (len(of_byte) != 256 or any(map(library.is_unused, range(count)))
                or library.normalize(probe) != (" " + probe).replace(" ", BLANK)):
            raise ValueError("only vocabularies with byte pieces, a leading blank and otherwise unchanged text are supported")
        pieces = library.id_to_piece(list(range(count)))
        self._bytes = sorted(of_byte, key=lambda i: int(pieces[i][1:-1], 16))  # <0x00> to <0xFF>
        self._id = {pieces[i]: i for i in sorted(set(range(count)) - set(special) - set(of_byte))}
        order = {score: k for k, score in enumerate(sorted({library.get_score(i) for i in self._id.values()}, reverse=True))}
        self._rank = {piece: order[library.get_score(i)] for piece, i in self._id.items()}  # 0 is merged first
        self.surfaces = [p.replace(BLANK, " ").encode() for p in pieces]
        for i in special:
            self.surfaces[i] = b"" if library.is_control(i) else " ⁇ ".encode()
        for value, i in enumerate(self._bytes):
            self.surfaces[i] = bytes([value])
        self._sizes = np.array([len(x) for x in self.surfaces])
        self._led = np.array([p.startswith(BLANK) for p in pieces])  # at the start of a text, this blank goes
        crossing = any(BLANK in p.lstrip(BLANK) for p in self._id)
        self._words = re.compile("(?s).+" if crossing else " +[^ ]*").findall
        self._known = Known(self._merged, WORDS_KEPT)

    def _merged(self, word: str) -> bytes:
        """The ids of one word by its agenda of adjacent pairs: numbers made of a pair's rank and place."""
        parts: list[str | None] = list(word.replace(" ", BLANK))
        rank, n = self._rank.get, len(parts)
        bits = n.bit_length()
        agenda = [r << bits | i for i in range(n - 1) if (r := rank(parts[i] + parts[i + 1])) is not None]
        heapify(agenda)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while agenda:
            best = heappop(agenda)
            i = best & (1 << bits) - 1
            j = after[i]
            if parts[i] is None or j == n or rank(whole := parts[i] + parts[j]) != best >> bits:
                continue  # one of the two has been merged with another neighbour since
            parts[i], parts[j] = whole, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := rank(whole + parts[k])) is not None:
                    heappush(agenda, r << bits | i)
            h = before[i]
            if h >= 0 and (r := rank(parts[h] + whole)) is not None:
                heappush(agenda, r << bits | h)
        ids = array("i")
        for part in parts:
            if part is not None:
                if (known := self._id.get(part)) is not None:
                    ids.append(known)
                else:
                    ids.extend([self._bytes[b] for b in part.encode()])
        return ids.tobytes()

    def joined(self, text: str) -> bytes:
        """The ids of a text that already has the blank which the vocabulary puts before every text."""
        return b"".join(map(self._known.__getitem__, self._words(text)))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of every text as 32-bit integers (null: none).

        Words met for the first time are compared with the library's own result; a difference is an error.
        """
        found = [self.joined(" " + t.replace(BLANK, " ")) if t else b"" for t in texts]
        self.check()
        return found

    def check(self) -> None:
        """Compare the words encoded since the last call with the library: their ids, and the text these give."""
        new, self._known.new = [x for x in self._known.new if x[0] != " "], []
        if not new:
            return
        ids = self._library.encode([word[1:] for word, _ in new], num_threads=1)
        own = [found for _, found in new]
        if [array("i", x).tobytes() for x in ids] != own or self._library.decode(ids, num_threads=1) != self.decode(own):
            raise ValueError("the library encodes some words otherwise: is this a merge-type vocabulary?")

    def decode(self, ids: Sequence[bytes | None]) -> list[str]:
        """The texts of ids given as 32-bit integers."""
        flat = np.frombuffer(b"".join(x or b"" for x in ids), np.int32)
        seen = self._sizes[flat] > 0  # control pieces leave no trace
        at = np.append(0, np.cumsum(seen))[np.cumsum([0] + [len(x or b"") // 4 for x in ids])]
        flat = flat[seen]
        data = b"".join(map(self.surfaces.__getitem__, flat.tolist()))
        ends = np.append(0, np.cumsum(self._sizes[flat]))[at]
        starts = ends[:-1] + (np.append(self._led[flat], False)[at[:-1]] & (at[:-1] < at[1:]))
        return [data[i:j].decode("utf-8", "each_byte") for i, j in zip(starts.tolist(), ends[1:].tolist())]


@functools.lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """The codec of a vocabulary, kept for the tasks that the same Python worker runs later."""
    return PieceCodec(model)


def shared_model(spark: SparkSession, model_file: str):
    """The vocabulary file's content for every executor."""
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def piece_ids(spark: SparkSession, text: Column, model_file: str) -> Column:
    """The ids of whole texts, ``array<int>``, as the sentencepiece library encodes them, without begin or end ids.

    Null texts have null ids, empty ones an empty array.
    """
    small_batches(spark)
    model = shared_model(spark, model_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = codec(model.value).encode(texts.to_pylist())
        ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)),
                                        mask=texts.is_null())

    return encode(text)


def piece_text(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """The text that an array of ids stands for (null ids: null); bytes that form no character become U+FFFD."""
    small_batches(spark)
    model = shared_model(spark, model_file)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        ends = lists.offsets.to_numpy() * 4
        data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), np.int32)).cast("B")
        texts = codec(model.value).decode([bytes(data[i:j]) for i, j in zip(ends, ends[1:])])
        return pa.array(texts, pa.string(), mask=np.asarray(lists.is_null()))

    return decode(ids)
