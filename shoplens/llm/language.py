"""Language of a text by cross-parsing: in whose labelled text does it fall into the fewest phrases?"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.hashing import letters, pieces
from shoplens.llm.tables import small_batches

UNKNOWN = "und"
BLOCK = 1024  # bytes parsed as one row of the batch; a phrase ends at a block's end in every language alike


def labelled_passages(docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id",
                      per_language: int = 240, length: int = 200) -> dict[str, str]:
    """Fit on a bounded sample: about ``per_language`` labelled rows of each language, of which one
    passage of ``length`` characters each, at a place that the key decides.

    Rows without a label or without a letter are left out.  The same table gives the same sample.
    """
    order = F.xxhash64(F.col(key).cast("string"), F.lit(17))
    rows = docs.where(F.col(lang).isNotNull())
    share = rows.groupBy(F.col(lang).alias("_lang")).agg((F.lit(2.0 * per_language) / F.count("*")).alias("_share"))
    place = F.pmod(order, F.greatest(F.length(text) - length, F.lit(0)) + 1).cast("int") + 1
    found = (rows.select(F.col(lang).alias("_lang"), order.alias("_order"),
                         F.substring(F.col(text), place, F.lit(length)).alias("_passage"))
             .join(F.broadcast(share), "_lang")
             .where((F.pmod("_order", F.lit(1_000_003)) < F.col("_share") * 1_000_003)
                    & F.col("_passage").rlike(r"\p{L}"))
             .groupBy("_lang").agg(F.sort_array(F.collect_list(F.struct("_order", "_passage"))).alias("_rows"))
             .select("_lang", F.expr(f"transform(slice(_rows, 1, {per_language}), r -> r._passage)").alias("_rows")))
    return {r["_lang"]: "\n".join(r["_rows"]) for r in found.collect()}


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``data``."""
    following: list[dict[int, int]] = [{}]
    longest, suffix, last = [0], [-1], 0
    for symbol in data:
        state = len(following)
        following.append({})
        longest.append(longest[last] + 1)
        suffix.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = suffix[at]
        if at >= 0:
            old = following[at][symbol]
            if longest[at] + 1 < longest[old]:
                copy = len(following)
                following.append(dict(following[old]))
                longest.append(longest[at] + 1)
                suffix.append(suffix[old])
                while at >= 0 and following[at].get(symbol) == old:
                    following[at][symbol] = copy
                    at = suffix[at]
                suffix[old] = copy
                old = copy
            suffix[state] = old
        last = state
    return following


class Parser:
    """Counts the phrases of texts: each phrase is the longest match anywhere in the labelled text.

    The automaton becomes one table in which a missing transition starts the next phrase, so a
    whole batch of texts advances by one byte per lookup.
    """

    def __init__(self, passages: str):
        data, _ = letters(pa.array([passages]))
        symbols = np.unique(data)
        self.code = np.full(257, len(symbols), np.int32)  # bytes not seen, then the end of a text
        self.code[symbols] = np.arange(len(symbols))
        self.code[256] = len(symbols) + 1
        following = suffix_automaton(data.tobytes())
        width = len(symbols) + 2
        root = np.zeros(width, np.int64)
        for symbol, state in following[0].items():
            root[self.code[symbol]] = state * width
        table = np.empty((len(following), width), np.int64)
        table[:] = root * 2 + 1
        for at, row in enumerate(following[1:], 1):
            for symbol, state in row.items():
                table[at, self.code[symbol]] = state * width * 2
        table[:, -1] = np.arange(len(following)) * width * 2
        self.table = table.astype(np.int32 if table.max() < 2**31 else np.int64).ravel()
        self.bits = float(np.log2(max(2, len(data))))

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``blocks``, whose rows are byte positions (256: past the end)."""
        state = np.zeros(blocks.shape[1], self.table.dtype)
        count = np.zeros(blocks.shape[1], np.int32)
        for row in blocks:
            state = self.table.take((state >> 1) + self.code.take(row))
            count += state & 1
        return count


@functools.lru_cache(maxsize=1)
def _parsers(passages: tuple[tuple[str, str], ...]) -> dict[str, Parser]:
    return {lang: Parser(text) for lang, text in passages}


def identify(texts: pa.Array, parsers: dict[str, Parser]) -> tuple[list[str], np.ndarray]:
    """The language and score of every text, parsed whole."""
    names = sorted(parsers)
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    for start, part in pieces(texts):
        data, at = letters(part)
        sizes = np.diff(at)
        n_blocks = -(-sizes // BLOCK)
        doc = np.repeat(np.arange(len(part)), n_blocks)
        if not len(doc) or not names:
            continue
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
        begin = at[doc] + nth * BLOCK
        length = np.minimum(BLOCK, at[doc + 1] - begin)
        order = np.argsort(-length, kind="stable")
        totals = np.zeros((len(names), len(part)))
        for some in np.array_split(order, -(-len(order) // 4096)):
            steps = np.arange(length[some[0]])[:, None]
            where = begin[some] + steps
            blocks = np.where(steps < length[some], data[np.minimum(where, len(data) - 1)], np.int16(256))
            for k, name in enumerate(names):
                totals[k] += np.bincount(doc[some], parsers[name].phrases(blocks), len(part))
        cost = totals * np.array([[parsers[n].bits] for n in names])
        first = cost.argmin(0)
        ranked = np.sort(cost, 0)
        second = ranked[1] if len(names) > 1 else np.full(len(part), np.inf)
        here = slice(start, start + len(part))
        best[here] = first
        score[here] = np.clip(1 - ranked[0] / np.maximum(second, 1e-9), 0, 1)
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    best[~lettered] = -1
    score[best < 0] = 0.0
    return [names[b] if b >= 0 else UNKNOWN for b in best], score


def language_of(text: Column, passages: dict[str, str]) -> Column:
    """A struct (lang, score) for a text column, given labelled passages per language.

    ``lang`` is the language in whose passages the text parses into the fewest phrases, weighted by
    the bits that name a place in them; ties go to the name that sorts first.  ``score`` (0 to 1) is how much
    cheaper it is than the next language.  Null, empty and letterless texts, and every text when
    nothing is labelled, are ``und`` with score 0.  Whole texts are parsed, in blocks.
    """
    small_batches(SparkSession.active())
    model = tuple(sorted(passages.items()))

    @F.arrow_udf("struct<lang: string, score: double>")
    def udf(texts: pa.Array) -> pa.Array:
        names, score = identify(texts.cast(pa.large_string()), _parsers(model))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

    return udf(text)
