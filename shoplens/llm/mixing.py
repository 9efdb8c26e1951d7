"""Mixing sources to target weights: fixed-length blocks of words, dealt to output shards at random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import running_total, write_once

WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 24
CHUNK = 4096  # slots that one row makes at a time


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """How many words to take of each source (columns source, source_size): adds ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``total`` times all
    words.  No target passes ``most`` times its source; what is over goes to the others by weight.
    In order of size for weight the first sources are full; the rest share what is left.  One
    row per source passes through one task.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    ranked = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    rest = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(most))
    everything = F.sum("source_size").over(Window.partitionBy()) * F.lit(total)
    full = F.coalesce(F.sum("_cap").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rows = rows.withColumn("_level", (everything - full) / F.sum("_weight").over(rest))
    open_level = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct(
        (F.col("_cap") / F.col("_weight")).alias("at"), F.col("_level").alias("level")))).over(Window.partitionBy())
    return rows.withColumn("_open", open_level["level"]).select(
        "source", "source_size",
        F.coalesce(F.least(F.col("_cap"), F.col("_open") * F.col("_weight")), F.col("_cap")).alias("target"))


def shuffled(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 … size - 1, one per ``key``, evaluated at ``index``.

    In each round a number and its mirror image may change places; a hash of the pair decides, so
    every round, and the whole, is one to one for any size.
    """
    def step(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*key, r), size) - x, size)
        swap = F.xxhash64(*key, r, F.greatest(x, mirror)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), step)


def mixed_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                 weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
                 block: int = 1024, shards: int = 64, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Draw the training mix.  Returns (documents, pieces).

    ``documents``: ``key``, ``source``, ``size`` (words), ``source_size`` and ``target`` for every
    row.  ``pieces``: what the mix takes, as rows (``shard``, ``slot``, ``key``, ``first_word``,
    ``n_words``, ``pass``); a slot's pieces in order are one packed block.

    The documents of a source, in a fixed pseudorandom order, form one run of words that is cut
    into blocks of ``block`` words.  A source gets slots for its target; each goes to an output
    shard at random, so the sources' counts per shard are multinomial.  Slots name blocks through a
    pseudorandom permutation per source and pass: no block comes again before all have been used.
    The last slot is cut to meet the target.  Null and empty texts have no words and no pieces.
    A null source is a source.  Repeated rows count as documents of their own.  Reruns agree.
    """
    sized = write_once(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                                   F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = write_once(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                        weights, total, most), "sources")
    same = sized["source"].eqNullSafe(sources["source"])
    documents = sized.join(sources, same).select(F.col("key").alias(key), sized["source"], "size", "source_size", "target")

    n, wanted = F.ceil(F.col("source_size") / block), F.round("target").cast("long")
    passes = (sources.where("source_size > 0")
              .select("source", "source_size", n.cast("long").alias("n"), wanted.alias("wanted"),
                      F.explode(F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1)).alias("pass"))
              .withColumn("rest", F.least(F.col("source_size"), F.col("wanted") - F.col("pass") * F.col("source_size")))
              .where("rest > 0"))
    passes = passes.withColumn("slots", F.least("n", F.floor(F.col("rest") / block) + 2))
    slots = (passes.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / CHUNK))))
             .repartition("source", "pass", "_chunk")
             .withColumn("nth", F.explode(F.sequence(F.col("_chunk") * CHUNK,
                                                     F.least(F.col("slots"), (F.col("_chunk") + 1) * CHUNK) - 1)))
             .withColumn("block", shuffled(F.col("nth"), F.col("n"), F.lit(seed), F.coalesce("source", F.lit("\0")), F.col("pass"))))
    slots = write_once(slots.select("source", "source_size", "n", "rest", "pass", "nth", "block"), "slots")
    # the source's last block is shorter: slots after it begin that much earlier
    short = slots.where("block = n - 1").select(F.col("source").alias("_s"), F.col("pass").alias("_p"), F.col("nth").alias("_short"))
    before = F.col("nth") * block - F.when(F.col("nth") > F.col("_short"), F.col("n") * block - F.col("source_size")).otherwise(0)
    length = F.least(F.lit(block), F.col("source_size") - F.col("block") * block)
    drawn = (slots.join(short, slots["source"].eqNullSafe(short["_s"]) & (slots["pass"] == short["_p"]), "left")
             .withColumn("take", F.least(length, F.col("rest") - before)).where("take > 0")
             .select(F.col("source").alias("_s"), "pass", F.col("block").alias("_b"), "take",
                     F.pmod(F.xxhash64(F.lit(seed), "source", "pass", "nth"), F.lit(shards)).cast("int").alias("shard"),
                     F.xxhash64(F.lit(seed + 1), "source", "pass", "nth").alias("slot")))

    placed = running_total(sized.where("size > 0"), ["source"], ["key", "size"], "size", "at")
    spread = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block),
                                                             F.floor((F.col("at") + F.col("size") - 1) / block))))
    start = F.greatest("at", F.col("block") * block)
    end = F.least(F.col("at") + F.col("size"), F.col("block") * block + F.col("take"))
    met = F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b"))
    pieces = (spread.join(drawn, met)
              .select("shard", "slot", F.col("key").alias(key), (start - F.col("at")).alias("first_word"),
                      (end - start).alias("n_words"), "pass").where("n_words > 0"))
    return documents, pieces


def piece_texts(docs: DataFrame, pieces: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add each piece's words, joined by blanks, as ``words``."""
    words = docs.select(key, F.regexp_extract_all(F.col(text), F.lit(f"({WORD})")).alias("_words"))
    part = F.slice("_words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int"))
    return pieces.join(words, key).withColumn("words", F.array_join(part, " ")).drop("_words")


def taken_words(documents: DataFrame, pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """``documents`` with ``taken``: the words that the mix takes of each, repeats counted.  Rows that repeat
    a key share its words by their sizes; a null key is a key."""
    taken = pieces.groupBy(F.col(key).alias("_key")).agg(F.sum("n_words").alias("_taken"))
    rows = documents.groupBy(F.col(key).alias("_same")).agg(F.sum("size").alias("_all"))
    each = rows.join(taken, F.col("_same").eqNullSafe(F.col("_key")))
    share = F.round(F.col("_taken") * F.col("size") / F.col("_all")).cast("long")
    return (documents.join(each, documents[key].eqNullSafe(each["_key"]), "left")
            .withColumn("taken", F.coalesce(share, F.lit(0).cast("long"))).drop("_key", "_same", "_taken", "_all"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as the mix takes its first word.

    Documents of sources below their size are thinned out, those of sources above it repeat.
    """
    _, pieces = mixed_pieces(docs, key, **options)
    often = pieces.where("first_word = 0").groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_often"))
    rows = docs.groupBy(F.col(key).alias("_same")).agg(F.count("*").alias("_rows"))
    each = F.greatest(F.lit(1), F.round(F.col("_often") / F.col("_rows")).cast("int"))
    times = often.join(rows, F.col("_same").eqNullSafe(F.col("_key"))).select("_key", F.sequence(F.lit(1), each).alias("_each"))
    return docs.join(times, docs[key].eqNullSafe(times["_key"])).select(
        *[docs[c] for c in docs.columns], F.explode("_each").alias("_nth")).drop("_nth")
