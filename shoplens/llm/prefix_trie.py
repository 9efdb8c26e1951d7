"""The trie of all conversation beginnings: which turns conversations share, and what that saves.

A node is a distinct sequence of first turns.  Its name is the smallest conversation that begins
with it, so (name, depth) is its key.  The trie is built by halving: depths 0 to 2^k are cut in the
middle, the prefixes that reach the cut are named, and the upper trie and the forests below it, all
at once, are cut in the same way.  A turn is touched once per halving, so a conversation of a million
turns needs twenty passes and no task ever holds it.  Totals travel back up the same cuts: what hangs
below a cut is added to the nodes above it, from the smallest halves to the largest.

Only nodes that several conversations share take part; below them every conversation is a chain of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import write_once
from shoplens.operators.ranking import running_sums

IDS_TOGETHER = 4096  # ids that can stand in one row while a node's list of ends is put together


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Every turn's ``conv_id``, ``depth`` (from 1, in order of ``turn``, null first), content hashes and text bytes.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text is empty.  Turns of equal number
    stand in a fixed order of their content, repeated rows are turns of their own, and rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    marks = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.xxhash64(F.lit(seed), role, text).alias(f"h{seed}") for seed in (1, 2)],
        F.octet_length(text).cast("long").alias("n_bytes"))
    ranked = running_sums(marks, ["conv_id"], ["turn", "h1", "h2"])
    return ranked.select("conv_id", (F.col("rank_before") + 1).alias("depth"), "h1", "h2", "n_bytes")


def _shared_names(turns: DataFrame, ids: DataFrame, halvings: int) -> DataFrame:
    """(conv_id, depth, name, n_convs) for every node that more than one conversation passes."""
    root, count = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    names = ids.where(F.lit(count > 1)).select("conv_id", *[F.lit(x).cast("long").alias(name) for name, x in (
        ("depth", 0), ("name", root), ("n_convs", count))])
    for k in reversed(range(halvings)):
        half = 1 << k
        part = F.shiftright(F.col("depth") - 1, k)
        # The turns between an earlier cut and the next one, as one hash: their order is part of each turn's own hash.
        steps = turns.where(part % 2 == 0).groupBy("conv_id", (part * half).alias("depth")).agg(
            F.bit_xor(F.xxhash64("depth", "h1", "h2")).alias("x1"), F.bit_xor(F.xxhash64("h2", "depth", "h1")).alias("x2"),
            F.count(F.lit(1)).alias("n")).where(F.col("n") == half).drop("n")
        reached = names.drop("n_convs").join(steps, ["conv_id", "depth"])
        keys = ["name", "depth", "x1", "x2"]
        # Written first, so that Spark can split the conversations of a very common beginning when they are joined.
        nodes = write_once(reached.groupBy(*keys).agg(F.min("conv_id").alias("_name"), F.count(F.lit(1)).alias("n_convs"))
                           .where("n_convs > 1"), "trie_cuts")
        cut = reached.join(nodes, keys).select("conv_id", (F.col("depth") + half).alias("depth"), F.col("_name").alias("name"), "n_convs")
        names = names.unionByName(write_once(cut, "trie_names"))
    return names


def _ends(members: DataFrame) -> DataFrame:
    """Per node (name, depth): the SHA-256 of its ``conv_id``s, ascending and joined by commas.

    Ids are put together in rows of neighbours; a task then reads a node's rows in order and holds one at a time.
    """
    rows = members.groupBy("name", "depth", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, depth, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (name, depth) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (name, depth), hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, digest.hexdigest())))], schema)

    schema = pa.schema([("name", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    return (rows.repartition("name", "depth").sortWithinPartitions("name", "depth", "part")
            .select("name", "depth", "ids").mapInArrow(work, "name long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over conversations, given as :func:`numbered_turns`.

    ``ids`` (column ``conv_id``, each once) names all conversations where some have no turn at all.  One row per node:
    ``conv_id`` (smallest member) and ``depth``, its key; ``parent_conv_id`` (null for the root); ``n_convs``, members;
    ``n_children``; ``n_leaves``, childless nodes below it or itself; ``saved_tokens``, the bytes of repeated last turns in
    its subtree; ``ends_sha256``, of the ids that end there.  Without conversations there is no node.
    """
    turns = write_once(turns.select("conv_id", "depth", "h1", "h2", "n_bytes"), "trie_turns")
    ids = turns.select("conv_id").distinct() if ids is None else ids.select(F.col("conv_id").cast("long"))
    lengths = write_once(ids.join(turns.groupBy("conv_id").agg(F.max("depth").alias("length")), "conv_id", "left")
                         .select("conv_id", F.coalesce("length", F.lit(0)).alias("length")), "trie_lengths")
    halvings = int(lengths.agg(F.max("length")).first()[0] or 0).bit_length()
    names = _shared_names(turns, lengths.select("conv_id"), halvings)
    # Where each conversation leaves the nodes it shares; from there on it is alone.
    alone = names.groupBy("conv_id").agg(F.max("depth").alias("shared"), F.max_by("name", "depth").alias("last"))
    alone = write_once(lengths.join(alone, "conv_id", "left").select(
        "conv_id", "length", F.coalesce("shared", F.lit(-1)).alias("shared"), "last"), "trie_alone")

    sizes = turns.select("conv_id", "depth", "n_bytes")
    own = names.where("conv_id = name").join(sizes, ["conv_id", "depth"], "left").select(
        "name", "depth", "n_convs", ((F.col("n_convs") - 1) * F.coalesce("n_bytes", F.lit(0))).alias("saved"))
    parents = names.where("conv_id = name").select("conv_id", (F.col("depth") - 1).alias("depth"))
    parents = parents.join(names.select("conv_id", "depth", F.col("name").alias("parent")), ["conv_id", "depth"]).select(
        F.col("conv_id").alias("name"), (F.col("depth") + 1).alias("depth"), "parent")
    single = alone.where("length > shared and shared >= 0").groupBy(F.col("last").alias("name"), F.col("shared").alias("depth")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).alias("leaves"))
    below = parents.groupBy(F.col("parent").alias("name"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n"), F.lit(0).cast("long").alias("leaves"))
    children = single.unionByName(below).groupBy("name", "depth").agg(F.sum("n").alias("n_children"), F.sum("leaves").alias("leaves"))
    nodes = write_once(own.join(parents, ["name", "depth"], "left").join(children, ["name", "depth"], "left").select(
        "name", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(F.col("leaves")).alias("leaves"), "saved"), "trie_nodes")

    totals = nodes.select("name", "depth", "leaves", "saved")
    deepest = int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length()
    for k in range(deepest):
        half = 1 << k
        start = F.col("depth") - F.pmod("depth", F.lit(2 * half))
        cut = totals.where(F.pmod("depth", F.lit(2 * half)) == half).select(
            F.col("name").alias("conv_id"), start.alias("start"), "leaves", "saved")
        above = names.where(F.pmod("depth", F.lit(2 * half)) < half).select("conv_id", start.alias("start"), "name", "depth")
        grafts = above.join(cut, ["conv_id", "start"]).select("name", "depth", "leaves", "saved")
        totals = write_once(totals.unionByName(grafts).groupBy("name", "depth").agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "trie_totals")

    ends = _ends(alone.where("length = shared").select(F.col("last").alias("name"), F.col("length").alias("depth"), "conv_id"))
    shared = nodes.drop("leaves", "saved").join(totals, ["name", "depth"]).join(ends, ["name", "depth"], "left").select(
        F.col("name").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

    first = F.col("shared") + 1
    chains = alone.where(first <= F.col("length")).withColumn("depth", F.explode(F.sequence(first, F.col("length"))))
    last = F.col("depth") == F.col("length")
    zero = F.lit(0).cast("long")
    return shared.unionByName(chains.select(
        "conv_id", "depth", F.when(F.col("depth") == 0, F.lit(None)).when(F.col("depth") == first, F.col("last"))
        .otherwise(F.col("conv_id")).alias("parent_conv_id"), (zero + 1).alias("n_convs"), F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
        (zero + 1).alias("n_leaves"), zero.alias("saved_tokens"),
        F.sha2(F.when(last, F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256")))
