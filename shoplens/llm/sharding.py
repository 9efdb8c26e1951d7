"""Shards of equal bytes: a k-d tree over metadata, split at weighted medians."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shoplens.llm.tables import running_total, write_once

BINS = 1024
HEAVY = 256  # groups above this part of a shard are placed first


def place_of(text: Column) -> Column:
    """A number that orders strings by their first six bytes (null: 0)."""
    return F.coalesce(F.conv(F.hex(F.rpad(F.substring(text.cast("binary"), 1, 6), 6, F.lit(b"\0"))), 16, 10).cast("double"), F.lit(0.0))


def _pack(heavy: list, target: float, shards: int) -> tuple[list, list[float]]:
    """Largest first, each to the emptiest shard: (rows with shard, room left per shard)."""
    load = [(0, s) for s in range(shards)]
    placed = []
    for row in sorted(heavy, key=lambda r: (-r["bytes"], r["unit"])):
        used, shard = heapq.heappop(load)
        placed.append((row["unit"], shard))
        heapq.heappush(load, (used + row["bytes"], shard))
    return placed, [max(0.0, target - used) for used, _ in sorted(load, key=lambda x: x[1])]


def _lookup(values: list, at: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), at)


def _end(sums: dict[int, float], left: float) -> tuple[int, float]:
    """The bin in which the first ``left`` bytes end, and how many of them are its own."""
    for k in sorted(sums):
        if sums[k] >= left:
            return k, left
        left -= sums[k]
    return max(sums), sums[max(sums)]


def _split(tree: DataFrame, nodes: list[tuple[int, int, float]], boxes: list[list[tuple[float, float]]]) -> DataFrame:
    """Cut each node (node, right child, left share of its bytes) at the weighted median of its widest dimension.

    Spark sums the bytes in bins between the bounds that ``boxes`` has of each node, then those of the bin
    with the median by a hash.  The client sees at most BINS sums per node and dimension, and
    narrows ``boxes`` to the new nodes.
    """
    n_dims = len(boxes[0])
    lows = [low for box in boxes for low, _ in box]
    widths = [max(high - low, 1e-300) for box in boxes for low, high in box]

    def bin_of(dim: Column, x: Column) -> Column:
        k = F.col("node") * n_dims + dim
        inside = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (x - _lookup(lows, k)) / _lookup(widths, k)))
        return F.least(F.floor(inside * BINS), F.lit(BINS - 1)).cast("int")

    wide = tree.where(F.col("node").isin([node for node, _, _ in nodes]))
    spots = wide.select("node", "bytes", F.posexplode("at").alias("dim", "x")).withColumn("bin", bin_of(F.col("dim"), F.col("x")))
    held: dict[tuple[int, int], dict[int, Row]] = {}
    for r in spots.groupBy("node", "dim", "bin").agg(F.sum("bytes").alias("bytes"), F.min("x").alias("low"), F.max("x").alias("high")).collect():
        held.setdefault((r["node"], r["dim"]), {})[r["bin"]] = r

    dims, edges, rights, ties = [0] * len(boxes), [BINS] * len(boxes), [*range(len(boxes))], [BINS] * len(boxes)
    needs = {}
    for node, right, share in nodes:
        if (node, 0) not in held:
            continue
        box = [(min(r["low"] for r in held[node, d].values()), max(r["high"] for r in held[node, d].values())) for d in range(n_dims)]
        dim = max(range(n_dims), key=lambda d: box[d][1] - box[d][0])
        sums = {k: r["bytes"] for k, r in held[node, dim].items()}
        edge, needs[node] = _end(sums, share * sum(sums.values()))
        dims[node], edges[node], rights[node], border = dim, edge, right, held[node, dim][edge]
        boxes[node], boxes[right] = [*box], [*box]
        boxes[node][dim], boxes[right][dim] = (box[dim][0], border["high"]), (border["low"], box[dim][1])

    dim, edge = _lookup(dims, F.col("node")), _lookup(edges, F.col("node"))
    tie = F.pmod(F.xxhash64("unit", F.lit(len(nodes))), F.lit(BINS)).cast("int")
    marked = tree.withColumn("_bin", bin_of(dim, F.get("at", dim))).withColumn("_edge", edge).withColumn("_tie", tie)
    inside: dict[int, dict[int, float]] = {}
    for r in marked.where("_bin = _edge").groupBy("node", "_tie").agg(F.sum("bytes").alias("bytes")).collect():
        inside.setdefault(r["node"], {})[r["_tie"]] = r["bytes"]
    for node, sums in inside.items():
        last, own = _end(sums, needs[node])
        ties[node] = last + (2 * own > sums[last])
    to_right = (F.col("_bin") > F.col("_edge")) | ((F.col("_bin") == F.col("_edge")) & (F.col("_tie") >= _lookup(ties, F.col("node"))))
    return marked.select("unit", "bytes", "at", F.when(to_right, _lookup(rights, F.col("node"))).otherwise(F.col("node")).alias("node"))


def balanced_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    dims: dict[str, Column] | None = None, overhead: int = 8) -> DataFrame:
    """Deal documents out to ``shards`` shards of near equal bytes, alike documents together.

    One row per document: ``key``, ``size`` (UTF-8 bytes of the text plus ``overhead``; null: none),
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard).  ``dims`` are numeric
    metadata; by default source, language and length.  The tree splits a range of shards in two,
    along the dimension in which its documents spread most (for its whole range), where the
    weighted median falls; ties are cut by a hash.

    Equal texts share a shard, unless they hold more than a shard's part: those are cut into
    pieces.  Groups above 1/256 of a shard are placed first, largest to emptiest, and the tree
    fills the room that they leave; the client sees at most 256 rows per shard.  Nulls in metadata
    count as 0.  Repeated rows are documents of their own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    if dims is None:
        dims = {"source": place_of(F.col("source")), "lang": place_of(F.col("lang")),
                "length": F.log1p(F.coalesce(F.octet_length(text), F.lit(0)))}
    content = F.coalesce(F.col(text), F.lit(""))
    rows = write_once(docs.select(F.col(key).alias("key"), (F.octet_length(content) + overhead).cast("long").alias("size"),
                                  F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(text, content).alias("group"),
                                  F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in dims.values()]).alias("at")), "rows")
    names = range(len(dims))
    whole = rows.agg(F.sum("size").alias("all"), *[F.min(F.col("at")[i]).alias(f"l{i}") for i in names],
                     *[F.max(F.col("at")[i]).alias(f"h{i}") for i in names]).first()
    target = (whole["all"] or 0) / shards
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    cut = groups.where(F.col("bytes") > target).select("group", F.ceil(F.col("bytes") * 8 / F.lit(max(target, 1))).alias("parts"))
    part = F.pmod(F.xxhash64("key", F.lit(5)), F.coalesce("parts", F.lit(1)))
    dealt = rows.join(cut, "group", "left").withColumn("unit", F.xxhash64("group", part)).drop("parts", "group")
    scaled = [((F.min(F.col("at")[i]) - F.lit(whole[f"l{i}"] or 0.0)) / F.lit(max((whole[f"h{i}"] or 0.0) - (whole[f"l{i}"] or 0.0), 1e-300)))
              for i in names]
    units = write_once(dealt.groupBy("unit").agg(F.sum("size").alias("bytes"), F.array(*scaled).alias("at")), "units")
    heavy = F.col("bytes") * HEAVY > target
    placed, room = _pack(units.where(heavy).select("unit", "bytes").collect(), target, shards)

    tree = units.where(~heavy).withColumn("node", F.lit(0))
    ranges, boxes = [(0, shards)], [[(0.0, 1.0)] * len(dims) for _ in range(shards)]
    while any(hi - lo > 1 for lo, hi in ranges):
        middles = [(lo, (lo + hi) // 2, hi) for lo, hi in ranges if hi - lo > 1]
        tree = write_once(_split(tree, [(lo, mid, sum(room[lo:mid]) / max(sum(room[lo:hi]), 1e-9)) for lo, mid, hi in middles], boxes), "tree")
        ranges = [r for r in ranges if r[1] - r[0] == 1] + [r for lo, mid, hi in middles for r in ((lo, mid), (mid, hi))]
    homes = tree.select("unit", F.col("node").alias("shard"))
    if placed:
        homes = homes.union(spark.createDataFrame(placed, "unit long, shard int"))
    sharded = write_once(dealt.drop("at").join(homes, "unit").select("key", "size", "text_crc32", "shard"), "sharded")
    slots = running_total(sharded.withColumn("one", F.lit(1)), ["shard"], ["key", "text_crc32"], "one", "slot")
    return slots.select(F.col("key").alias(key), "size", "text_crc32", "shard", F.col("slot").cast("long"))
