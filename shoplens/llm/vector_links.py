"""Near-equal vectors: product quantisation over inverted lists, then the exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import components, write_once

SAMPLE = 20_000  # vectors that the centres are fitted on, at most about this many
CODES = 256  # centres per subspace
ASKING = 4096  # vectors of a block that is searched for at once
HELD = 16  # such blocks whose codes a task searches through at once
ROUNDING = 2e-3  # more than half-precision queries and single-precision sums can be off


def centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres (Lloyd), from a fixed random start."""
    k = min(k, len(points))
    found = points[np.random.default_rng(3).choice(len(points), k, replace=False)].copy()
    for _ in range(rounds):
        home = nearest(points, found)
        order = np.argsort(home, kind="stable")
        used, start = np.unique(home[order], return_index=True)
        found[used] = np.add.reduceat(points[order], start) / np.diff(np.append(start, len(points)))[:, None]
    return found


def nearest(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.concatenate([((found**2).sum(1) - 2 * part @ found.T).argmin(1)
                           for part in np.array_split(points, len(points) // 4096 + 1)])


class Quantiser:
    """Coarse centres, and per subspace the centres of what they leave."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.coarse = centres(sample, lists)
        rest = sample - self.coarse[nearest(sample, self.coarse)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(8, sample.shape[1]))
        self.fine = [centres(rest[:, p], CODES) for p in self.parts]

    def encode(self, units: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each unit vector's list, its codes, and the least product with its decoded form that a unit vector of
        at least that cosine can have."""
        home = nearest(units, self.coarse)
        rest = units - self.coarse[home]
        codes = np.stack([nearest(rest[:, p], f) for p, f in zip(self.parts, self.fine)], 1).astype(np.uint8)
        decoded = self.coarse[home]
        for k, (p, f) in enumerate(zip(self.parts, self.fine)):
            decoded[:, p] += f[codes[:, k]]
        along, norm = (units * decoded).sum(1), (decoded**2).sum(1)
        # a neighbour turns away from the vector by the angle of the cosine at most, at worst straight away from the decoded form
        least = cosine * along - math.sqrt(max(0.0, 1 - cosine**2)) * np.sqrt(np.maximum(norm - along**2, 0))
        return home, codes, np.where(along > 0, least, -np.sqrt(norm))

    def probes(self, units: np.ndarray, radius: float) -> np.ndarray:
        """Which lists can hold a vector within ``radius``: those whose border with the vector's own list is
        no further away.  No neighbour is lost."""
        away = (self.coarse**2).sum(1) - 2 * units @ self.coarse.T
        home = away.argmin(1)
        norms = (self.coarse**2).sum(1)
        between = np.sqrt(np.maximum(norms[:, None] + norms - 2 * self.coarse @ self.coarse.T, 0))
        excess = away - away[np.arange(len(units)), home][:, None]
        return excess <= 2 * radius * between[home] + ROUNDING

    def products(self, queries: np.ndarray, home: np.ndarray, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Products of coded vectors with queries by table lookup: (first coded vector, coded vectors by queries)."""
        coarse = (self.coarse @ queries.T).astype(np.float32)
        tables = [(f @ queries[:, p].T).astype(np.float32) for p, f in zip(self.parts, self.fine)]
        for start in range(0, len(home), 2048):
            total = coarse[home[start:start + 2048]]
            for k, table in enumerate(tables):
                total += table[codes[start:start + 2048, k]]
            yield start, total


def _units(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of number lists of one length as unit vectors in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(1)[:, None]  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows**2).sum(1))[:, None]


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of links (a, b), and the smallest node that each reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return nodes, nodes[root]


def _candidates(quantiser: Quantiser, cosine: float):
    """Of a block of queries and some coded vectors, those that may have a neighbour on the other side."""
    radius = math.sqrt(2 - 2 * cosine)

    def work(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        asking, held = rows.filter(pa.array(asks)), rows.filter(pa.array(~asks))
        if asking.num_rows and held.num_rows:  # rows of one list together: then few lists are in reach at once
            asking, held = asking.sort_by("list"), held.sort_by("list")
            queries, codes = _matrix(asking["data"], np.float16).astype(np.float64), _matrix(held["data"], np.uint8)
            home, least, ids = held["list"].to_numpy(), held["least"].to_numpy() - np.float32(ROUNDING), held["id"].to_numpy()
            later, query_ids = held["block"].to_numpy() > asking["block"][0].as_py(), asking["id"].to_numpy()
            used, wanted = np.zeros(len(ids), bool), np.zeros(len(query_ids), bool)
            for first in range(0, len(queries), 256):
                some = queries[first:first + 256]
                reach = np.flatnonzero(quantiser.probes(some, radius).any(0)[home])
                for start, total in quantiser.products(some, home[reach], codes[reach]):
                    x, q = np.nonzero(total >= least[reach[start:start + 2048], None])
                    x, q = reach[start + x], first + q
                    once = later[x] | (ids[x] > query_ids[q])  # within one block, every pair meets twice
                    used[x[once]] = wanted[q[once]] = True
            rows = pa.concat_tables([asking.filter(pa.array(wanted)), held.filter(pa.array(used))])
        else:
            rows = rows.slice(0, 0)
        return rows.select(["asked", "held", "asks", "block", "id"])

    return work


def _links(cosine: float):
    """Exact links between the queries and the other vectors of a unit: per vector, how many, and the smallest that it reaches."""
    def work(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        units, ids, weights, block = _units(rows["v"]), rows["id"].to_numpy(), rows["weight"].to_numpy(), rows["block"].to_numpy()
        asking, held = np.flatnonzero(asks), np.flatnonzero(~asks)
        links, edges = np.zeros(len(ids)), []
        step = max(1, (1 << 21) // max(1, len(held)))
        for start in range(0, len(asking), step):
            some = asking[start:start + step]
            near = units[some] @ units[held].T >= cosine
            near &= (block[held] > block[some][:, None]) | (ids[held] > ids[some][:, None])
            q, x = np.nonzero(near)
            links[some] += np.bincount(q, weights[held[x]], len(some))
            links[held] += np.bincount(x, weights[some[q]], len(held))
            # as few edges as connect the same vectors: each to its first query, and queries that share one
            first = near.argmax(0)
            linked = np.unique(x)
            together = np.zeros((len(some), len(some)), bool)
            together[q, first[x]] = True
            a, b = np.nonzero(together)
            edges += [np.stack([ids[held[linked]], ids[some[first[linked]]]]), np.stack([ids[some[a]], ids[some[b]]])]
        a, b = np.concatenate(edges, 1) if edges else np.zeros((2, 0), np.int64)
        nodes, roots = _smallest_linked(a, b)
        totals = np.bincount(np.searchsorted(nodes, ids[links > 0]), links[links > 0], len(nodes)).astype(np.int64)
        return pa.table({"id": nodes.astype(np.int64), "links": totals, "root": roots.astype(np.int64)})

    return work


def linked_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", cosine: float = 0.9,
                   asking: int = ASKING) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine`` (above 0; computed in double precision).

    One row per row of ``vectors``: ``key``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest key reachable over links) and ``kept`` (it is that key).  Vectors that
    are null, zero or hold null or non-finite components link with nothing.  All vectors must have
    one length.  Repeated vectors are searched for once and counted as often as they stand; a null
    key is left out.  ``vectors`` is read twice: pass a written table.

    The quantiser is fitted on a sample of at most about 20,000 vectors; every vector is indexed.
    Vectors are dealt into blocks of about ``asking``.  Each block is searched for once among the codes of its own and all
    later blocks, 16 blocks to a task; lists that cannot hold a neighbour are passed over.  A coded vector is set aside only if
    no neighbour could score as low, so the links found are complete.  Whole vectors are fetched only for what is left.
    """
    spark = vectors.sparkSession
    sound = F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(embedding, lambda x: x != 0), F.lit(False))
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.when(sound, F.col(embedding)).alias("v"))
    distinct = write_once(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("weight")),
                          "distinct_vectors")
    n = distinct.count()
    if not n:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    part = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1_000_003)) < min(1.0, SAMPLE / n) * 1_000_003
    sample = distinct.where(part).select("v").toArrow()["v"]
    quantiser = Quantiser(_units(sample if len(sample) else distinct.limit(1).toArrow()["v"]), int(min(1024, max(1, n // 400))))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column(0))
                home, codes, least = quantiser.encode(units, cosine)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), pa.array(home.astype(np.int32)), pa.array([x.tobytes() for x in codes], pa.binary()),
                     pa.array(least.astype(np.float32)), pa.array([x.tobytes() for x in units.astype(np.float16)], pa.binary())],
                    ["id", "list", "codes", "least", "query"])

    blocks = -(-n // asking)
    last = (blocks - 1) // HELD
    indexed = write_once(distinct.select("v", "id").mapInArrow(index, "id long, list int, codes binary, least float, query binary"), "codes")
    indexed = indexed.withColumn("block", F.pmod(F.xxhash64("id", F.lit(9)), F.lit(blocks)).cast("int"))
    home = F.floor(F.col("block") / HELD).cast("int")
    columns = ["asked", "held", "asks", "block", "id", "list", "data", "least"]
    queries = indexed.select("*", F.col("block").alias("asked"), F.explode(F.sequence(home, F.lit(last))).alias("held"),
                             F.lit(True).alias("asks"), F.col("query").alias("data")).select(columns)
    coded = indexed.select("*", home.alias("held"), F.explode(F.sequence(F.lit(0), "block")).alias("asked"),
                           F.lit(False).alias("asks"), F.col("codes").alias("data")).select(columns)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(10_000, blocks * (last + 2) // 2))
    near = write_once(queries.union(coded).repartition(tasks, "asked", "held").groupBy("asked", "held").applyInArrow(
        _candidates(quantiser, cosine), "asked int, held int, asks boolean, block int, id long"), "near_vectors")
    found = write_once(near.join(distinct, "id").groupBy("asked", "held").applyInArrow(
        _links(cosine), "id long, links long, root long"), "vector_links")
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector_components")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left")
               .select("v", F.coalesce("component", "id").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    return rows.join(classes, "v", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
