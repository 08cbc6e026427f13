"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are dealt over shards by hash. Each shard's graph is stored as one row of flat
neighbour arrays; queries walk the graphs of all shards in blocks, and their results are
merged. Equal vectors are one node that stands for the smallest ids among them, so any
number of copies costs no more than one and ties still come out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Vectors per graph, and queries that walk it together.
SHARD_VECTORS, QUERY_BLOCK = 8192, 1024
#: Links per node, nodes from which they are chosen, and nodes kept while searching.
LINKS, CHOICE, BEAM = 24, 64, 96
#: Each level of a graph holds one in so many nodes of the level below.
LEVEL_SHARE = 16


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _linked(units: np.ndarray) -> np.ndarray:
    """For each node, up to LINKS others: near ones, but none nearer to a chosen one than to the node."""
    n, choice = len(units), min(CHOICE, len(units) - 1)
    links = np.full((n, LINKS), -1, np.int32)
    for start in range(0, n if choice > 0 else 0, 1024):
        own = np.arange(start, min(start + 1024, n))
        nearness = units[own] @ units.T
        nearness[np.arange(len(own)), own] = -2
        near = np.argpartition(-nearness, choice - 1, axis=1)[:, :choice]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(nearness, near, 1), axis=1), 1)
        to_node = np.take_along_axis(nearness, near, 1)
        closest = np.full(near.shape, -2, np.float32)  # to any chosen node so far
        filled = np.zeros(len(own), np.int64)
        between = np.einsum("qid,qjd->qij", units[near], units[near])
        for k in range(choice):
            chosen = np.flatnonzero((closest[:, k] < to_node[:, k]) & (filled < LINKS))
            links[own[chosen], filled[chosen]] = near[chosen, k]
            filled[chosen] += 1
            closest[chosen] = np.maximum(closest[chosen], between[chosen, k])
        for k in range(choice):  # fill what is left with the nearest
            spare = np.flatnonzero((filled < LINKS) & ~(links[own] == near[:, k: k + 1]).any(axis=1))
            links[own[spare], filled[spare]] = near[spare, k]
            filled[spare] += 1
    return links


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of all levels, from the one with all nodes up. Level k holds the first nodes only."""
    units, levels = _unit(vectors), []
    n = len(units)
    while n:
        levels.append(_linked(units[:n]))
        n //= LEVEL_SHARE
    return levels


def search_graph(units: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """For each query (unit vectors), the nodes found nearest, best first; -1 where there are fewer."""
    rows = np.arange(len(queries))[:, None]
    found = np.zeros((len(queries), 1), np.int64)
    for depth, links in reversed(list(enumerate(levels))):
        width = min(beam if depth == 0 else 8, len(links))
        seen = np.zeros((len(queries), len(links) + 1), bool)
        seen[:, -1] = True
        seen[rows, found] = True
        nearness = np.einsum("qd,qkd->qk", queries, units[found])
        expanded = np.zeros(found.shape, bool)
        while True:
            waiting = np.where(expanded, -3, nearness)
            best = waiting.argmax(axis=1)
            active = np.flatnonzero(waiting[rows[:, 0], best] > -2)
            if not len(active):
                break
            expanded[active, best[active]] = True
            new = links[found[active, best[active]]]
            fresh = ~seen[active[:, None], new]
            seen[active[:, None], new] = True
            near = np.where(fresh, np.einsum("qd,qkd->qk", queries[active], units[new]), -2)
            pool = np.full((len(queries), new.shape[1]), -2, np.float32)
            ids = np.full(pool.shape, -1, np.int64)
            pool[active], ids[active] = near, np.where(fresh, new, -1)
            nearness, found = np.hstack([nearness, pool]), np.hstack([found, ids])
            expanded = np.hstack([expanded, ids < 0])
            order = np.argsort(-nearness, axis=1, kind="stable")[:, :width]
            nearness, found, expanded = (np.take_along_axis(x, order, 1) for x in (nearness, found, expanded))
        found = np.where(found < 0, found[:, :1], found)
        if depth:
            found = found[:, :1]
    return np.where(nearness > -2, found, -1)


def _matrix(packed: pa.Array, width: int) -> np.ndarray:
    return np.asarray(packed.flatten(), np.float64).reshape(-1, width)


def _graphs(key: tuple, group: pa.Table) -> pa.Table:
    """One row for a shard: its vectors, the ids that each stands for, and its graph."""
    width = key[0].as_py()
    vectors = _matrix(group.column("embedding").combine_chunks(), width)
    levels = build_graph(vectors)
    return pa.table({
        "width": pa.array([width], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int64()),
        "ids": pa.array([group.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
        "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "links": pa.array([[level.tobytes() for level in levels]], pa.list_(pa.binary()))})


def build_index(vectors: DataFrame, keep: int) -> DataFrame:
    """The stored graphs of all vectors (vec_id, embedding); `keep` ids are held per distinct vector.

    Null or zero vectors, and those with null or non-finite components, are left out, as are
    null ids. Vectors of different lengths get graphs of their own.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = vectors.withColumn("place", F.row_number().over(same)).where(F.col("place") <= keep) \
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = materialize(distinct.select("embedding", "ids", F.size("embedding").alias("width")), "distinct-vectors")
    shards = max(1, -(-distinct.count() // SHARD_VECTORS))
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
    return materialize(dealt.groupBy("width", "shard").applyInArrow(
        _graphs, "width int, shard long, ids array<array<long>>, vectors binary, links array<binary>"), "graphs")


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct rows (vec_id, embedding) whose cosine with others is defined, as doubles."""
    embedding = F.col("embedding").cast("array<double>")
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) \
        & F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", embedding.alias("embedding")).where(F.col("vec_id").isNotNull() & fine).distinct()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The `k` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query never finds its own id. `score` is the
    cosine in double precision; ties go to the smaller vec_id. See `build_index` for what
    takes no part.
    """
    graphs = build_index(usable(vectors), k + 1)
    asked = usable(queries).select("vec_id", "embedding", F.size("embedding").alias("width"))
    blocks = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, asked.count() // QUERY_BLOCK)))) \
        .groupBy("width", "block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                width, ids, vectors, links, asked = (batch.column(c)[row] for c in ("width", "ids", "vectors", "links", "asked"))
                own = np.frombuffer(vectors.as_py(), np.float64).reshape(-1, width.as_py())
                levels = [np.frombuffer(level, np.int32).reshape(-1, LINKS) for level in links.as_py()]
                query_ids = asked.values.field("vec_id")
                vectors_asked = _matrix(asked.values.field("embedding"), width.as_py())
                found = search_graph(_unit(own), levels, _unit(vectors_asked))[:, :k + 1]
                query, place = np.nonzero(found >= 0)
                node = found[query, place]
                a, b = vectors_asked[query], own[node]
                score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [query_ids.take(pa.array(query)), ids.values.take(pa.array(node)), pa.array(score)],
                    names=["query_id", "ids", "score"])

    found = graphs.join(blocks, "width").mapInArrow(search, "query_id long, ids array<long>, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id != vec_id") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
