"""Exact nearest neighbours by inner product, with a distributed M-tree.

Vectors get one more component that makes all of them equally long, so that the largest inner
product is the smallest distance. The tree's upper nodes are pivots with covering radii. Below each
lie pages of vectors with a centre, a radius, and stored distances to what stands above: the triangle
inequality rules out most pages and vectors without computing their distance.

Every query first searches the node nearest to it. With the k-th score found there, it visits only
nodes that can hold something better.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scarcity.llm.vectors import matrices, usable
from scarcity.session import cut_lineage

NODE_ROWS = 4096
PAGE_ROWS = 64
MOST_PIVOTS = 1024
QUERY_ROWS = 10_000
#: Vectors with a greater squared length are searched apart, so that the others keep close bounds. The
#: product of two vectors up to here is exact in double precision.
MOST_SQUARED = 2.0 ** 52
LONGEST_LONG = 2 ** 63 - 1
RESULT = "query_id long, vec_id long, score long"


def scaled(vector: Column, factor: int = 1024) -> Column:
    """Components as whole numbers, ``floor(factor * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double"))


def top_k(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """For each row that satisfies ``queries``, the ``k`` other rows with the highest inner product
    of their :func:`scaled` vectors: ``query_id, rank, vec_id, score``, ties to the smaller key.

    Vectors that are null, empty, or hold a null or a non-finite number take no part. Only vectors
    of equal length are compared. Rows that share a key are never each other's result. Scores are exact;
    those beyond the range of a long count as its ends."""
    rows = (vectors.where(usable(F.col(vector)))
            .select(F.col(key).alias("id"), queries.alias("asks"), scaled(F.col(vector)).alias("vector"))
            .withColumns({"length": F.size("vector"),
                          "squared": F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)})
            .withColumn("large", F.col("squared") > MOST_SQUARED))
    rows = cut_lineage(rows)
    spaces = rows.groupBy("length", "large").agg(F.count("*").alias("rows"), F.max("squared").alias("most")).collect()
    found = []
    for s in spaces:
        same = rows.where(F.col("length") == s["length"])
        found.append(_search(same.where(F.col("large") == s["large"]), same.where("asks"), s["rows"], s["most"], k))
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return _best(every, k).select("query_id", "rank", "vec_id", "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    by = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= k)


def _search(rows: DataFrame, asking: DataFrame, count: int, most: float, k: int) -> DataFrame:
    wanted = min(-(-count // NODE_ROWS), MOST_PIVOTS)
    pivots = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").collect()])
    spark = rows.sparkSession
    tree = spark.sparkContext.broadcast((_lift(pivots, most), most))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above, squared = tree.value
        for batch in batches:
            away = _distances(_lift(next(matrices(batch["vector"]))[1], squared), above) if batch.num_rows else np.empty((0, 1))
            near = away.argmin(axis=1) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.array(near.astype(np.int32)), pa.array(away[np.arange(len(near)), near])],
                ["id", "vector", "pivot", "away"])

    placed = cut_lineage(rows.select("id", "vector").mapInArrow(place, "id long, vector array<double>, pivot int, away double"))
    # A node with many rows, such as copies of one vector, is dealt into parts.
    sizes = placed.groupBy("pivot").agg(F.count("*").alias("size"), F.max("away").alias("radius"))
    nodes = {r["pivot"]: (-(-r["size"] // NODE_ROWS), r["radius"]) for r in sizes.collect()}
    parts = F.element_at(F.create_map(*[F.lit(x) for p, (n, _) in nodes.items() for x in (p, n)]), F.col("pivot"))
    pages = cut_lineage(
        placed.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .groupBy("pivot", "part").applyInArrow(
            lambda key, node: _pages(key, node, *tree.value),
            "pivot int, part int, centre binary, radius double, away double, ids binary, vectors binary, aways binary"))

    asked = cut_lineage(asking.select(F.col("id").alias("query_id"), "vector").distinct())
    blocks = -(-asked.count() // QUERY_ROWS)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(max(blocks, 1))).cast("int"))
    radii = spark.sparkContext.broadcast({p: r for p, (_, r) in nodes.items()})

    def visit(routes: DataFrame) -> DataFrame:
        dealt = routes.withColumn("part", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
        copied = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
        by = ["pivot", "part", "block"]
        return copied.groupBy(*by).cogroup(dealt.groupBy(*by)).applyInArrow(
            lambda node, queries: _visit(node, queries, *tree.value, k), RESULT)

    def route(nearest: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            above, squared = tree.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                asks = next(matrices(batch["vector"]))[1]
                away = _distances(np.pad(asks, ((0, 0), (0, 1))), above)
                first = away.argmin(axis=1)
                go = np.zeros(away.shape, bool)
                go[np.arange(len(go)), first] = True
                kth = np.full(len(go), -np.inf)
                if not nearest:
                    kth = batch["kth"].to_numpy(zero_copy_only=False).astype(float)
                    reach = _reach(asks, kth, squared)
                    around = np.array([radii.value.get(p, -np.inf) for p in range(len(above))])
                    go = ~go & (away - around <= reach[:, None])
                query, pivot = np.nonzero(go)
                yield pa.RecordBatch.from_arrays(
                    [batch["query_id"].take(pa.array(query)), batch["vector"].take(pa.array(query)),
                     batch["block"].take(pa.array(query)), pa.array(pivot.astype(np.int32)), pa.array(kth[query])],
                    ["query_id", "vector", "block", "pivot", "kth"])
        return run

    schema = "query_id long, vector array<double>, block int, pivot int, kth double"
    first = cut_lineage(_best(visit(asked.mapInArrow(route(True), schema)), k))
    kth = first.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("kth"))
    bounded = asked.join(kth, "query_id", "left").fillna(float("-inf"), ["kth"])
    return first.drop("rank").union(visit(bounded.mapInArrow(route(False), schema)))


def _lift(vectors: np.ndarray, most: float) -> np.ndarray:
    """Vectors with one more component that gives all the squared length ``most``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(most - (vectors ** 2).sum(axis=1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squared, 0))


def _reach(asks: np.ndarray, kth: np.ndarray, most: float) -> np.ndarray:
    """How far from a query a vector may lie that scores ``kth`` or more, with room for rounding."""
    squared = (asks ** 2).sum(axis=-1) + most - 2 * kth
    return np.sqrt(np.maximum(squared, 0)) + 1e-3 * np.sqrt(1 + most)


def _products(vectors: np.ndarray, ask: np.ndarray, most: float) -> np.ndarray:
    """Inner products of whole numbers as longs."""
    if (ask ** 2).sum() * most <= MOST_SQUARED ** 2:
        return (vectors @ ask).astype(np.int64)
    whole = list(map(int, ask))
    exact = (sum(int(x) * y for x, y in zip(v, whole)) for v in vectors)
    return np.array([max(-LONGEST_LONG, min(s, LONGEST_LONG)) for s in exact], np.int64)


def _pages(key: tuple, node: pa.Table, above: np.ndarray, most: float) -> pa.Table:
    """Cut one node's vectors into pages around centres chosen among them."""
    pivot, part = (k.as_py() for k in key)
    order = np.argsort(node["id"].to_numpy(), kind="stable")
    ids, aways = node["id"].to_numpy()[order], node["away"].to_numpy()[order]
    plain = next(matrices(node["vector"].combine_chunks()))[1][order]
    lifted = _lift(plain, most)
    centres = lifted[np.linspace(0, len(ids) - 1, -(-len(ids) // PAGE_ROWS)).astype(int)]
    near = _distances(lifted, centres).argmin(axis=1)
    out = []
    for c in np.unique(near):
        members = np.flatnonzero(near == c)
        for at in range(0, len(members), 4 * PAGE_ROWS):
            rows = members[at:at + 4 * PAGE_ROWS]
            from_centre = _distances(lifted[rows], centres[c:c + 1])[:, 0]
            out.append((pivot, part, centres[c].tobytes(), from_centre.max(),
                        _distances(centres[c:c + 1], above[pivot:pivot + 1])[0, 0],
                        ids[rows].tobytes(), plain[rows].tobytes(), from_centre.tobytes()))
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.float64(), pa.float64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                    ["pivot", "part", "centre", "radius", "away", "ids", "vectors", "aways"])


def _visit(node: pa.Table, queries: pa.Table, above: np.ndarray, most: float, k: int) -> pa.Table:
    """Best-first search of one node for each query sent to it."""
    found = []
    if node.num_rows and queries.num_rows:
        length = above.shape[1] - 1
        room = 1e-3 * np.sqrt(1 + most)
        pivot = above[node["pivot"][0].as_py()][None]
        centres = np.frombuffer(b"".join(node["centre"].to_pylist())).reshape(-1, length + 1)
        radii, aways = node["radius"].to_numpy(), node["away"].to_numpy()
        pages = [(np.frombuffer(i, np.int64), np.frombuffer(v).reshape(-1, length), np.frombuffer(a))
                 for i, v, a in zip(*(node[c].to_pylist() for c in ("ids", "vectors", "aways")))]
        asks = next(matrices(queries["vector"].combine_chunks()))[1]
        for name, ask, kth in zip(queries["query_id"].to_pylist(), asks, queries["kth"].to_pylist()):
            lifted = np.append(ask, 0.0)[None]
            reach = _reach(ask, kth, most)
            # The stored distance to the pivot rules pages out before their own is computed.
            open_pages = np.flatnonzero(np.abs(_distances(lifted, pivot)[0, 0] - aways) - radii <= reach + room)
            centre_away = _distances(lifted, centres[open_pages])[0]
            least = centre_away - radii[open_pages]
            ids = scores = np.empty(0, np.int64)
            for at in np.argsort(least):
                if least[at] > reach + room:
                    break
                members, vectors, from_centre = pages[open_pages[at]]
                near = np.flatnonzero((np.abs(centre_away[at] - from_centre) <= reach + room) & (members != name))
                ids = np.concatenate([ids, members[near]])
                scores = np.concatenate([scores, _products(vectors[near], ask, most)])
                if len(ids) > k:
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    reach = _reach(ask, max(kth, float(scores.min())), most)
            found.append((np.full(len(ids), name), ids, scores))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
