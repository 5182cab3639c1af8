"""Connected components of a graph too large for one machine.

Every round replaces edges by edges to smaller neighbours until each component is a star
around its smallest vertex. Rounds are checkpointed in the shared folder, so a lost executor
costs one round at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.session import cut_lineage

HUB_SHARE = 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges (a, b)`` other than a component's
    smallest, which is its ``component``. Loops, repeats and direction do not matter; edges
    with a null end are ignored."""
    stars = cut_lineage(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _state(stars)
    while state[0]:
        handed = cut_lineage(_to_lowest_of_all(stars, state[0]))
        stars = cut_lineage(_to_lower(handed, 2 * state[0]))
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))


def _to_lowest_of_all(edges: DataFrame, count: int) -> DataFrame:
    """Each vertex hands its larger neighbours to the smallest vertex it knows."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_lowest(both, 2 * count).where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())


def _to_lower(edges: DataFrame, count: int) -> DataFrame:
    """Each vertex hands itself and its smaller neighbours to the smallest of them."""
    handed = (_with_lowest(edges, count).where("v <> low")
              .select(F.col("v").alias("u"), F.col("low").alias("v")))
    return handed.union(edges.groupBy("u").agg(F.min("v").alias("low"))).distinct()


def _with_lowest(edges: DataFrame, count: int) -> DataFrame:
    """``edges (u, v)`` with each ``u``'s smallest neighbour ``low``. A vertex with more than one
    in HUB_SHARE of the ``count`` edges would fill a task of its own. There are fewer than
    HUB_SHARE of these, so they are broadcast and their edges stay where they are."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("degree"))
    is_hub = F.col("degree") > count / HUB_SHARE
    hubs = F.broadcast(lowest.where(is_hub).drop("degree"))
    others = edges.join(hubs, "u", "left_anti").join(lowest.where(~is_hub).drop("degree"), "u")
    return edges.join(hubs, "u").union(others)


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return tuple(row)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same vertices as the pairs ``(a, b)``, one per vertex at most:
    each vertex with the smallest one that it reaches."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[:len(a)], at[len(a):]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, u, low)
        np.minimum.at(new, v, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]
