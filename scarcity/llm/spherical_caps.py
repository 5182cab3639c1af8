"""Near-duplicate vectors by spherical caps.

Each of many filter directions stands for the cap of vectors around it. The directions form a
product code: a vector is turned at random and cut into two halves, every direction joins a code
word for each half, and so the directions that a vector exceeds can be listed without looking at all
of them. Vectors that are close share caps. The number of directions follows the number of vectors,
so that a cap holds about as many in a large table as in a small one.

Only ids and signs of random projections travel to the caps. Vectors whose signs are alike there form
groups, usually few or none per vector, and only in these are whole vectors compared. With several
independent turns, about 99.7 % of the pairs of 64 components with a cosine of exactly 0.95 are
found, and nearly all closer ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.llm.buckets import blocks, pair_blocks
from scarcity.llm.components import connected_components, spanning_links
from scarcity.llm.vectors import matrices, usable
from scarcity.session import cut_lineage

TURNS = 8
CAPS_PER_TURN = 5
ROWS_PER_CAP = 8
LEAST_WORDS = 32
SIGNS = 128
BLOCK_ROWS = 1024
MOST_BROADCAST = 100_000


class CapCode:
    """The directions of one turn for vectors of one length, the same in every task."""

    def __init__(self, length: int, turn: int, words: int):
        chance = np.random.default_rng([length, turn])
        self.turn = np.linalg.qr(chance.normal(size=(length, length)))[0]
        self.cut = length // 2
        self.words = [self._units(chance, words, self.cut), self._units(chance, words, length - self.cut)]
        self.least = self._least(self._units(chance, 128, length))

    @staticmethod
    def _units(chance: np.random.Generator, count: int, length: int) -> np.ndarray:
        rows = chance.normal(size=(count, length))
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def _scores(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = units @ self.turn
        return turned[:, :self.cut] @ self.words[0].T, turned[:, self.cut:] @ self.words[1].T

    def _least(self, units: np.ndarray) -> float:
        """The score from which a vector lies in CAPS_PER_TURN caps on average."""
        one, two = self._scores(units)
        two.sort(axis=1)
        low, high = -2.0, 2.0
        for _ in range(20):
            middle = (low + high) / 2
            below = sum(np.searchsorted(second, middle - first).sum() for first, second in zip(one, two))
            if one.size * two.shape[1] - below > CAPS_PER_TURN * len(units):
                low = middle
            else:
                high = middle
        return high

    def caps(self, units: np.ndarray) -> list[np.ndarray]:
        """The caps of each unit vector, from the words of either half that the best of the other
        can complete."""
        out = []
        for first, second in zip(*self._scores(units)):
            a = np.flatnonzero(first >= self.least - second.max())
            b = np.flatnonzero(second >= self.least - first.max())
            i, j = np.nonzero(first[a][:, None] + second[b] >= self.least)
            out.append(a[i] * len(second) + b[j])
        return out


@lru_cache(maxsize=4)
def _codes(length: int, words: int) -> list[CapCode]:
    return [CapCode(length, turn, words) for turn in range(TURNS)]


def words_for(vectors: int) -> int:
    """Code words per half at which a cap holds about ROWS_PER_CAP of so many vectors."""
    return max(LEAST_WORDS, math.ceil(math.sqrt(vectors * CAPS_PER_TURN / ROWS_PER_CAP)))


def caps(units: np.ndarray, words: int) -> list[np.ndarray]:
    """All caps of each unit vector, over all turns."""
    units = np.pad(units, ((0, 0), (0, max(4 - units.shape[1], 0))))  # halves of one component have two directions only
    by_turn = [code.caps(units) for code in _codes(units.shape[1], words)]
    return [np.concatenate([c + turn * words * words for turn, c in enumerate(each)]) for each in zip(*by_turn)]


def signs(units: np.ndarray) -> np.ndarray:
    """On which side of SIGNS random planes each vector lies, as rows of 64-bit integers."""
    planes = np.random.default_rng(units.shape[1]).normal(size=(units.shape[1], SIGNS))
    return np.packbits(units @ planes > 0, axis=1).view(np.int64)


def most_signs_apart(cosine: float) -> int:
    """Signs in which vectors of this cosine differ at most, but for about one pair in 10,000."""
    share = math.acos(max(min(cosine, 1.0), -1.0)) / math.pi
    return math.ceil(SIGNS * share + 4.5 * math.sqrt(SIGNS * share * (1 - share)))


def unit_vectors(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``n_links`` (others with at least this cosine that
    were found), ``component_id`` (the smallest key reachable over links) and ``kept`` (whether it is
    the row's own).

    Vectors that are null, empty, zero or hold a null or a non-finite number link with nothing, nor
    do rows with a null key or vectors of different length. Equal vectors are compared once and all
    counted. Different vectors with one key share their links."""
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    fit = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    known = rows.where(fit).withColumn("digest", F.unhex(F.md5(F.col("vector").cast("string").cast("binary"))))
    distinct = cut_lineage(known.groupBy("digest").agg(
        F.min("id").alias("id"), F.first("vector").alias("vector"), F.count("*").alias("copies")))
    groups = _alike(distinct, cosine)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in blocks(batches):
            for begin, end in zip(starts[:-1], starts[1:]):
                block = table.slice(begin, end - begin).combine_chunks()
                for at, values in matrices(block["vector"].combine_chunks()):
                    yield from _compare(block.take(pa.array(at)), unit_vectors(values), cosine)

    members = (distinct.drop("digest").join(groups.groupBy("id").agg(F.collect_set("group").alias("groups")), "id")
               .withColumn("bucket", F.explode("groups")))
    found = cut_lineage(_in_blocks(members, groups.select(F.col("group").alias("bucket")))
                        .mapInArrow(compare, "id long, other long, links long"))
    links = found.where("other IS NULL").groupBy("id").agg(F.sum("links").alias("links"))
    stars = connected_components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = (distinct.select("digest", "id", "copies").join(links, "id", "left").join(stars, "id", "left")
               .select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = known.select("digest", "id").join(classes, "digest").select("id", "n_links", "component_id")
    alone = rows.where(~fit).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(key), "n_links", "component_id",
                                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _alike(distinct: DataFrame, cosine: float) -> DataFrame:
    """``(id, group)``: vectors that share a cap and are alike in their signs share a group."""
    words, most = words_for(distinct.count()), most_signs_apart(cosine)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, values in matrices(batch["vector"]):
                units = unit_vectors(values)
                one, two = signs(units).T
                first = values.shape[1] * TURNS * words * words
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(at)), pa.array(one), pa.array(two),
                     pa.array([first + c for c in caps(units, words)], pa.list_(pa.int64()))], ["id", "one", "two", "caps"])

    def group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in blocks(batches):
            ids, groups = _groups(table, starts, most)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(groups)], ["id", "group"])

    coded = cut_lineage(distinct.select("id", "vector").mapInArrow(code, "id long, one long, two long, caps array<long>"))
    members = coded.select("id", "one", "two", F.explode("caps").alias("bucket"))
    return cut_lineage(_in_blocks(members, members.select("bucket")).mapInArrow(group, "id long, group long").distinct())


def _in_blocks(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """``members`` in blocks, with ``split`` for those of buckets that fill several. ``buckets`` has one
    row per member. Sizes are needed, and travel, only for large buckets."""
    large = cut_lineage(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK_ROWS))
    if large.count() <= MOST_BROADCAST:
        large = F.broadcast(large)
    sized = members.join(large, "bucket", "left").withColumns(
        {"split": F.col("size").isNotNull(), "size": F.coalesce("size", F.lit(1))})
    return pair_blocks(sized, F.col("id"), BLOCK_ROWS)


def _groups(table: pa.Table, starts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of rows that differ from another of their block in at most ``most`` signs, and their groups.

    Rows connected by such pairs form a group, named by its smallest id: the same vectors then mostly
    get the same group in every cap that they share. In a bucket of several blocks, no block knows the
    smallest id, so the bucket is the group. Names that coincide only cost comparisons."""
    sizes = np.diff(starts)
    ids = table["id"].to_numpy()
    order = np.lexsort((ids, np.repeat(np.arange(len(sizes)), sizes)))
    ids, ends = ids[order], np.repeat(starts[1:], sizes)
    one, two = (table[c].to_numpy()[order].view(np.uint64) for c in ("one", "two"))
    label, pairs = np.arange(len(ids)), [np.empty((2, 0), np.int64)]
    a, step = np.arange(len(ids)), 0
    while len(a):
        step += 1
        a = a[a + step < ends[a]]
        b = a + step
        near = np.bitwise_count(one[a] ^ one[b]) + np.bitwise_count(two[a] ^ two[b]) <= most
        new = near & (label[a] != label[b])  # pairs that are connected already add nothing
        if new.any():
            pairs.append(np.stack([a[new], b[new]]))
            low, high = np.sort([label[a[new]], label[b[new]]], axis=0)
            label[high] = low
            label = label[label]
    moved, root = spanning_links(*np.concatenate(pairs, axis=1))
    rows, roots = np.concatenate([moved, np.unique(root)]), np.concatenate([root, np.unique(root)])
    split = table["split"].to_numpy()[order][rows]
    return ids[rows], np.where(split, ~table["bucket"].to_numpy()[order][rows], ids[roots])


def _compare(block: pa.Table, units: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within one block: how many each vector has, and edges that connect them."""
    near = np.triu(units @ units.T >= cosine, 1)
    if block["first"][0] != block["second"][0]:
        part = block["part"].to_numpy()
        near &= part[:, None] != part
    a, b = np.nonzero(near)
    if not len(a):
        return
    ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
    u, v = spanning_links(ids[a], ids[b])
    yield _found(u, pa.array(v), np.zeros(len(u), np.int64))
    # Two vectors may share several groups: the first of them counts the link.
    lists = block["groups"].combine_chunks()
    held_groups = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(block.num_rows), lists.value_lengths().to_numpy())
    earlier = held_groups < block["bucket"][0].as_py()
    if earlier.any():
        kinds, at = np.unique(held_groups[earlier], return_inverse=True)
        held = np.zeros((block.num_rows, len(kinds)), np.float32)
        held[owner[earlier], at] = 1
        new = ~((held @ held.T)[a, b] > 0)
        a, b = a[new], b[new]
    links = np.bincount(a, copies[b], block.num_rows) + np.bincount(b, copies[a], block.num_rows)
    some = links > 0
    yield _found(ids[some], pa.nulls(some.sum(), pa.int64()), links[some].astype(np.int64))


def _found(ids: np.ndarray, others: pa.Array, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), others, pa.array(links)], ["id", "other", "links"])
