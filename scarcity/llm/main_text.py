"""The main text of web pages, by a graphical model over the page's elements.

Every block element is content or not. Its tag, names, text and links speak for either, and so does
the state of its parent. Messages passed up and down the tree give each element's probability with
the whole page taken into account. The weights are learned from pages whose main text is known.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.llm.page_tree import PageTree

BATCH_PAGES = 500
SEPARATOR = "\n\n"


class Forest:
    """The elements of many pages side by side, for passing messages through all of them at once."""

    def __init__(self, trees: list[PageTree], known: dict[str, int]):
        sizes = np.array([len(t.parents) for t in trees])
        self.begins = np.concatenate([[0], np.cumsum(sizes)])
        parents = np.fromiter((p for t in trees for p in t.parents), np.int64, self.begins[-1])
        self.parents = np.where(parents < 0, -1, parents + np.repeat(self.begins[:-1], sizes))
        depth = []
        for tree in trees:
            at = len(depth)
            for p in tree.parents:
                depth.append(0 if p < 0 else depth[at + p] + 1)
        depth = np.array(depth)
        by = np.argsort(depth, kind="stable")
        self.levels = np.split(by, np.flatnonzero(np.diff(depth[by])) + 1)
        lists = [[known[f] for f in fs if f in known] for t in trees for fs in t.features()]
        self.features = np.fromiter((f for fs in lists for f in fs), np.int64)
        self.owners = np.repeat(np.arange(len(lists)), [len(fs) for fs in lists])

    def marginals(self, weights: np.ndarray, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each element's state, and of its parent's and its own together.
        ``weights`` speak for content by feature, ``pull`` for parent and child states."""
        up = np.zeros((len(self.parents), 2))
        up[:, 1] = np.bincount(self.owners, weights[self.features], len(up))
        sent = np.zeros_like(up)
        for level in self.levels[:0:-1]:
            sent[level] = np.logaddexp(*(up[level, s, None] + pull[:, s] for s in (0, 1)))
            np.add.at(up, self.parents[level], sent[level])
        total = up.copy()
        both = np.zeros((len(up), 2, 2))
        for level in self.levels[1:]:
            others = total[self.parents[level]] - sent[level]
            total[level] += np.logaddexp(*(others[:, s, None] + pull[s] for s in (0, 1)))
            both[level] = others[:, :, None] + pull + up[level][:, None, :]
            both[level] -= np.logaddexp.reduce(both[level].reshape(-1, 4), axis=1)[:, None, None]
        total -= np.logaddexp(total[:, 0], total[:, 1])[:, None]
        return np.exp(total), np.exp(both)


@dataclass
class ContentModel:
    known: dict[str, int]
    weights: np.ndarray
    pull: np.ndarray

    def extract(self, pages: list[str | None]) -> list[str]:
        trees = [PageTree(html) for html in pages]
        forest = Forest(trees, self.known)
        content = forest.marginals(self.weights, self.pull)[0][:, 1] > 0.5
        return [SEPARATOR.join(text for at, text in tree.blocks if content[begin + at])
                for tree, begin in zip(trees, forest.begins)]


def fit(labelled: DataFrame, most_pages: int = 2000, rounds: int = 300, least_seen: int = 3) -> ContentModel:
    """Learn from ``labelled (html, text)``, where ``text`` is a page's main text with blocks joined by
    empty lines. At most ``most_pages`` pages are used, chosen by a hash of their html; names seen fewer
    than ``least_seen`` times are ignored."""
    pages = (labelled.where("html IS NOT NULL AND text IS NOT NULL")
             .orderBy(F.xxhash64("html"), "text").limit(most_pages).select("html", "text").collect())
    if not pages:
        raise ValueError("no labelled pages to learn from")
    trees = [PageTree(p["html"]) for p in pages]
    seen = Counter(f for t in trees for fs in t.features() for f in set(fs))
    known = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= least_seen))}
    forest = Forest(trees, known)
    truth = np.concatenate([_states(t, set(p["text"].split(SEPARATOR))) for t, p in zip(trees, pages)])

    below = np.concatenate(forest.levels[1:]) if len(forest.levels) > 1 else np.empty(0, int)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (truth[forest.parents[below]], truth[below]), 1)
    weights, pull = np.zeros(len(known)), np.zeros((2, 2))
    frequency = np.bincount(forest.features, minlength=len(known)) + 1.0
    for _ in range(rounds):  # ascend the likelihood, each weight at the pace of its frequency
        states, both = forest.marginals(weights, pull)
        miss = (truth - states[:, 1])[forest.owners]
        weights += (np.bincount(forest.features, miss, len(known)) - 0.1 * weights) / frequency
        pull += (pairs - both.sum(axis=0) - 0.1 * pull) / (len(below) + 1)
    return ContentModel(known, weights, pull)


def _states(tree: PageTree, main: set[str]) -> np.ndarray:
    """Whether each element is content: most of the text in and below it is main text."""
    score = np.zeros(len(tree.parents))
    for at, text in tree.blocks:
        score[at] += len(text) if text in main else -len(text)
    for i in range(len(score) - 1, 0, -1):
        score[tree.parents[i]] += score[i]
    return (score > 0).astype(np.int64)


def extract(pages: DataFrame, model: ContentModel) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and the main ``text``, its blocks joined by empty lines.
    Character references are decoded and white space within a block is one space. A null or empty page
    has an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_PAGES):
                part = batch.slice(at, BATCH_PAGES)
                texts = shared.value.extract(part["html"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(compute, "page_id long, url string, text string")
