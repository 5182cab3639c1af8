"""Nearest vectors and near-duplicate vectors against brute force, with odd rows among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scarcity.llm import components, metric_tree, spherical_caps

VECTORS = "vec_id long, embedding array<double>, id int, score string"


@pytest.fixture(scope="module")
def rows():
    chance = np.random.default_rng(1)
    near = chance.normal(size=16)
    values = [*chance.normal(size=(300, 16)), *(near + 0.05 * chance.normal(size=(60, 16))), *[chance.normal(size=16)] * 40]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    return [(i, v if v is None else list(map(lambda x: None if x is None else float(x), v)), 1, "x")
            for i, v in enumerate([*values, *odd])]


def usable(vector, zero=True):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector) and (zero or any(vector))


def test_top_k_is_exact(spark, rows, monkeypatch):
    monkeypatch.setattr(metric_tree, "NODE_ROWS", 50)
    out = metric_tree.top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 7 == 0, k=5)
    want = set()
    for i, q, *_ in rows:
        if i % 7 == 0 and usable(q):
            whole = np.floor(np.array(q) * 1024)
            scores = sorted((-int(np.floor(np.array(v) * 1024) @ whole), j) for j, v, *_ in rows
                            if j != i and usable(v) and len(v) == len(q))
            want |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in out.collect()} == want


def test_scores_of_large_vectors_are_exact(spark):
    values = [[70000.0, 1.0], [70000.0, 1.0009765625], [-3e6, 2.5], [1.0, 2.0], [0.5, -7.0], [2e9, 3.0], [0.0, 1e300], [65536.0, 65536.0]]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(values)], VECTORS)
    whole = [[min(int(np.floor(x * 1024)), 2 ** 63) for x in v] for v in values]
    want = set()
    for i, q in enumerate(whole):
        scores = sorted((-max(1 - 2 ** 63, min(sum(map(int.__mul__, q, v)), 2 ** 63 - 1)), j) for j, v in enumerate(whole) if j != i)
        want |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:4], 1)}
    assert {tuple(r) for r in metric_tree.top_k(table, F.lit(True), k=4).collect()} == want


def test_top_k_of_nothing(spark, rows):
    table = spark.createDataFrame(rows, VECTORS)
    assert metric_tree.top_k(table.limit(0), F.lit(True)).count() == 0
    assert metric_tree.top_k(table, F.lit(False)).count() == 0


def test_near_duplicate_vectors(spark, rows, monkeypatch):
    monkeypatch.setattr(spherical_caps, "BLOCK_ROWS", 16)
    out = {r.vec_id: r for r in spherical_caps.near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()}
    fit = {i: np.array(v) / np.linalg.norm(v) for i, v, *_ in rows if usable(v, zero=False)}
    links = {i: [j for j, w in fit.items() if j != i and len(w) == len(v) and v @ w >= 0.95] for i, v in fit.items()}
    found = sum(out[i].n_links for i in fit)
    assert len(out) == len(rows) and all(out[i].n_links <= len(links[i]) for i in fit)
    assert found >= 0.99 * sum(map(len, links.values()))
    assert all(out[i].component_id == min([i, *links[i]]) for i in range(360, 400))
    assert all(out[i].n_links == 0 and out[i].kept for i, v, *_ in rows if i not in fit)
    assert spherical_caps.near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0


def test_different_vectors_with_one_key_stay_single_rows(spark):
    values = [(1, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [0.0, 2.0, 0.01]), (None, [0.0, 1.0, 0.0]), (3, [0.0, 0.0, 1.0])]
    out = spherical_caps.near_duplicates(spark.createDataFrame([(i, v, 1, "x") for i, v in values], VECTORS)).collect()
    assert sorted(map(tuple, out), key=str) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (None, 0, None, True)]


@pytest.mark.parametrize("table_rows", [500, 20_000, 500_000])
def test_close_vectors_share_caps_that_stay_small(table_rows):
    chance = np.random.default_rng(2)
    one, side = (spherical_caps.unit_vectors(chance.normal(size=(1000, 64))) for _ in range(2))
    side = spherical_caps.unit_vectors(side - (side * one).sum(axis=1, keepdims=True) * one)
    words = spherical_caps.words_for(table_rows)
    pairs = list(zip(spherical_caps.caps(one, words), spherical_caps.caps(0.95 * one + np.sqrt(1 - 0.95 ** 2) * side, words)))
    assert np.mean([np.isin(a, b).any() for a, b in pairs]) >= 0.99
    held = np.mean([len(a) for a, _ in pairs])
    assert held * table_rows / (spherical_caps.TURNS * words ** 2) <= 2 * spherical_caps.ROWS_PER_CAP


def test_components_of_hubs_chains_and_loops(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB_SHARE", 10)
    edges = [(500, i) for i in range(1000, 1200)] + [(i, i + 1) for i in range(30)] + [(77, 77), (1100, 600), (600, 601), (None, 3)]
    out = components.connected_components(spark.createDataFrame(edges * 2, "a long, b long")).collect()
    want = {(i, 500) for i in (600, 601, *range(1000, 1200))} | {(i, 0) for i in range(1, 31)}
    assert len(out) == len(want) and {tuple(r) for r in out} == want
