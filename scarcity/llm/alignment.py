"""How the tokens of two tokenizers line up over a corpus, and which pairs of them belong together.

Texts are cut into groups wherever tokens of both end. Inside a group, tokens that share bytes are
linked. How often a pair is linked in the whole corpus is counted outside memory:

* Every task writes its records (pair, document, links) as zstd-compressed runs, sorted by pair and cut
  into PARTS by the second token's id. Apart from its records a run lists its pairs with their totals.
* These lists are merged with a heap, FAN_IN at a time, until each part has one. The pairs of one
  second token stand together in it, so its most frequent partner is known once they are read.
* The runs are read once more, each beside its part's list, and give every document its sums.

Runs of a frequent token are as many as its records need, and no two of them have to meet in a task.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.llm.bpe import read_tokenizer
from scarcity.llm.token_units import MOST_UNITS, Ragged, UnitNumbers, read_piece_model, worker_vocabularies
from scarcity.session import cut_lineage, run_dir

PARTS = 32
FAN_IN = 64
#: Characters of text whose records make one set of runs.
RUN_CHARS = 8 << 20
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
RUNS = "part int, run long, pairs binary, records binary"


def align(a: list[int], b: list[int], a_lengths: list[int], b_lengths: list[int]) -> tuple[list, list[int]]:
    """Groups of tokens that end together, as ``(ids of a, ids of b)``, and the linked pairs as
    ``id of b << 32 | id of a``. Both token lists cover the same bytes."""
    groups, links, i, j, from_i, from_j = [], [], 0, 0, 0, 0
    a_end, b_end = a_lengths[0], b_lengths[0]
    while True:
        links.append(b[j] << 32 | a[i])
        order = a_end - b_end
        if order <= 0:
            i += 1
        if order >= 0:
            j += 1
        if order == 0:
            groups.append((a[from_i:i], b[from_j:j]))
            from_i, from_j = i, j
            if i == len(a):
                return groups, links
        if order <= 0:
            a_end += a_lengths[i]
        if order >= 0:
            b_end += b_lengths[j]


class Aligner:
    """Alignments of texts in two vocabularies, with a memory of the units met so far."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        self.vocabularies = worker_vocabularies(bpe_json, piece_model)
        self._forget()

    def _forget(self) -> None:
        self.units, self.links, self.sizes, self.shown = UnitNumbers(self._learn), Ragged(), Ragged(), []

    def _learn(self, units: list[str]) -> None:
        a_bytes, b_bytes = self.vocabularies.codec.token_bytes, self.vocabularies.piece_bytes
        sizes, every = [], []
        for unit, (a, b) in zip(units, self.vocabularies.encode(units)):
            a_parts, b_parts = [a_bytes[i] for i in a], [b_bytes[i] for i in b]
            if b"".join(a_parts) == b"".join(b_parts) == b" " + unit.encode():
                groups, links = align(a, b, list(map(len, a_parts)), list(map(len, b_parts)))
                self.shown.append(";".join([f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups]))
                sizes.append([len(a), len(b), len(groups), len(links)])
                every.append(links)
            else:
                self.shown.append(None)
                sizes.append([0, 0, 0, 0])
                every.append([])
        self.links.extend(every)
        self.sizes.extend(sizes)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """By text: numbers of tokens of both, groups and links, and the groups' digest. Then the
        records: pairs in order, the texts that have them, and how many links each record stands for."""
        units, per_text = self.units(texts)
        cuts, shown, digests, whole = np.cumsum(per_text).tolist(), self.shown, [], []
        for begin, end in zip([0, *cuts], cuts):
            groups = [shown[u] for u in units[begin:end].tolist()]
            whole.append(len(groups) > 0 and None not in groups)
            digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if whole[-1] else "")
        text = np.repeat(np.arange(len(texts)), per_text)
        used = np.array(whole, bool)[text]
        units, text = units[used], text[used]
        sizes = np.zeros((len(texts), 4), np.int64)
        np.add.at(sizes, text, self.sizes.take(units)[0].reshape(-1, 4))
        pairs, counts = self.links.take(units)
        # Token ids are below 2^19, so that pair and text share a number.
        keys = (pairs >> 32 << 20 | pairs & 0xFFFFF) << 24 | np.repeat(text, counts)
        keys, links = np.unique(keys, return_counts=True)
        if len(shown) > MOST_UNITS:
            self._forget()
        return sizes, digests, keys >> 24, keys & 0xFFFFFF, links


def packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed, with their sizes in front."""
    data = b"".join(c.astype("<i8").tobytes() for c in columns)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b"", "<i8").reshape(columns, -1)


def _runs(first_row: int, pairs: np.ndarray, texts: np.ndarray, links: np.ndarray) -> Iterator[tuple]:
    part = (pairs >> 20) % PARTS
    for p in range(PARTS):
        mine = np.flatnonzero(part == p)
        if len(mine):
            own, starts, counts = np.unique(pairs[mine], return_index=True, return_counts=True)
            yield (p, first_row, packed(own, np.add.reduceat(links[mine], starts)),
                   packed(np.concatenate([counts, texts[mine] << 32 | links[mine]])))


def write_alignment(documents: DataFrame, folder: str, bpe_path: str, piece_path: str) -> None:
    """Align every text and write to ``folder`` a row per document (ALIGNED) and the runs (RUNS)."""
    shared = documents.sparkSession.sparkContext.broadcast((read_tokenizer(bpe_path), read_piece_model(piece_path)))
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = [c.split() for c in f"{ALIGNED}, {RUNS}".split(", ")]

    def table(**given) -> pa.RecordBatch:
        rows = len(next(iter(given.values())))
        return pa.RecordBatch.from_arrays([pa.array(given[n], kinds[k]) if n in given else pa.nulls(rows, kinds[k])
                                           for n, k in columns], [n for n, _ in columns])

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for rows, ids, texts in _stretches(batches):
            sizes, digests, pairs, text, links = aligner(texts)
            n_a, n_b, n_groups, n_links = sizes.T
            yield table(row=rows, doc_id=ids, n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=n_links, groups=digests)
            for part, run, own, records in _runs(rows[0], pairs, text, links):
                yield table(part=[part], run=[run], pairs=[own], records=[records])

    # Rows of a task have consecutive numbers, so that a run's texts are counted from its first row.
    (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
     .mapInArrow(compute, f"{ALIGNED}, {RUNS}").write.parquet(folder))


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Rows, ids and texts of about RUN_CHARS characters at a time."""
    rows, ids, texts, held = [], [], [], 0
    for batch in batches:
        for row, doc_id, text in zip(*(batch[c] for c in ("row", "doc_id", "text"))):
            rows.append(row.as_py())
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= RUN_CHARS:
                yield rows, ids, texts
                rows, ids, texts, held = [], [], [], 0
    if rows:
        yield rows, ids, texts


def pair_totals(runs: DataFrame) -> DataFrame:
    """Each part's pairs, in order, with their links in the whole corpus: ``part, totals``."""
    lists = runs.select("part", "run", "pairs")
    most = lists.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    while True:
        slices = max(-(-most // FAN_IN), 1)
        rank = F.pmod(F.xxhash64("run"), F.lit(slices))
        lists = cut_lineage(lists.select("part", rank.alias("run"), "pairs").groupBy("part", "run")
                            .applyInArrow(_merge, "part int, run long, pairs binary"))
        if slices == 1:
            return lists.select("part", F.col("pairs").alias("totals"))
        most = slices


def _merge(lists: pa.Table) -> pa.Table:
    """One list of pairs and totals from many, each in order of pairs."""
    streams = [zip(*unpacked(p.as_py(), 2).tolist()) for p in lists["pairs"]]
    merged = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(heapq.merge(*streams), itemgetter(0))]
    return pa.table([lists["part"][:1], lists["run"][:1], pa.array([packed(*np.array(merged, np.int64).T)], pa.binary())],
                    ["part", "run", "pairs"])


def _contributions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each run, what its pairs' totals add to each of its documents."""
    for batch in batches:
        for run, own, records, totals in zip(*(batch[c] for c in ("run", "pairs", "records", "totals"))):
            pairs, total = unpacked(totals.as_py(), 2)
            _, starts, kind = np.unique(pairs >> 20, return_index=True, return_inverse=True)
            best = total == np.maximum.reduceat(total, starts)[kind]
            mine = unpacked(own.as_py(), 2)[0]
            data = unpacked(records.as_py(), 1)[0]
            at = np.repeat(np.searchsorted(pairs, mine), data[:len(mine)])
            texts, links = data[len(mine):] >> 32, data[len(mine):] & 0xFFFFFFFF
            sums = np.zeros((2, texts.max() + 1), np.int64)
            np.add.at(sums[0], texts, links * best[at])
            np.add.at(sums[1], texts, links * total[at])
            some = np.flatnonzero(sums[1])
            yield pa.RecordBatch.from_arrays([pa.array(run.as_py() + some), *map(pa.array, sums[:, some])],
                                             ["row", "n_best", "count_sum"])


def align_corpus(documents: DataFrame, bpe_path: str, piece_path: str) -> DataFrame:
    """One row per document: ``doc_id``; its tokens ``n_a`` in the byte-level BPE and ``n_b`` in the piece
    vocabulary, ``n_groups`` and ``n_links``; ``n_best``, the links whose pair is the most frequent of its
    second token, ties included; ``count_sum``, the corpus-wide counts of its links' pairs; and
    ``groups_sha256``, a digest of ``a1,a2|b1;a3|b2`` with the groups' token ids.

    Both encode a space and the text, special tokens' strings as plain text. Null and empty texts, and
    those that the piece vocabulary doesn't give back unchanged, have no tokens: zeros and an empty
    digest. Repeated rows count again and stay; an empty table gives an empty result."""
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "alignment")
    write_alignment(documents, folder, bpe_path, piece_path)
    written = spark.read.schema(f"{ALIGNED}, {RUNS}").parquet(folder)
    runs = written.where("part IS NOT NULL").select(*(c.split()[0] for c in RUNS.split(", ")))
    sums = (runs.join(pair_totals(runs), "part").select("run", "pairs", "records", "totals")
            .mapInArrow(_contributions, "row long, n_best long, count_sum long")
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (written.where("row IS NOT NULL").join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.col("groups").alias("groups_sha256")))
