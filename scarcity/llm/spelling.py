"""Spelling variants: words of a corpus that are one letter apart, and the usual form of each.

Words are indexed by grams of variable length. A gram grows from two letters on while it is frequent,
up to five, so no list of words gets long where a longer gram tells them apart. Whether a gram goes on
depends on its own letters alone. One edit therefore changes only the grams that hold the edited letter:
as many as cover one letter of the word at most. Taking one gram more than that, the rarest first,
makes any two words that are one edit apart share a list. There they are compared.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.llm.buckets import blocks, pair_blocks
from scarcity.session import cut_lineage

LEAST_LETTERS = 5
SHORTEST, LONGEST = 2, 5
RUN = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
#: Grams in more than this share of all places are frequent. It bounds the dictionary, which every
#: task receives, at 100,000 grams of each length.
FREQUENT_SHARE = 1e-5
TALLIED_WORDS = 500_000
BLOCK_ROWS = 2048
SHORT_BYTES = 64
NOISE = 97


class Tally:
    """Counts the words of documents. One in NOISE of a document's different words loses a letter, which
    makes misspellings of known origin: ``crc32("<doc_id>:<word>")`` decides which and where."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        self.crcs = self.bytes = self.counts = np.empty(0, np.int64)
        self.others: dict[str, int] = {}

    def add(self, doc_ids: list[int | None], texts: list[str | None]) -> None:
        numbers, known = self.numbers, len(self.numbers)
        runs = [RUN.findall((t or "").encode().lower().decode()) for t in texts]
        word = np.array([numbers.setdefault(w, len(numbers)) for found in runs for w in found], np.int64)
        new = [w.encode() for w in list(numbers)[known:]]
        self.crcs = np.concatenate([self.crcs, np.fromiter(map(zlib.crc32, new), np.int64, len(new))])
        self.bytes = np.concatenate([self.bytes, np.fromiter(map(len, new), np.int64, len(new))])
        self.counts = np.concatenate([self.counts, np.zeros(len(new), np.int64)])

        doc = np.repeat(np.arange(len(texts)), np.fromiter(map(len, runs), np.int64, len(runs)))
        # The checksum of joined texts is that of the second, combined with the first's carried over its length.
        heads = [zlib.crc32(f"{i}:".encode()) for i in doc_ids]
        carried = np.array([[zlib.crc32(z, h) ^ zlib.crc32(z) for z in ZEROS] for h in heads], np.int64).reshape(-1, len(ZEROS))
        length = self.bytes[word]
        crc = carried[doc, np.minimum(length, SHORT_BYTES)] ^ self.crcs[word]
        names = None
        for at in np.flatnonzero((crc % NOISE == 0) | (length > SHORT_BYTES)):
            names = names or list(numbers)
            name = names[word[at]]
            spoilt = zlib.crc32(name.encode(), heads[doc[at]])
            if spoilt % NOISE == 0:
                gone = spoilt % len(name)
                name = name[:gone] + name[gone + 1:]
            if len(name) >= LEAST_LETTERS:
                self.others[name] = self.others.get(name, 0) + 1
            word[at] = -1
        self.counts += np.bincount(word[word >= 0], minlength=len(self.counts))

    def rows(self) -> pa.RecordBatch:
        """What was counted since the start: a word may have two rows."""
        words, counts = [*self.numbers, *self.others], np.concatenate([self.counts, np.array([*self.others.values()], np.int64)])
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts)], ["word", "n"])


ZEROS = [bytes(n) for n in range(SHORT_BYTES + 1)]


def words(documents: DataFrame, least: int = 3) -> DataFrame:
    """Words of LEAST_LETTERS or more and how often they occur, from ``least`` times on: ``word, n``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                tally.add(part["doc_id"].to_pylist(), part["text"].to_pylist())
                if len(tally.numbers) > TALLIED_WORDS:
                    yield tally.rows()
                    tally = Tally()
        yield tally.rows()

    return (documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .where("n > 0").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


class Letters:
    """The letters of many words in a row, each word between two marks."""

    def __init__(self, names: list[str]):
        self.codes = np.frombuffer("".join(f"^{w}$" for w in names).encode("latin-1"), np.uint8).astype(np.int64)
        self.lengths = np.fromiter(map(len, names), np.int64, len(names)) + 2
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.word = np.repeat(np.arange(len(names)), self.lengths)
        self.place = np.arange(len(self.codes)) - self.begins[self.word]
        self.left = self.lengths[self.word] - self.place  # letters up to the word's end

    def grams(self, size: int) -> np.ndarray:
        """The number of the gram that begins at each place; wrong where fewer than ``size`` letters are left."""
        total = np.zeros(len(self.codes), np.int64)
        for ahead in range(size):
            total = total << 8 | np.roll(self.codes, -ahead)
        return total


def _gram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters = Letters(batch["word"].to_pylist())
        for size in range(SHORTEST, LONGEST + 1):
            grams, counts = np.unique(letters.grams(size)[letters.left >= size], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "count"])


def frequent_grams(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The gram dictionary: grams that occur in more than FREQUENT_SHARE of all places in the words, in
    order, and their counts."""
    places = vocabulary.agg(F.sum(F.length("word") + 2)).first()[0] or 0
    found = (vocabulary.mapInArrow(_gram_counts, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
             .where(F.col("count") > places * FREQUENT_SHARE).orderBy("gram").toArrow())
    return found["gram"].to_numpy(), found["count"].to_numpy()


def _lists(letters: Letters, grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that hold each word: numbers of words, and keys of lists."""
    def frequency(wanted: np.ndarray) -> np.ndarray:
        if not len(grams):
            return np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
        return np.where(grams[at] == wanted, counts[at], 0)

    size = np.full(len(letters.codes), SHORTEST)
    gram = letters.grams(SHORTEST)
    rarity = frequency(gram)
    for longer in range(SHORTEST + 1, LONGEST + 1):
        go_on = np.flatnonzero((size == longer - 1) & (rarity > 0) & (letters.left >= longer))
        size[go_on], gram[go_on] = longer, letters.grams(longer)[go_on]
        rarity[go_on] = frequency(gram[go_on])
    at = np.flatnonzero(letters.left >= SHORTEST)
    edges = np.zeros(len(letters.codes) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + size[at], -1)
    affected = np.maximum.reduceat(np.cumsum(edges)[:-1], letters.begins)
    at = at[np.lexsort((at, gram[at], rarity[at], letters.word[at]))]
    rank = np.arange(len(at)) - (letters.begins - np.arange(len(letters.begins)))[letters.word[at]]
    at = at[rank <= affected[letters.word[at]]]
    # A shared gram lies before the edit or after it: equally far from the start or from the end.
    from_start, from_end = letters.place[at] * 2, letters.left[at] * 2 + 1
    keys = np.concatenate([gram[at] * 0x9E3779B97F4A7C1 ^ side * 0x165667B19E3779F9 for side in (from_start, from_end)])
    return np.tile(letters.word[at], 2), keys


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one letter is inserted, deleted or replaced between two words."""
    if len(a) < len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and a[at + 1:] == b[at + (len(a) == len(b)):]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every word of ``vocabulary (word, n)`` with each word one edit apart: ``word, near, near_n``."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(frequent_grams(vocabulary))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                word, keys = _lists(Letters(part["word"].to_pylist()), *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), part["word"].take(pa.array(word)), part["n"].take(pa.array(word))], ["bucket", "word", "n"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in blocks(batches):
            names = table["word"].to_pylist()
            a, b = _alike(names, table["part"].to_numpy(), table["first"].to_numpy() != table["second"].to_numpy(), starts)
            close = np.fromiter((one_edit_apart(names[x], names[y]) for x, y in zip(a.tolist(), b.tolist())), bool, len(a))
            a, b = np.concatenate([a[close], b[close]]), np.concatenate([b[close], a[close]])
            yield pa.RecordBatch.from_arrays(
                [table["word"].combine_chunks().take(pa.array(a)), table["word"].combine_chunks().take(pa.array(b)),
                 table["n"].combine_chunks().take(pa.array(b))], ["word", "near", "near_n"])

    members = cut_lineage(vocabulary.mapInArrow(index, "bucket long, word string, n long"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return (pair_blocks(members.join(sizes, "bucket"), F.col("word"), BLOCK_ROWS)
            .mapInArrow(compare, "word string, near string, near_n long")
            # Words share several lists. Dealt by word, they also are where they are grouped next.
            .repartition("word").distinct())


def _alike(names: list[str], part: np.ndarray, crossed: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of each block's words whose letters could be one edit apart: at most two letters occur an
    odd number of times in one word and an even number of times in the other."""
    lengths = np.fromiter(map(len, names), np.int64, len(names))
    codes = np.frombuffer("".join(names).encode("latin-1"), np.uint8).astype(np.uint64)
    odd = np.bitwise_xor.reduceat(np.uint64(1) << (codes & np.uint64(63)), np.cumsum(lengths) - lengths)
    ends = np.repeat(starts[1:], np.diff(starts))
    at, step, a, b = np.arange(len(names)), 1, [], []
    while len(at := at[at + step < ends[at]]):
        other = at + step
        near = (np.bitwise_count(odd[at] ^ odd[other]) <= 2) & (np.abs(lengths[at] - lengths[other]) <= 1)
        near &= ~crossed[at] | (part[at] != part[other])
        a.append(at[near])
        b.append(other[near])
        step += 1
    return (np.concatenate(a), np.concatenate(b)) if a else (np.empty(0, np.int64),) * 2


def spelling_forms(documents: DataFrame) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``form`` is the most frequent of the ``n_near`` words one edit apart, the first in order among
    equals, if it occurs at least twice as often as the word; ``root`` is the last word that forms lead
    to. Null texts have no words, repeated rows count again, and an empty table gives an empty result."""
    vocabulary = cut_lineage(words(documents))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("best.rank") * -1 >= 2 * F.col("n")
    forms = cut_lineage(vocabulary.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n")))
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """The end of every chain of ``steps (word, root)``. A word occurs at least twice as often as the one
    before it, so chains are short, and each round halves them."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        steps = cut_lineage(steps.join(onward, "root", "left")
                            .select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")
