"""Language identification with one character model per language.

Each language has an interpolated Kneser-Ney model over runs of five characters, in sorted arrays
of hashes. A text gets the language whose model needs the fewest bits per character. Texts that even
this model finds stranger than labelled texts of their length are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 5
UNKNOWN = "und"
GAP, EDGE = 1, 2  # stand for characters that are no letters, and for what lies outside a text
CHUNK_CHARS = 1 << 20
#: Bits computed in advance, for the most frequent runs in every language; the others' are computed when met.
READY_BITS = 1 << 24
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F], np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased letters of texts, runs of other characters as one GAP, and ORDER - 1 times
    EDGE before each text and after the last; and where each text begins."""
    pad = " " * (ORDER - 1)
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer((pad + "".join(f"{t}{pad}" for t in lowered)).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, GAP).astype(np.uint64)
    begins = np.cumsum([ORDER - 1, *(len(t) + ORDER - 1 for t in lowered)])
    for back in range(1, ORDER):
        codes[begins - back] = EDGE
    keep = codes != GAP
    keep[1:] |= codes[:-1] != GAP
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[begins]


def hashes(codes: np.ndarray, order: int, skip: int = 0) -> np.ndarray:
    """A hash of the ``order`` characters up to each position, without the last ``skip`` of them."""
    total = np.zeros(len(codes), np.uint64)
    for back in range(skip, order):
        total[back:] += codes[:len(codes) - back] * FACTORS[back]
    return total


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


class KneserNey:
    """One language's model, from its runs of ORDER characters and their counts."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, alphabet: int):
        self.floor, self.levels = 1.0 / alphabet, []
        for order in range(ORDER, 0, -1):
            if order < ORDER:  # a shorter run counts once for each character seen before it
                runs, counts = np.unique(runs[:, 1:], axis=0, return_counts=True)
            keys, rest = self._hash(runs, 0), self._hash(runs, 1)
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = ones / (ones + 2 * twos) if ones else 0.5
            contexts, at = np.unique(rest, return_inverse=True)
            total, kinds = np.bincount(at, counts), np.bincount(at)
            by = np.argsort(keys)
            self.levels.insert(0, (keys[by], ((counts - discount) / total[at])[by], contexts, discount * kinds / total))

    @staticmethod
    def _hash(runs: np.ndarray, skip: int) -> np.ndarray:
        order = runs.shape[1]
        return (runs[:, ::-1][:, skip:] * FACTORS[skip:order]).sum(axis=1, dtype=np.uint64)

    def log2(self, runs: np.ndarray) -> np.ndarray:
        """Bits of each run's last character after those before it, negative."""
        chance = np.full(len(runs), self.floor)
        for order, (keys, seen, contexts, left) in enumerate(self.levels, 1):
            part = runs[:, ORDER - order:]
            chance = (_lookup(keys, seen, self._hash(part, 0), 0.0)
                      + _lookup(contexts, left, self._hash(part, 1), 1.0) * chance)
        return np.log2(chance)


@dataclass
class LanguageModel:
    languages: list[str]
    models: list[KneserNey]
    keys: np.ndarray  # hashes of frequent runs, and their bits by language
    bits: np.ndarray
    limits: np.ndarray  # most bits per character of an accepted text, by length class

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """By text: language, score, bits per character, whether accepted, and number of characters."""
        bits, lengths = self.measure(texts)
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(bits)), best]
        score = 1 / np.exp2(np.maximum((least[:, None] - bits) * lengths[:, None], -1000)).sum(axis=1)
        some = lengths > 0
        limit = self.limits[np.log2(np.maximum(lengths, 1)).astype(int)]
        return ([self.languages[k] if s else UNKNOWN for k, s in zip(best, some)], np.where(some, score, 0.0),
                least, some & (least <= limit), lengths)

    def measure(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character by text and language, and each text's number of characters, 0
        without a letter."""
        bits, lengths = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        parts, owners, held = [], [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), CHUNK_CHARS):  # a long text is measured in parts
                parts.append(text[at:at + CHUNK_CHARS])
                owners.append(i)
                held += len(parts[-1])
                if held >= CHUNK_CHARS:
                    self._add(parts, owners, bits, lengths)
                    parts, owners, held = [], [], 0
        if parts:
            self._add(parts, owners, bits, lengths)
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def _add(self, parts: list[str], owners: list[int], bits: np.ndarray, lengths: np.ndarray) -> None:
        each, counts = self._measure(parts)
        np.add.at(bits, owners, each * counts[:, None])
        np.add.at(lengths, owners, counts)

    def _measure(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        codes, begins = characters(texts)
        wanted = hashes(codes, ORDER)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        new = np.flatnonzero((self.keys[at] != wanted) & (codes != EDGE))
        lengths = np.diff(begins) - (ORDER - 1)
        letters = np.add.reduceat(codes > EDGE, begins[:-1], dtype=np.int64)
        if len(new):
            _, first, back = np.unique(wanted[new], return_index=True, return_inverse=True)
            runs = np.stack([codes[new[first] - k] for k in range(ORDER - 1, -1, -1)], axis=1)
        out = np.empty((len(texts), len(self.languages)))
        for k, model in enumerate(self.models):
            each = self.bits[k][at]
            if len(new):
                each[new] = model.log2(runs)[back]
            each[codes == EDGE] = 0
            out[:, k] = -np.add.reduceat(each, begins[:-1], dtype=np.float64)
        return out / np.maximum(lengths, 1)[:, None], np.where(letters > 0, lengths, 0)


def fit(labelled: DataFrame, rows_per_language: int = 2000,
        false_rejections: float = 0.001, slack: float = 1.5) -> LanguageModel | None:
    """Learn from ``labelled (doc_id, text, lang)``; rows with a null are ignored. None if no
    language is left.

    About ``rows_per_language`` texts of each language, chosen by a hash of doc_id, are read whole. This
    bounds the model, which every task receives and which has every run of theirs. A fifth of the texts is set aside: an accepted text needs at most ``slack`` times the bits
    that all but ``false_rejections`` of these need at its length."""
    known = labelled.where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sorted(sizes.items()) for x in (k, rows_per_language / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = known.where(place < share[F.col("lang")])
    aside = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(5)) == 0

    runs = (sample.where(~aside).select("lang", "text").mapInArrow(_count_runs, "lang string, run string, count long")
            .groupBy("lang", "run").agg(F.sum("count").alias("count")).orderBy("lang", "run").toArrow())
    if not runs.num_rows:
        return None
    codes = np.frombuffer("".join(runs["run"].to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, ORDER).astype(np.uint64)
    lang, counts = np.array(runs["lang"].to_pylist(), object), runs["count"].to_numpy()
    languages = sorted(set(lang))
    models = [KneserNey(codes[lang == k], counts[lang == k], len(np.unique(codes)) + 1) for k in languages]
    keys, first, at = np.unique(KneserNey._hash(codes, 0), return_index=True, return_inverse=True)
    ready = np.sort(np.argsort(-np.bincount(at, counts), kind="stable")[:READY_BITS // len(languages)])
    keys, first = keys[ready], first[ready]
    bits = np.stack([m.log2(codes[first]).astype(np.float32) for m in models])
    model = LanguageModel(languages, models, keys, bits, np.full(64, np.inf))

    at = F.floor(F.log2("length")).cast("int").alias("class")
    usual = (_identify(sample.where(aside), model).where("length > 0")
             .groupBy(at).agg(F.percentile("bits", F.lit(1 - false_rejections)).alias("bits")).collect())
    for row in usual:  # shorter texts vary more: they get no less room than longer ones
        room = slack * row["bits"]
        below = model.limits[:row["class"] + 1]
        below[:] = np.where(np.isinf(below), room, np.maximum(below, room))
    if usual:
        model.limits[np.isinf(model.limits)] = min(slack * r["bits"] for r in usual)
    return model


def _count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = np.array(batch["lang"].to_pylist(), object)
        for name in sorted(set(lang)):
            codes, _ = characters(batch["text"].filter(pa.array(lang == name)).to_pylist())
            codes_at = np.flatnonzero(codes != EDGE)
            _, first, counts = np.unique(hashes(codes, ORDER)[codes_at], return_index=True, return_counts=True)
            runs = np.stack([codes[codes_at[first] - k] for k in range(ORDER - 1, -1, -1)], axis=1)
            joined = runs.astype(np.uint32).tobytes().decode("utf-32-le")
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(runs), pa.string()),
                 pa.array([joined[i:i + ORDER] for i in range(0, len(joined), ORDER)], pa.string()),
                 pa.array(counts, pa.int64())], ["lang", "run", "count"])


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, ``score`` (how likely this language is among the
    known ones, 0 to 1), ``bits`` per character, ``accepted``.

    Texts that are null or hold no letter get ``und``, score 0 and are not accepted; so do all texts
    if there is no model. Between equally good languages the first in order is taken."""
    if model is None:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                                F.lit(None).cast("double").alias("bits"), F.lit(False).alias("accepted"))
    return _identify(documents, model).drop("length")


def _identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score, least, accepted, lengths = shared.value.judge(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lang, pa.string()), pa.array(score), pa.array(least, mask=lengths == 0),
                 pa.array(accepted), pa.array(lengths)], ["doc_id", "lang", "score", "bits", "accepted", "length"])

    return documents.select("doc_id", "text").mapInArrow(
        compute, "doc_id long, lang string, score double, bits double, accepted boolean, length long")


def keep_identified(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents that :func:`identify` accepts, with all their columns."""
    if model is None:
        return documents.limit(0)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.judge(batch["text"].to_pylist())[3]))

    return documents.mapInArrow(keep, documents.schema)
