"""Quality rules for texts: how many words and repeats they hold, and how well public tokenizers
know their words.

Texts of a language fit a vocabulary about equally well: so many characters per token, hardly any
byte that stands for itself, tokens that repeat at about the same rate. Symbols, capitals, encoded
data and lists fit it worse, boilerplate better. Each language's documents give the bands outside
which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scarcity.llm.bpe import read_tokenizer
from scarcity.llm.token_units import MOST_UNITS, Ragged, UnitNumbers, read_piece_model, worker_vocabularies
from scarcity.session import cut_lineage

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WORDS = 8
#: Entropy is taken over stretches of this many tokens to twice as many, so that it does not grow
#: with the text.
STRETCH = 256
#: For texts without a language: the script that most of their letters have.
SCRIPTS = ["Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hiragana", "Katakana", "Hangul", "Thai"]
MEASURES = ["bpe_chars", "piece_chars", "fallback", "entropy"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
#: Bands of up to this many languages are given to every task.
SHARED_LANGUAGES = 10_000


def base_counts(text: str) -> list[int]:
    """Words, their code points, symbols, lines that repeat an earlier one, and words inside runs of
    REPEAT_WORDS words that occur twice or more. Words lie between ASCII white space."""
    data = text.encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    gaps = len(data) - sum(map(len, words))
    return [len(words), len(text) - gaps, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words)]


def repeated_words(words: list[bytes], size: int = REPEAT_WORDS) -> int:
    """``size`` is a power of two."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    run = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    width = 1
    while width < size:  # equal numbers stand for equal runs of twice the width
        pairs = run[:-width] * len(words) + run[width:]
        run, width = np.unique(pairs, return_inverse=True)[1], 2 * width
    repeated = np.bincount(run)[run] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(run)] += repeated
    edges[size:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


class Fit:
    """How well texts fit the vocabularies, with a memory of the units met so far."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        self.vocabularies = worker_vocabularies(bpe_json, piece_model)
        # A byte of a character that the vocabulary lacks; line ends and the like have no other token.
        self.falls_back = np.array([len(b) == 1 and b >= b"\x80" for b in self.vocabularies.piece_bytes])
        self._forget()

    def _forget(self) -> None:
        self.ids, self.bpe_tokens, self.units = Ragged(), Ragged(), UnitNumbers(self._learn)

    def _learn(self, units: list[str]) -> None:
        encoded = self.vocabularies.encode(units)
        self.bpe_tokens.extend([[len(a)] for a, _ in encoded])
        self.ids.extend([b for _, b in encoded])

    def __call__(self, texts: list[str]) -> np.ndarray:
        """MEASURES by text: characters per token in both vocabularies, the share of tokens that are
        bytes of unknown characters, and the entropy of the tokens, from 0 for one token to 1 if all differ."""
        units, per_text = self.units(texts)
        text_of_unit = np.repeat(np.arange(len(texts)), per_text)
        bpe = np.bincount(text_of_unit, self.bpe_tokens.take(units)[0], len(texts))
        ids, per_unit = self.ids.take(units)
        text_of_token = np.repeat(text_of_unit, per_unit)
        tokens = np.bincount(text_of_token, minlength=len(texts))
        some = np.maximum(tokens, 1)
        chars = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        fallback = np.bincount(text_of_token, self.falls_back[ids], len(texts)) / some
        if len(self.units.numbers) > MOST_UNITS:
            self._forget()
        return np.stack([chars / np.maximum(bpe, 1), chars / some, fallback, _entropy(ids, text_of_token, tokens)])


def _entropy(ids: np.ndarray, text: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Mean entropy of each text's stretches, as a part of what their lengths allow."""
    stretches = np.maximum(tokens // STRETCH, 1)
    first = np.cumsum(stretches) - stretches
    place = np.arange(len(ids)) - (np.cumsum(tokens) - tokens)[text]
    stretch = first[text] + place * stretches[text] // np.maximum(tokens, 1)[text]
    length = np.bincount(stretch, minlength=stretches.sum())
    keys, counts = np.unique(stretch << 32 | ids, return_counts=True)
    at = keys >> 32
    share = counts / length[at]
    bits = np.bincount(at, -share * np.log2(share), stretches.sum()) / np.log2(np.maximum(length, 2))
    return np.bincount(np.repeat(np.arange(len(tokens)), stretches), bits, len(tokens)) / stretches


def measure(documents: DataFrame, bpe_path: str, piece_path: str) -> DataFrame:
    """``doc_id``, ``language`` (``lang`` or the text's script), COUNTS and MEASURES of every whole text.
    Null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast((read_tokenizer(bpe_path), read_piece_model(piece_path)))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = Fit(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part["text"].to_pylist()]
                counts = np.array([base_counts(t) for t in texts], np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["language"], *map(pa.array, counts), *map(pa.array, fit(texts))],
                    ["doc_id", "language", *COUNTS, *MEASURES])

    schema = ", ".join(["doc_id long, language string", *(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)])
    return documents.select("doc_id", "text", F.coalesce("lang", _script()).alias("language")).mapInArrow(compute, schema)


def _script() -> Column:
    letters = [F.struct(F.regexp_count("text", F.lit(rf"\p{{Is{s}}}")).alias("letters"), F.lit(s).alias("script")) for s in SCRIPTS]
    return F.coalesce(F.array_max(F.array(*letters))["script"], F.lit(SCRIPTS[0]))


def judge(documents: DataFrame, bpe_path: str, piece_path: str, spread: float = 3.0, least: float = 0.08) -> DataFrame:
    """One row per document: ``doc_id``, ``language``, COUNTS, MEASURES, ``base_failed``, ``kept``.

    The base rules reject texts of fewer than LEAST_WORDS words and those with over
    MOST_REPEATED_PERCENT percent repeated words. Of the others, each measure must lie within
    ``spread`` times the distance between its language's quartiles from the median, or within
    ``least`` of the median if that is more, so that a language of many equal texts rejects no
    ordinary one. Texts of fewer than STRETCH tokens vary more and get more room, by the square root
    of their length. Repeated rows stay; an empty table gives an empty result."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = cut_lineage(measure(documents, bpe_path, piece_path).withColumn("base_failed", failed))
    # Rounded values are few, which bounds the memory of exact quartiles.
    quartiles = cut_lineage(measured.where("NOT base_failed").groupBy("language").agg(
        *[F.percentile(F.round(m, 3), F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(f"{m}_band") for m in MEASURES]))
    if quartiles.count() <= SHARED_LANGUAGES:  # else the documents are dealt by language
        quartiles = F.broadcast(quartiles)

    tokens = F.greatest(F.col("word_chars") / F.col("piece_chars"), F.lit(1.0))

    def inside(measure: str) -> Column:
        band = F.col(f"{measure}_band")
        middle = F.lit(0.5) if measure == "fallback" else band[1]  # the usual share of unknown bytes is near 0
        room = F.greatest(spread * (band[2] - band[0]), least * middle) * F.greatest(F.lit(1.0), F.sqrt(STRETCH / tokens))
        return F.abs(F.col(measure) - band[1]) <= room

    fits = inside(MEASURES[0])
    for m in MEASURES[1:]:
        fits &= inside(m)
    return measured.join(quartiles, "language", "left").select(
        "doc_id", "language", *COUNTS, *MEASURES, "base_failed", (~F.col("base_failed") & fits).alias("kept"))
