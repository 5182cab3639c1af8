"""Byte-level BPE encoding and decoding of whole corpora with a given tokenizer file.

Stretches that the tokenizer does not split, such as encoded binary data, can be as long as a
text. They are encoded by halves: the leaves in parallel, and at each join a growing window is
encoded again until it begins and ends with the tokens that stand there already.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

LEAF_CHARS = 1024
BATCH_ROWS = 1000
#: How byte-level BPE vocabularies of this family split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts whose white space is single characters between words; without the look
#: ahead it runs much faster.
SINGLE_GAP_PATTERN = PATTERN.replace(r"\s+(?!\S)|\s+", r"\s")


class Codec:
    """Encodes and decodes as the tokenizers library does with the same JSON file, without
    truncation, padding or added special tokens. A special token's text inside a document
    becomes that token.

    The merges run in a faster engine, which takes a merge's rank from its token's id. The file
    must therefore be a byte-level BPE with ids in the order of its merges; others are refused."""

    def __init__(self, tokenizer_json: str):
        file = json.loads(tokenizer_json)
        model, splitter = file["model"], file["pre_tokenizer"] or {}
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        merged = [model["vocab"][m] for m in merges]
        if (model["type"] != "BPE" or file["normalizer"] or splitter.get("type") != "ByteLevel"
                or splitter["add_prefix_space"] or merged != sorted(merged)):
            raise ValueError("not a plain byte-level BPE with ids in merge order")
        self.added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        of_symbol = {ord(s): b for b, s in enumerate(_byte_symbols())}
        ranks = {t.translate(of_symbol).encode("latin-1"): i
                 for t, i in model["vocab"].items() if t not in self.added}
        self.token_bytes = [b""] * (max([*ranks.values(), *self.added.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.added.items())]:
            self.token_bytes[i] = token
        self.split = regex.compile(PATTERN)
        self.any_gaps, self.single_gaps, self.unsplit = (
            tiktoken.Encoding("", pat_str=p, mergeable_ranks=ranks, special_tokens={})
            for p in (PATTERN, SINGLE_GAP_PATTERN, r"[\s\S]+"))

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text; null is an empty text."""
        if not text:
            return []
        if not self.added or not self.special.search(text):
            return self.encode_plain(text)
        return [i for s in self.special.split(text) if s
                for i in ([self.added[s]] if s in self.added else self.encode_plain(s))]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def encode_plain(self, text: str) -> list[int]:
        """The ids of a text in which special tokens' strings are text like any other."""
        lengths = list(map(len, text.split()))
        spaces = len(text) - sum(lengths)
        if max(lengths, default=0) > LEAF_CHARS or spaces > len(lengths) + LEAF_CHARS:
            return [i for stretch in self.split.findall(text) for i in self.encode_unsplit(stretch)]
        single = spaces == len(lengths) - 1
        return (self.single_gaps if single else self.any_gaps).encode_ordinary(text)

    def encode_unsplit(self, text: str, leaf: int = LEAF_CHARS) -> list[int]:
        """Encode a stretch without inner boundaries by halves, however long it is."""
        leaves = [text[a:a + leaf] for a in range(0, len(text), leaf)]
        if len(leaves) == 1:
            return self.unsplit.encode_ordinary(text)
        parts = self.unsplit.encode_ordinary_batch(leaves)
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return parts[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded halves' joined text.

        A token sequence is the encoding of its text when every two neighbours encode to
        themselves. A window that keeps its outermost tokens therefore fits both sides exactly;
        one that reaches both ends is the whole text."""
        width = 2
        while True:
            a, b = max(len(left) - width, 0), min(width, len(right))
            while a and self._inside_character(left[a]):
                a -= 1
            while b < len(right) and self._inside_character(right[b]):
                b += 1
            text = b"".join(map(self.token_bytes.__getitem__, left[a:] + right[:b])).decode()
            window = self.unsplit.encode_ordinary(text)
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            width *= 2

    def _inside_character(self, token: int) -> bool:
        """Whether a token begins with a later byte of a character."""
        return 0x80 <= self.token_bytes[token][0] < 0xC0


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself if
    it is printable Latin-1, else the next character from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@lru_cache(maxsize=1)
def worker_codec(tokenizer_json: str) -> Codec:
    """The codec of this worker process, built once for all its tasks."""
    return Codec(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every text: ``doc_id, n_tokens, ids``, with ids as little-endian unsigned 32-bit
    integers. Null texts count as empty."""
    return _coded(documents, tokenizer_path, "ids binary", lambda codec, ids: [packed(ids)])


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """As :func:`encode`, with the text ``decoded`` from the ids."""
    return _coded(documents, tokenizer_path, "ids binary, decoded string",
                  lambda codec, ids: [packed(ids), codec.decode(ids)])


def round_trip_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """As :func:`round_trip`, with SHA-256 digests in place of ids and text, for comparing runs and
    tokenizers: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return _coded(documents, tokenizer_path, "ids_sha256 string, decoded_sha256 string",
                  lambda codec, ids: [hashlib.sha256(b).hexdigest()
                                      for b in (packed(ids), codec.decode(ids).encode())])


def _coded(documents: DataFrame, tokenizer_path: str, schema: str, shown) -> DataFrame:
    """``doc_id``, ``n_tokens`` and what ``shown(codec, ids)`` gives for the columns of ``schema``."""
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    columns = [c.split() for c in schema.split(", ")]
    kinds = {"binary": pa.binary(), "string": pa.string()}

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(tokenizer.value)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part, counts, values = batch.slice(at, BATCH_ROWS), [], []
                for text in part["text"]:
                    ids = codec.encode(text.as_py())
                    counts.append(len(ids))
                    values.append(shown(codec, ids))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()),
                     *(pa.array(v, kinds[kind]) for v, (_, kind) in zip(zip(*values), columns))],
                    ["doc_id", "n_tokens", *(name for name, _ in columns)])

    return documents.select("doc_id", "text").mapInArrow(compute, f"doc_id long, n_tokens long, {schema}")
