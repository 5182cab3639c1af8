"""Token alignment of made-up texts against a plain version with the tokenizers' own libraries."""

import collections
import hashlib
import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scarcity.llm import alignment
from tests.llm.test_texts import TOKENIZER, documents, odd, prose
from tests.llm.test_words import PIECES, odd_strings


def token_bytes(text):
    """Both libraries' ids and tokens for a space and the text; the first's tokens by their offsets."""
    library, pieces = Tokenizer.from_file(TOKENIZER), SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    shown = {}
    for token in {t for t in library.get_vocab() if len(t) == 1}:
        shown[token] = ord(token) if ord(token) < 256 else None
    hidden = sorted(t for t, b in shown.items() if b is None)
    shown |= dict(zip(hidden, sorted(set(range(256)) - {b for b in shown.values() if b is not None})))

    def of(text):
        a = library.encode(" " + text, add_special_tokens=False)
        b = pieces.encode(text)
        names = [pieces.id_to_piece(i) for i in b]
        return (a.ids, [bytes(shown[c] for c in t) for t in a.tokens], b,
                [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for n, i in zip(names, b)])
    return of(text)


def ends(tokens):
    return [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]


def plain(rows):
    counts, found = collections.Counter(), []
    for doc_id, text in rows:
        a, a_bytes, b, b_bytes = token_bytes(text) if text else ([], [], [], [])
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append((doc_id, 0, 0, 0, [], ""))
            continue
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        links = [(x, y) for x, xe, xb in zip(a, a_ends, a_bytes) for y, ye, yb in zip(b, b_ends, b_bytes)
                 if xe - len(xb) < ye and ye - len(yb) < xe]
        counts.update(links)
        shared = sorted(set(a_ends) & set(b_ends))
        groups = ";".join("|".join(",".join(str(i) for i, e in zip(ids, at) if low < e <= high) for ids, at in ((a, a_ends), (b, b_ends)))
                          for low, high in zip([0, *shared], shared))
        found.append((doc_id, len(a), len(b), len(shared), links, hashlib.sha256(groups.encode()).hexdigest()))
    best = collections.Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return sorted((i, a, b, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
                  for i, a, b, g, links, digest in found)


def test_alignment_equals_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    monkeypatch.setattr(alignment, "RUN_CHARS", 200)
    texts = [*odd_strings(8, 60), *(prose(("aa", "bb")[i % 2], i, 12) for i in range(40)), None, "", "<|endoftext|> <s> a", "x" * 90, " ", "a▁b"]
    rows = [(i, t, None, None) for i, t in enumerate(texts)] + [(5, texts[5], None, None), (7, prose("aa", 3), None, None)]
    random.Random(1).shuffle(rows)
    table = documents(spark, rows).repartition(5)
    out = alignment.align_corpus(table, TOKENIZER, PIECES)
    assert sorted(map(tuple, out.collect())) == plain((r[0], r[1]) for r in rows)


def test_alignment_of_odd_and_empty_tables(spark, odd):
    out = alignment.align_corpus(odd, TOKENIZER, PIECES).collect()
    assert len(out) == 8 and {r.doc_id for r in out if not r.n_a} == {1, 2}
    assert all(r.n_links == r.n_a + r.n_b - r.n_groups for r in out)
    assert alignment.align_corpus(odd.limit(0), TOKENIZER, PIECES).count() == 0
