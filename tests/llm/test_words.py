"""Quality rules and spelling variants on made-up texts, against plain versions."""

import collections
import os
import random
import re
import zlib

import pytest

from scarcity.llm import fertility, spelling, token_units
from scarcity.llm.bpe import read_tokenizer
from tests.llm.test_texts import TOKENIZER, documents, odd, prose

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabularies():
    return token_units.Vocabularies(read_tokenizer(TOKENIZER), token_units.read_piece_model(PIECES))


def odd_strings(seed, count):
    r = random.Random(seed)
    return ["".join(r.choices("ab c'.,\n\t É9　語😀\xa0\x1c▁", k=r.choice((3, 20, 100)))) for _ in range(count)]


def test_units_encode_as_whole_texts(vocabularies):
    for text in odd_strings(1, 2000):
        encoded = vocabularies.encode(token_units.CUT.split(text))
        assert [i for a, _ in encoded for i in a] == vocabularies.codec.encode_plain(" " + text)
        assert [i for _, b in encoded for i in b] == vocabularies.pieces.encode(text)


def plain_counts(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
    runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines)), len(repeated)]


def test_base_counts_equal_plain_ones():
    r = random.Random(2)
    texts = odd_strings(3, 300) + [" ".join(r.choices("ab#", k=n)) for n in (7, 8, 9, 16, 40, 90) for _ in range(40)]
    texts += ["", "a\n\na\n \n \na", "x " * 500, "a b c d e f g h " * 2]
    assert [fertility.base_counts(t) for t in texts] == [plain_counts(t) for t in texts]


def test_texts_that_fit_their_language_are_kept(spark, odd):
    rows = [(100 + i, prose("aa", i, 30 + i), "aa", "s") for i in range(200)]
    rows += [(900, " ".join(f"&{w.upper()}$#" for w in prose("aa", 7, 90).split()), "aa", "s"), (901, "lorem ipsum " * 90, "aa", "s"),
             (902, " ".join(chr(0x12000 + i) for i in range(60)), "aa", "s")]
    out = fertility.judge(documents(spark, rows).union(odd), TOKENIZER, PIECES).collect()
    kept = {r.doc_id: r.kept for r in out}
    assert len(out) == len(rows) + 8 and all(kept[100 + i] for i in range(200))
    assert not any(kept[i] for i in (1, 2, 3, 7, 900, 901, 902))
    assert {r.doc_id for r in out if r.base_failed} >= {1, 2, 3, 7, 901} and all(r.kept is not None for r in out)
    assert fertility.judge(odd.limit(0), TOKENIZER, PIECES).count() == 0


def plain_forms(rows):
    counts = collections.Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 97 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += len(word) >= 5
    counts = {w: n for w, n in counts.items() if n >= 3}
    letters = [*sorted(set("".join(counts))), ""]
    out = {}
    for word, n in counts.items():
        near = {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for c in letters for k in (0, 1)}
        near = sorted((w for w in near - {word} if w in counts), key=lambda w: (-counts[w], w))
        usual = near and counts[near[0]] >= 2 * n
        out[word] = (near[0] if usual else None, n, len(near), counts[near[0]] if usual else None)

    def root(word):
        return root(out[word][0]) if out[word][0] else word
    return {(w, form, root(w), n, near, form_n) for w, (form, n, near, form_n) in out.items()}


def test_spelling_forms_equal_all_pairs(spark, odd, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", 16)
    r = random.Random(5)
    stems = ["".join(r.choices("abeé", k=r.randint(5, 9))) for _ in range(60)] + ["x" * 80, "Ümlaut÷", "STRASSE"]
    texts = [(100 + i, " ".join(w[:k] + r.choice(["", "a", "b"]) + w[k + r.randint(0, 1):] if r.random() < 0.3 else w
                                for w in r.choices(stems, range(1, 64), k=200) for k in [r.randrange(len(w))]), None, None)
             for i in range(120)]
    texts.append((99, "chain " * 5 + "chainy " * 12 + "chainyz " * 30, None, None))
    table = documents(spark, texts).union(odd)
    out = [tuple(row) for row in spelling.spelling_forms(table).collect()]
    wanted = plain_forms((row.doc_id, row.text) for row in table.collect())
    assert len(out) == len(wanted) > 300 and set(out) == wanted
    assert any(form and root != form for _, form, root, *_ in out)
    assert spelling.spelling_forms(table.limit(0)).count() == 0
