"""Language, SimHash, mixing, sharding and tokens on made-up texts, with odd rows among them."""

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scarcity.llm import bpe, language_id, mixing, sharding, simhash, token_records
from scarcity.session import run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, _copies int, bits string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = {"aa": "lorem ipsum dolor sit amet elit".split(), "bb": "żółw gęś źrebię ćma jeż łoś".split()}


def documents(spark, rows):
    """Texts by id, with columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, lang, source, 7, "x") for i, t, lang, source in rows], DOCUMENTS)


def prose(lang, seed, words=40):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


@pytest.fixture(scope="module")
def odd(spark):
    long = prose("aa", 1, 30_000)
    return documents(spark, [(1, None, "aa", "s"), (2, "", None, None), (3, "!!! 12", "bb", "s"), (4, long, "aa", "s"),
                             (5, long, "aa", "s"), (5, long, "aa", "s"), (6, "é" * 5000, None, ""), (7, "a  b\n\n", "aa", "s")])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(("aa", "bb")[i % 2], i), ("aa", "bb")[i % 2], "s") for i in range(300)]
    return language_id.fit(documents(spark, rows))


def test_languages_of_unseen_texts(spark, model):
    rows = [(i, prose(("aa", "bb")[i % 2], i, 8), None, None) for i in range(1000, 1100)]
    out = language_id.identify(documents(spark, rows), model).collect()
    assert all(r.lang == ("aa", "bb")[r.doc_id % 2] and r.accepted and 0.9 < r.score <= 1 for r in out) and len(out) == 100


def test_strange_and_empty_texts_are_rejected(spark, model, odd):
    noise = documents(spark, [(9, " ".join("qxzkw" * 9 for _ in range(20)), "aa", "s")])
    out = {r.doc_id: r for r in language_id.identify(odd.union(noise), model).collect()}
    assert [out[i].lang for i in (1, 2, 3)] == ["und"] * 3 and [out[i].score for i in (1, 2, 3)] == [0, 0, 0]
    assert [out[i].accepted for i in (1, 2, 3, 4, 9)] == [False, False, False, True, False]
    kept = language_id.keep_identified(odd, model)
    assert kept.columns == odd.columns and {4, 5} <= {r.doc_id for r in kept.collect()}
    assert language_id.fit(odd.limit(0)) is None and language_id.identify(odd, None).count() == 8


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, odd):
    base, r = prose("aa", 5, 300).split(), random.Random(3)
    rows = [(100 + i, " ".join(w if r.random() > 0.01 else "new" for w in base), None, None) for i in range(80)]
    table = documents(spark, rows).union(odd)
    prints = {row.doc_id: plain_fingerprint(row.text) for row in table.collect()}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    out = simhash.near_duplicates(table).collect()
    assert len(out) == table.count()
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" and r.component_id == component[r.doc_id] for r in out)
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_blocks_of_a_large_bucket_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    chain = [0]
    for bit in range(40):
        chain.append(chain[-1] ^ (1 << bit % 30) ^ (1 << 33 + bit % 17))
    table = spark.createDataFrame([(i,) for i in set(chain)], "bits long")
    edges = simhash._links(table, 3).collect()
    reached, before = {0}, set()
    while reached != before:
        before, reached = reached, reached | {x for e in edges for x in e if reached & set(e)}
    assert reached == set(chain)


def test_source_targets_equal_repeated_sharing(spark):
    """Targets found in one pass equal those of sharing the excess again until no source is above its ceiling."""
    chance = random.Random(9)
    for count in (1, 2, 7, 12):
        sizes = {f"s{i:02}": chance.choice([0, 1, 10, 1000, 100_000]) for i in range(count)}
        rows = [(source, size) for source, size in sizes.items()] + [(None, 50), (None, 7)]
        got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
        sizes[None] = 57
        weights = {source: 1 + i % 3 for i, source in enumerate(sizes)}
        full, left = set(), sum(sizes.values())
        while True:
            share = sum(w for s, w in weights.items() if s not in full)
            want = {s: 3 * sizes[s] if s in full else left * w / share for s, w in weights.items()}
            above = {s for s in want if s not in full and want[s] > 3 * sizes[s]}
            if not above:
                break
            full |= above
            left -= sum(3 * sizes[s] for s in above)
        assert got == pytest.approx(want)


def test_mix_comes_near_its_targets(spark):
    sizes = [(i, " ".join("w" * (i % 97 + 1)), None, "hot" if i % 3 else ("b", "tiny", None)[i // 3 % 3 if i < 900 else 0])
             for i in range(3000)]
    table = documents(spark, sizes)
    out = mixing.mix(table.repartition(7))
    assert sorted(out.collect(), key=str) == sorted(mixing.mix(table).collect(), key=str)
    by = {r.source: r for r in out.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max("copies").alias("most")).collect()}
    assert abs(sum(r.target for r in by.values()) - sum(r["size"] for r in by.values())) < 1e-3
    assert all(abs(r.taken - r.target) < 100 and r.most <= 3 and r.target <= 3 * r["size"] for r in by.values())
    assert by["tiny"].target == 3 * by["tiny"]["size"]
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns and mixed.count() == out.agg(F.sum("copies")).first()[0]


def test_mix_of_odd_and_empty_tables(spark, odd):
    out = {r.doc_id: r for r in mixing.mix(odd).collect()}
    assert len(out) == 7 and out[1].size == out[2].size == 0 and out[7].size == 2
    assert mixing.mix(odd.limit(0)).count() == 0
    assert mixing.mix(documents(spark, [(1, None, None, None)])).first().target == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    table, fewer = sharding.lookup_table(names, 5003), sharding.lookup_table(names[1:], 5003)
    counts = [table.count(n) for n in names]
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(table, fewer) if a != "s0")
    assert moved < 0.1 * len(table)
    rows = spark.createDataFrame([(1, 0), (None, 0), (1, 0)], "id long, slot int")
    out = sharding.assign_shards(rows, "id", names).collect()
    assert len(out) == 3 and len({r.shard for r in out if r.id}) == 1 and all(r.shard for r in out)


def test_tokens_equal_the_library(spark, odd):
    library, codec = Tokenizer.from_file(TOKENIZER), bpe.Codec(bpe.read_tokenizer(TOKENIZER))
    r = random.Random(4)
    texts = ["".join(r.choices("ab c'.,\n\t É9　語😀", k=n)) for n in (5, 50, 500) for _ in range(60)]
    texts += ["<|endoftext|> a<|endoftext|>", "a  b", " x \n y", "語" * 4000, "".join(r.choices("abcthe", k=9000))]
    texts += [r.text or "" for r in odd.collect()]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids and codec.decode(ids) == library.decode(ids, skip_special_tokens=False)
    for leaf in (1, 2, 7, 100):
        assert codec.encode_unsplit(texts[-9], leaf) == library.encode(texts[-9], add_special_tokens=False).ids
    wanted = sorted((r.doc_id, r.text or "") for r in odd.collect())
    assert sorted((r.doc_id, r.decoded) for r in bpe.round_trip(odd, TOKENIZER).collect()) == wanted


def test_token_files_round_trip(spark, odd):
    library, folder = Tokenizer.from_file(TOKENIZER), run_dir(spark, "test-tokens")
    token_records.write_token_files(odd, folder, TOKENIZER, end_id=2)
    index = token_records.offset_index(spark, folder)
    out = sorted(token_records.read_token_files(index, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in out] == [1, 2, 3, 4, 5, 5, 6, 7]
    texts, start = {r.doc_id: r.text or "" for r in odd.collect()}, 0
    for row in out:
        ids = np.array([*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_records.read_token_files(index.where("doc_id = 4"), folder).count() == 1


def test_damaged_records_are_noticed():
    record = token_records.frame([1, 70000, 3])
    assert token_records.unframe(record).tolist() == [1, 70000, 3]
    for at in range(len(record)):
        with pytest.raises(ValueError):
            token_records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1:])


@pytest.mark.parametrize("gap", [" ", "\n", " \n\t"])
def test_long_white_space_has_the_library_ids(gap):
    library, codec = Tokenizer.from_file(TOKENIZER), bpe.Codec(bpe.read_tokenizer(TOKENIZER))
    text = "a" + gap * (2_000_000 // len(gap)) + "b"
    assert codec.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_long_texts_are_measured_in_parts(model, monkeypatch):
    texts = [prose("aa", 1, 2000), None, prose("bb", 2, 30), "?" * 5000, "1 " * 3000 + prose("bb", 3, 900)]
    whole, lengths = model.measure(texts)
    monkeypatch.setattr(language_id, "CHUNK_CHARS", 1000)
    parts, same = model.measure(texts)
    assert abs(whole - parts).max() < 0.2 and abs(lengths - same).max() < 20
    assert model.judge(texts)[0] == ["aa", "und", "bb", "und", "bb"]


def test_runs_computed_when_met_have_the_same_bits(spark, model, monkeypatch):
    monkeypatch.setattr(language_id, "READY_BITS", 20)
    rows = [(i, prose(("aa", "bb")[i % 2], i), ("aa", "bb")[i % 2], "s") for i in range(300)]
    texts = [prose("aa", 900, 50), prose("bb", 901, 50)]
    assert np.allclose(language_id.fit(documents(spark, rows)).measure(texts)[0], model.measure(texts)[0], atol=1e-4)
