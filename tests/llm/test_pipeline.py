"""The corpus pipeline on made-up documents: what each stage keeps."""

import corpus_pipeline
from tests.llm.test_texts import documents, prose


def test_stages_keep_clean_documents_once(spark):
    copy = prose("aa", 7, 200)
    rows = [(i, prose(("aa", "bb")[i % 2], i, 60), ("aa", "bb")[i % 2], f"s{i % 3}") for i in range(200)]
    rows += [(300, copy, "aa", "s0"), (301, copy, "aa", "s1"), (302, None, "aa", "s1"), (303, "?!", None, None)]
    docs = documents(spark, rows)
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language identification"](spark, docs, "")
    assert {r.doc_id for r in known.collect()} == {*range(200), 300, 301}
    distinct = stages["near-duplicate removal"](spark, known, "")
    assert {r.doc_id for r in distinct.collect()} == {*range(200), 300}
    mixed = stages["source mixing"](spark, distinct, "")
    assert docs.columns == known.columns == distinct.columns == mixed.columns
    assert stages["tokenization"](spark, mixed, "").count() == mixed.count() > 0
