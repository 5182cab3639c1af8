"""From crawled documents to token ids: each stage works on what the one before it kept.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet`` and returns the last
result. Between stages the documents are written to the shared folder, so a lost executor costs
the current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scarcity.llm import bpe, language_id, mixing, simhash
from scarcity.llm.queries import language_model, tokenizer_path
from scarcity.session import run_dir
from scarcity.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; ``lang`` stays as it was."""
    return language_id.keep_identified(docs, language_model(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near copies of each other, the one with the smallest doc_id. Repeated
    rows of that doc_id all stay."""
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: ``doc_id, n_tokens, ids``, ids as little-endian unsigned
    32-bit integers."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("source mixing", target_mix),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
