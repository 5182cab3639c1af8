"""Each operator applied to its whole table, with production parameters: ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scarcity.llm import (alignment, bpe, fertility, language_id, metric_tree, mixing, sharding, simhash,
                          spelling, spherical_caps, token_records)
from scarcity.session import run_dir
from scarcity.sources.tables import read_table

SHARDS = [f"shard-{i:05d}" for i in range(1024)]
END_OF_TEXT = 2


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_path() -> str:
    """The piece vocabulary with byte fallback in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out():
    """Every third document by a checksum of its id is kept from training, to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def language_model(documents: DataFrame) -> language_id.LanguageModel | None:
    return language_id.fit(documents.where(~held_out()))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score, accepted``."""
    documents = read_table(spark, folder, "documents")
    return language_id.identify(documents, language_model(documents)).select(
        "doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document: ``doc_id, slot, shard``."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), "doc_id", SHARDS)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token records and read it back: ``doc_id, start, n_tokens, ids_crc32``."""
    out = run_dir(spark, "token-files")
    token_records.write_token_files(read_table(spark, folder, "documents"), out, tokenizer_path(), END_OF_TEXT)
    index = token_records.offset_index(spark, out)
    return token_records.read_token_files(index, out).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector: ``query_id, rank, vec_id, score``."""
    return metric_tree.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of cosine 0.95 or more: ``vec_id, n_links, component_id, kept``."""
    return spherical_caps.near_duplicates(read_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with fingerprints at most three bits apart share a ``component_id``."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), tokenizer_path())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document, against its source's target."""
    return mixing.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repeats and fit to public vocabularies of every document, and whether it is ``kept``."""
    return fertility.judge(read_table(spark, folder, "documents"), tokenizer_path(), piece_model_path())


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word of the corpus that is one letter away from a more frequent one."""
    return spelling.spelling_forms(read_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens line up in two vocabularies, and how usual its token pairs are."""
    return alignment.align_corpus(read_table(spark, folder, "documents"), tokenizer_path(), piece_model_path())
