"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits are linked.

The 64 bits are cut into two halves. Of two fingerprints at most three bits apart, one half
differs in at most one bit, so the halves agree once that bit is left out. Each fingerprint is
indexed under its halves with every single bit left out in turn; equality finds the candidates,
and the full distance decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scarcity.llm.buckets import blocks, pair_blocks
from scarcity.llm.components import connected_components, spanning_links
from scarcity.session import cut_lineage

SEED = 42
BLOCK_ROWS = 2048


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of UTF-8 text: A-Z lower-cased, words between ASCII white space, overlapping
    runs of ``shingle`` words with repeats. A bit is set if it is set in over half of the
    runs' hashes. Fewer words make one run; no words give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest, votes = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 65536):
        hashes = b"".join([digest(joined[a:b], SEED)
                           for a, b in zip(starts[at:at + 65536], ends[at:at + 65536])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)`` with the fingerprint as a signed long."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle)
                                for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))],
                                             ["doc_id", "bits"])

    return documents.select("doc_id", "text").mapInArrow(compute, "doc_id long, bits long")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id reachable over links of at most ``max_bits`` (0 to 3) differing bits.

    Null and blank texts have the fingerprint zero and are linked like any other. Repeated
    rows give repeated rows; an empty table gives an empty result."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one bit left out find distances up to 3")
    prints = cut_lineage(fingerprints(documents, shingle))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    stars = connected_components(_links(distinct, max_bits))
    classed = (distinct.join(stars.withColumnRenamed("id", "bits"), "bits", "left")
               .withColumn("component", F.coalesce("component", "bits")))
    lowest = classed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_bits = classed.join(lowest, "component").select("bits", "component_id")
    return prints.join(by_bits, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def _variants(distinct: DataFrame) -> DataFrame:
    """Each fingerprint under its 64 halves with one bit left out: ``(bucket, bits)``. The rows grow
    64-fold, so they are dealt to all tasks first: by size alone they would be joined into few."""
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bit = F.col("bit")
    half = F.expr("shiftrightunsigned(bits, (bit div 32) * 32) & 4294967295")
    left_out = half.bitwiseAND(F.expr("~shiftleft(1L, bit % 32)"))
    return (distinct.select("bits").repartition(tasks)
            .select("bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
            .select(F.expr("shiftleft(cast(bit as bigint), 32)").bitwiseOR(left_out).alias("bucket"), "bits"))


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other."""
    variants = _variants(distinct)
    shared = cut_lineage(variants.groupBy("bucket")
                         .agg(F.count("*").alias("size"), F.min("bits").alias("a"), F.max("bits").alias("b"))
                         .where("size > 1"))
    twos = shared.where((F.col("size") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    members = variants.join(shared.where("size > 2").select("bucket", "size"), "bucket")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in blocks(batches):
            a, b = _close_pairs(table["bits"].to_numpy(), table["part"].to_numpy(),
                                table["first"].to_numpy() != table["second"].to_numpy(), starts, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    found = pair_blocks(members, F.col("bits"), BLOCK_ROWS).mapInArrow(compare, "a long, b long")
    return twos.select("a", "b").union(found)


def _close_pairs(bits: np.ndarray, part: np.ndarray, crossed: np.ndarray, starts: np.ndarray,
                 max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare every two rows of each block, all blocks at once: first neighbours, then rows
    two apart, and so on. Returns spanning links."""
    ends = np.repeat(starts[1:], np.diff(starts))
    at, step, a, b, held = np.arange(len(bits)), 1, [], [], 0
    while len(at := at[at + step < ends[at]]):
        other = at + step
        near = np.bitwise_count(bits[at] ^ bits[other]) <= max_bits
        near &= ~crossed[at] | (part[at] != part[other])
        a.append(bits[at[near]])
        b.append(bits[other[near]])
        held += len(a[-1])
        if held > 1 << 20:
            x, y = spanning_links(np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
        step += 1
    if not a:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return spanning_links(np.concatenate(a), np.concatenate(b))
