"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies. Their running total over the
source's documents, shifted by one random offset, crosses a whole number once per copy taken.
Documents are lined up by size, so that small and large ones are taken in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scarcity.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
STRANDS = 64
OFFSETS = 32


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), ceiling: int = 3) -> DataFrame:
    """The words to take from each source of ``sized (source, size)``: ``source``,
    ``source_size``, ``target``.

    Sources in code-point order, null last, get ``weights`` in turn and share the words of all
    sources by them. A share stops at ``ceiling`` times the source's own words, and the rest is
    shared again. The windows run over one row per source."""
    everything = Window.partitionBy()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")),
        "most": F.col("source_size") * ceiling})
    # With the sources that fill up first in front, the level that the open sources reach
    # rises while sources fill up and falls afterwards: its peak is the level that holds.
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (weighed.withColumn("level", left / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), ceiling: int = 3,
        seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target,
    copies``, with ``size`` in words.

    Null and blank texts have size 0; a null source is a source of its own. Of ``OFFSETS``
    random offsets per source, the one whose copies come nearest to the target is added. Since it
    is chosen, a document's copies are its expected ones only nearly, not exactly, over many seeds. The
    same table and seed give the same mix, however the rows are partitioned. Repeated rows
    count as documents of their own."""
    sized = cut_lineage(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sized, weights, ceiling))

    # A source's line runs through size classes (the leading four bits of the size) and, within
    # a class, through strands of documents. Each strand is numbered on its own.
    width = F.length(F.bin("size"))
    lined = sized.withColumns({
        "class": width * 16 + F.expr("shiftright(size, greatest(length(bin(size)) - 4, 0))").cast("int"),
        "strand": F.pmod(F.xxhash64("doc_id"), F.lit(STRANDS)).cast("int")})
    strand = ["source", "class", "strand"]
    before = Window.partitionBy("source").orderBy("class", "strand").rowsBetween(Window.unboundedPreceding, -1)
    begins = (lined.groupBy(*strand).agg(F.count("*").alias("rows"))
              .withColumn("begin", F.coalesce(F.sum("rows").over(before), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(*[F.col(c).alias(f"_{c}") for c in strand], "begin", "source_size", "target"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in strand]
    place = F.row_number().over(Window.partitionBy(*strand).orderBy("size", "doc_id"))
    numbered = cut_lineage(
        lined.withColumn("place", place).join(begins, same)
        .select("doc_id", "source", "size", "source_size", "target",
                (F.col("begin") + F.col("place")).alias("place"),
                F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                .otherwise(0.0).alias("rate")))

    def offset(k):
        return F.pmod(F.xxhash64("source", F.lit(seed), k), F.lit(1 << 20)) / F.lit(float(1 << 20))

    def copies(k):
        return (F.floor(offset(k) + F.col("place") * F.col("rate"))
                - F.floor(offset(k) + (F.col("place") - 1) * F.col("rate")))

    misses = [F.abs(F.sum(F.col("size") * copies(F.lit(k))) - F.first("target")) for k in range(OFFSETS)]
    chosen = (numbered.groupBy("source").agg(F.array(*misses).alias("misses"))
              .select(F.col("source").alias("of"),
                      (F.array_position("misses", F.array_min("misses")) - 1).cast("int").alias("k")))
    return (numbered.join(chosen, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", copies(F.col("k")).alias("copies")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as :func:`mix` takes it, with all its columns.
    Rows that share a doc_id are taken alike."""
    taken = (mix(documents, **options).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
             .where("copies > 0"))
    each = F.explode(F.array_repeat(F.lit(1), taken["copies"]))
    unused = "_" * (1 + max(map(len, documents.columns)))
    return (documents.join(taken, documents["doc_id"].eqNullSafe(taken["doc_id"]))
            .select(*[documents[f"`{c}`"] for c in documents.columns], each.alias(unused)).drop(unused))
