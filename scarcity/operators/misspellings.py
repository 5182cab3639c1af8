"""Products tracked under names a few letters apart.

Two texts at most k edits apart agree in one of k + 1 segments of the shorter text: the longer one holds
it too, moved by k places at most. Segments are therefore an exact index; the distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scarcity.functions import remove_ws
from scarcity.operators.snapshots import DATE
from scarcity.session import cut_lineage


def misspelled_products(listed: DataFrame, edits: int = 2, name: Column | None = None) -> DataFrame:
    """Pairs of products whose names are 1 to ``edits`` edits apart and hold the same digits in the same
    order, since another strength is another product: ``product_name, other_name, edits, days, other_days,
    common_days``.

    ``listed`` has a row per product and date on which it was listed. Names that differ only in white
    space and case are one product, shown by its least name. White space and case make no edits. A
    misspelling seldom stands beside the right name, so few common days hint at one.

    ``name`` makes a product's name of the columns beside the date, by default ``product_name`` as it is. It is
    computed once per spelling. ``listed`` is read twice: for its spellings, then for the days of those in pairs."""
    spelling = [c for c in listed.columns if c != DATE]
    # Materialised step by step: Spark would else compute names before rows are made distinct, and once for each use.
    spellings = cut_lineage(listed.select(*spelling).distinct())
    named = cut_lineage(spellings.withColumn("name", F.col("product_name") if name is None else name))
    named = named.where("name <> ''").withColumn("text", F.lower(remove_ws("name")))
    products = cut_lineage(named.groupBy("text").agg(F.min("name").alias("name"))
                           .withColumns({"length": F.length("text"), "digits": F.regexp_replace("text", "[^0-9]", "")}))

    def begin(part):
        return F.floor(F.col("of_length") * part / (edits + 1)).cast("int")

    part = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("part")
    size = begin(F.col("part") + 1) - begin(F.col("part"))
    key = ["digits", "of_length", "part", "segment"]
    index = (products.withColumn("of_length", F.col("length")).select("*", part)
             .withColumn("segment", F.substr("text", begin(F.col("part")) + 1, size)).select(*key, F.col("text").alias("shorter")))
    probes = (products.select("*", F.explode(F.sequence(F.greatest(F.col("length") - edits, F.lit(0)), "length")).alias("of_length"))
              .select("*", part).select("*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("moved"))
              .withColumn("at", begin(F.col("part")) + F.col("moved")).where("at >= 0")
              .withColumn("segment", F.substr("text", F.col("at") + 1, size)).select(*key, F.col("text").alias("longer")).distinct())
    near = (index.join(probes, key).where("shorter <> longer")
            .select(F.least("shorter", "longer").alias("a"), F.greatest("shorter", "longer").alias("b")).distinct()
            .withColumn("edits", F.levenshtein("a", "b", edits).cast("bigint")).where("edits > 0"))
    near = cut_lineage(near)

    # Only the days of products in pairs are needed.
    paired = named.join(near.select(F.explode(F.array("a", "b")).alias("text")).distinct(), "text").select(*spelling, "text")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"p.{c}")) for c in spelling]
    days = cut_lineage(listed.where(F.col(DATE).isNotNull()).alias("l").join(paired.alias("p"), same).select("text", DATE).distinct())
    common = (near.join(days.withColumnRenamed("text", "a"), "a").join(days.withColumnRenamed("text", "b"), ["b", DATE])
              .groupBy("a", "b").agg(F.count("*").alias("common_days")))
    counted = products.join(days.groupBy("text").agg(F.count("*").alias("days")), "text", "left").withColumn("days", F.coalesce("days", F.lit(0)))
    one, other = (counted.select(F.col("text").alias(t), F.struct("name", "days").alias(f"{t}_product")) for t in "ab")
    pairs = near.join(common, ["a", "b"], "left").join(one, "a").join(other, "b").select(
        "edits", F.coalesce("common_days", F.lit(0)).alias("common_days"),
        F.least("a_product", "b_product").alias("first"), F.greatest("a_product", "b_product").alias("second"))
    return pairs.select(F.col("first.name").alias("product_name"), F.col("second.name").alias("other_name"), "edits",
                        F.col("first.days").alias("days"), F.col("second.days").alias("other_days"), "common_days")
