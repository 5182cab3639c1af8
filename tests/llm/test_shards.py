"""Shard placement against a plain version that lists each shard's slots by preference and deals them in turns."""

import xxhash
from pyspark.sql import functions as F

from scarcity.llm import sharding


def plain_table(names, slots):
    names = sorted(names)
    wishes = [iter([(xxhash.xxh64_intdigest(n, 1) + k * (xxhash.xxh64_intdigest(n, 2) % (slots - 1) + 1)) % slots
                    for k in range(slots)]) for n in names]
    taken = {}
    while len(taken) < slots:
        for name, wish in zip(names, wishes):
            if len(taken) < slots:
                taken[next(w for w in wish if w not in taken)] = name
    return [taken[i] for i in range(slots)]


def test_rows_get_the_shard_of_their_slot(spark):
    names = ["c", "a", "b", "long name", "é"]
    table = plain_table(names, 101)
    assert sharding.lookup_table(names, 101) == table
    rows = spark.range(500).select("id", F.lit(1).alias("slot"), F.lit("x").alias("shard"))
    out = sharding.assign_shards(rows, "id", names, 101).collect()
    slots = {r["id"]: r["s"] for r in spark.range(500).select("id", (F.pmod(F.xxhash64("id"), F.lit(101))).alias("s")).collect()}
    assert len(out) == 500 and all(r["slot"] == slots[r["id"]] and r["shard"] == table[r["slot"]] for r in out)
    assert sharding.assign_shards(rows.limit(0), "id", names, 101).count() == 0
