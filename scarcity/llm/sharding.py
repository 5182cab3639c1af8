"""Stable placement of documents on named shards through a lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. The shards
take turns, each claiming the first free slot in its order, until the table is full. All shards
hold nearly the same number of slots, and adding or removing one moves few others.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot. ``slots`` is a prime, well above the number of shards. The
    result depends on the set of names, not on their order."""
    names = sorted(set(shards))
    if not names or len(names) > slots:
        raise ValueError("name at least one shard, and no more than there are slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    at = [xxhash.xxh64_intdigest(n, 1) % slots for n in names]
    skip = [xxhash.xxh64_intdigest(n, 2) % (slots - 1) + 1 for n in names]
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for i in range(min(free, len(names))):
            while table[at[i]] is not None:
                at[i] = (at[i] + skip[i]) % slots
            table[at[i]] = names[i]
            free -= 1
    return table


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``key``, its ``slot`` and its ``shard``, one row per input row. A null key has a slot
    like any other. The broadcast table holds ``slots`` rows, whatever the input."""
    table = rows.sparkSession.createDataFrame(
        list(enumerate(lookup_table(shards, slots))), "slot int, shard string")
    placed = rows.select(key, F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(key, "slot", "shard")
