"""Comparing the rows of a bucket with each other, however large the bucket is."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, item: Column, limit: int) -> DataFrame:
    """Cut each bucket into blocks that together hold every two of its rows.

    ``members`` has ``bucket`` and the bucket's row count ``size``. A bucket of up to ``limit``
    rows is one block. A larger one is dealt into parts of about ``limit`` rows, and each two
    parts make a block, so that many tasks share its work. Rows gain ``part`` and the block's
    ``first`` and ``second`` part, and arrive sorted by block: see :func:`blocks`.
    """
    parts = F.ceil(F.col("size") / F.lit(limit)).cast("int")
    dealt = (members.withColumn("part", F.pmod(F.xxhash64(item), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))))
    keys = ["bucket", "first", "second"]
    return (dealt.withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")})
            .drop("other", "size")
            .repartition(*keys).sortWithinPartitions(*keys))


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks from sorted batches, each with the offsets at which its blocks
    begin, and its length as the last offset."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        starts = _starts(table)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        rest = table.slice(starts[-1])
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])


def _starts(table: pa.Table) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for name in ("bucket", "first", "second"):
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
