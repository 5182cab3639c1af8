"""Daily CSV files, as received, turned into archive lines.

Files come from many senders: with or without a byte order mark, with their own column order,
with quoted line breaks, or cut off in the middle. Each file is parsed where it is read; broken
records are kept apart with a reason.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = ("product_name", "status", "date_scraped", "source")
BATCH_FILES = 64
_QUOTED = re.compile(r'"((?:[^"]|"")*+)(")?')
_PLAIN = re.compile(r"[^,\n]*")


def parse_records(content: str | None) -> Iterator[tuple[list[str], str | None]]:
    """Each record's fields, and why it is broken or None. Empty lines are no records."""
    text = (content or "").removeprefix("\ufeff")
    at, end = 0, len(text)
    while at < end:
        if text.startswith(("\n", "\r\n"), at):
            at = text.index("\n", at) + 1
            continue
        fields, reason = [], None
        while True:
            quoted = _QUOTED.match(text, at)
            if quoted:
                at = quoted.end()
                reason = reason or (None if quoted[2] else "open_quote")
            rest = _PLAIN.match(text, at)
            at = rest.end()
            tail = rest[0].removesuffix("\r") if text.startswith("\n", at) else rest[0]
            if quoted and tail:
                reason = reason or "text_after_quote"
            fields.append(quoted[1].replace('""', '"') if quoted else tail)
            if not text.startswith(",", at):
                break
            at += 1
        yield fields, reason
        at += 1


def _lines(content: str | None) -> Iterator[tuple]:
    header: dict[str, int] = {}
    width = 0
    for number, (fields, reason) in enumerate(parse_records(content), 1):
        if number == 1:
            width = len(fields)
            for i, name in enumerate(fields):
                header.setdefault(name, i)
            continue
        reason = reason or (None if len(fields) == width else "field_count")
        values = [None if reason or f not in header else fields[header[f]] or None for f in FIELDS]
        yield (number, *values, reason)


def parsed_csv_files(files: DataFrame) -> DataFrame:
    """Every record after the header of ``files (file_id, file_name, received_at, content)``:
    ``file_id, file_name, line_no, product_name, status, date_scraped, source, ingested_at, reason``.
    Empty fields are null, others unchanged; ``reason`` is null unless the record is broken."""
    kept = files.select("file_id", "file_name", F.col("received_at").alias("ingested_at"), "content")
    schema = T.StructType([kept.schema["file_id"], kept.schema["file_name"], kept.schema["ingested_at"],
                           T.StructField("line_no", T.LongType()),
                           *(T.StructField(name, T.StringType()) for name in (*FIELDS, "reason"))])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH_FILES):
                part = batch.slice(begin, BATCH_FILES)
                rows = [(i, *line) for i, text in enumerate(part["content"]) for line in _lines(text.as_py())]
                owner, number, *texts = zip(*rows) if rows else [()] * (3 + len(FIELDS))
                owner = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(part[name].take(owner) for name in ("file_id", "file_name", "ingested_at")),
                     pa.array(number, pa.int64()), *(pa.array(t, pa.string()) for t in texts)], schema.names)

    return kept.mapInArrow(parse, schema).select(
        "file_id", "file_name", "line_no", *FIELDS, "ingested_at", "reason")
