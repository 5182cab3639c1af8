"""Token ids of a corpus in binary record files, for training jobs that read them in any order.

A data file is a run of records. Each is framed by its length and by checksums of the length and
of the payload, so that a torn or damaged record is noticed:

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload

The payload is one byte with the bytes per id (2 or 4) and the ids; all numbers are little-endian.
The offset index, a Parquet table beside the data files, says where each document's record is. It is
committed by Spark and names only files of tasks that finished, so files left by a lost executor are
never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scarcity.llm.bpe import read_tokenizer, worker_codec

INDEX = "doc_id long, file string, offset long, length long, n_tokens long"


def masked_crc(data: bytes) -> int:
    """A CRC-32 turned and shifted, since checksums of data that holds checksums are weak."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: list[int]) -> bytes:
    wide = max(ids, default=0) > 0xFFFF
    payload = bytes([4 if wide else 2]) + struct.pack(f"<{len(ids)}{'I' if wide else 'H'}", *ids)
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))])


def unframe(record: bytes) -> np.ndarray:
    """The ids of one record; a damaged one raises ``ValueError``."""
    length, payload = record[:8], record[12:-4]
    if (len(record) < 17 or struct.unpack("<Q", length)[0] != len(payload)
            or struct.unpack("<I", record[8:12])[0] != masked_crc(length)
            or struct.unpack("<I", record[-4:])[0] != masked_crc(payload)):
        raise ValueError("damaged token record")
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1)


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None) -> None:
    """Encode every text and write the ids to ``folder`` in ascending doc_id order, one data file
    per task, with the offset index in ``folder/index``. A document ends with ``end_id`` if given;
    null texts are empty. The folder must be one that every executor can reach."""
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    last = [] if end_id is None else [end_id]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(tokenizer.value)
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, offset = f"tokens-{uuid.uuid4().hex}.bin", 0
        with files.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    offsets, lengths, counts = [], [], []
                    for text in part["text"]:
                        ids = codec.encode(text.as_py()) + last
                        record = frame(ids)
                        out.write(record)
                        offsets.append(offset)
                        lengths.append(len(record))
                        counts.append(len(ids))
                        offset += len(record)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.array([name] * part.num_rows), pa.array(offsets, pa.int64()),
                         pa.array(lengths, pa.int64()), pa.array(counts, pa.int64())],
                        ["doc_id", "file", "offset", "length", "n_tokens"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def offset_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's record is, and ``start``: the ids of all documents before it."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), F.col("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    begins = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return (index.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(begins, "file")
            .select("doc_id", "file", "offset", "length", "n_tokens", (F.col("begin") + F.col("inside")).alias("start")))


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The records of any rows of the index: ``doc_id, start, n_tokens, ids_crc32, ids``, with ids
    as little-endian unsigned 32-bit integers and their CRC-32. Pass a shuffled or filtered index to
    read only some documents; each file is read front to back."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, data = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = []
                for file, offset, length in zip(*(part[c].to_pylist() for c in ("file", "offset", "length"))):
                    if file != name:
                        name, data = file, files.open_input_file(f"{root}/{file}")
                    data.seek(offset)
                    found.append(unframe(data.read(length)).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["start"], pa.array([len(i) // 4 for i in found], pa.int64()),
                     pa.array(map(zlib.crc32, found), pa.int64()), pa.array(found, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return (index.select("doc_id", "file", "offset", "length", "start")
            .repartition("file").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))
