"""Token sequences as length-delimited binary records, with an offset index for shuffled reads.

A shard file is a run of records, each framed as

    length of the payload    uint64
    masked CRC-32 of the length bytes    uint32
    payload: document id int64, ids before it in the shard int64, bytes per id int64, ids
    masked CRC-32 of the payload    uint32

all little-endian. The index is a Parquet table with one row per record (shard, offset,
length, document id, number of ids), so a reader can fetch any records in any order. It is
written last and names only the files of finished tasks: what a lost or repeated task left
behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.batches import batch_of, map_batches
from tickbars.llm.tokens import encoder

FRAME, HEAD, CHECK = "<QI", "<qqq", "<I"
FRAME_SIZE, HEAD_SIZE, CHECK_SIZE = map(struct.calcsize, (FRAME, HEAD, CHECK))
INDEX = "shard string, part int, file_no int, first_id long, offset long, length long, doc_id long, n_tokens long"
READ = "doc_id long, start long, n_tokens long, ids_crc32 long"
SHARD_BYTES = 256 << 20


def masked(data: bytes) -> int:
    """CRC-32 rotated by 15 bits plus a constant, so that a checksum of stored checksums stays sound."""
    c = zlib.crc32(data)
    return ((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack(CHECK, masked(length)) + payload + struct.pack(CHECK, masked(payload))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ValueError if a length or checksum does not fit."""
    length, check = struct.unpack_from(FRAME, record)
    payload = record[FRAME_SIZE : FRAME_SIZE + length]
    if check != masked(record[:8]) or len(record) != FRAME_SIZE + length + CHECK_SIZE:
        raise ValueError("damaged record length")
    if struct.unpack_from(CHECK, record, FRAME_SIZE + length)[0] != masked(payload):
        raise ValueError("damaged record")
    return payload


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode each text, add ``end_id``, write the records in ascending ``doc_id`` order; returns the index.

    ``docs`` needs doc_id and text; other columns are ignored. A null text is empty and gives
    one record with only the end id, a repeated row gives one record each time, a null doc_id
    sorts first and is stored as the lowest int64. No rows give an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        tokens, part = encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], tokens.dtype).tobytes()
        out, shard, file_no, offset, first = None, "", -1, 0, 0
        try:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    if out is None or offset >= shard_bytes:
                        if out is not None:
                            out.close()
                        file_no, offset, first = file_no + 1, 0, 0
                        shard = f"part-{part:06d}-{file_no:04d}-{uuid.uuid4().hex}.records"
                        out = store.open_output_stream(f"{root}/{shard}")
                    ids = tokens.encode(text.as_py()) + end
                    doc = doc_id.as_py()
                    size = tokens.dtype.itemsize
                    record = frame(struct.pack(HEAD, -(1 << 63) if doc is None else doc, first, size) + ids)
                    out.write(record)
                    rows.append((shard, part, file_no, first, offset, len(record), doc, len(ids) // size))
                    offset, first = offset + len(record), first + len(ids) // size
                yield batch_of(INDEX, list(zip(*rows)) or [[]] * 8)
        finally:
            if out is not None:
                out.close()

    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_ids(record: bytes) -> tuple[int | None, int, np.ndarray]:
    """(document id, ids before it in its shard, ids) of one framed record."""
    payload = unframe(record)
    doc_id, first, size = struct.unpack_from(HEAD, payload)
    return None if doc_id == -(1 << 63) else doc_id, first, np.frombuffer(payload, f"<u{size}", offset=HEAD_SIZE)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read every indexed record back: doc_id, start (ids of all records before it), n_tokens, ids_crc32.

    The checksum covers the ids as little-endian uint32. Each task reads a run of neighbouring
    records with few large reads.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name, file = None, None
        try:
            for batch in batches:
                docs, starts, counts, sums = [], [], [], []
                for shard, offset, length, base in zip(*(batch[c].to_pylist() for c in ("shard", "offset", "length", "base"))):
                    if shard != name:
                        if file is not None:
                            file.close()
                        name, file = shard, store.open_input_file(f"{root}/{shard}")
                        held, at = b"", 0
                    if not at <= offset or offset + length > at + len(held):
                        at, held = offset, file.read_at(max(length, 4 << 20), offset)
                    doc_id, first, ids = read_ids(held[offset - at : offset - at + length])
                    docs.append(doc_id)
                    starts.append(base + first)
                    counts.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                yield batch_of(READ, (docs, starts, counts, sums))
        finally:
            if file is not None:
                file.close()

    order = Window.orderBy("part", "file_no")
    shards = index.groupBy("shard", "part", "file_no").agg(F.sum("n_tokens").alias("ids"))
    bases = shards.select("shard", (F.sum("ids").over(order) - F.col("ids")).alias("base"))  # one row per shard file
    placed = index.select("shard", "offset", "length").join(bases, "shard")
    runs = placed.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    return map_batches(runs, read, READ)
