"""Token ids in bit-plane files, with a chunk index.

Documents are tokenised in ascending order of their ids and gathered into chunks. A chunk's token ids lie in
blocks of fixed size; in every block byte k of all ids stands together (or bit k, if asked for), which
puts the nearly constant high planes apart from the noisy low ones. Each plane is
compressed with zstandard; planes of zeros take no space. The files are Parquet tables of one row a chunk,
so that Spark commits them, any store holds them, and a reader that wants one document fetches one chunk: the index
columns say which documents a chunk holds and where it starts.

Defined cases: a null or empty text has no ids but still gets the end id. Rows with a null id come first.
Equal ids stay next to each other in no particular order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.token_ids import word_encoder
from lakeforge.operators.joins import broadcast_if_small

# Ids in a block, and ids from which a chunk is closed; a longer document is a chunk of its own.
BLOCK = 1 << 16
CHUNK = 1 << 19
LEVEL = 3

CHUNKS = (
    "part int, chunk int, first_id long, last_id long, part_start long, n_ids long, "
    "doc_ids binary, lengths binary, planes binary"
)


def pack(ids: np.ndarray, bits: bool = False) -> bytes:
    """Unsigned 32-bit ids as compressed planes.

    Layout: ``BPL1``, flag for bit planes, count of ids (u64); then for each block of ``BLOCK`` ids
    and each of its planes the compressed size (u32, 0 for a plane of zeros) and the frame.
    """
    import zstandard

    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    out = [b"BPL1", struct.pack("<?Q", bits, len(ids))]
    for at in range(0, len(ids), BLOCK):
        planes = ids[at : at + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4).T
        if bits:
            planes = np.packbits(np.unpackbits(planes[:, :, None], axis=2, bitorder="little").transpose(0, 2, 1), axis=2).reshape(32, -1)
        for plane in planes:
            frame = squeeze(plane.tobytes()) if plane.any() else b""
            out += [struct.pack("<I", len(frame)), frame]
    return b"".join(out)


def unpack(data: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    import zstandard

    if data[:4] != b"BPL1":
        raise ValueError("not a bit-plane chunk")
    expand = zstandard.ZstdDecompressor().decompress
    (bits, total), at = struct.unpack_from("<?Q", data, 4), 13
    out = np.zeros((total, 4), np.uint8)
    for start in range(0, total, BLOCK):
        block = out[start : start + BLOCK]
        for plane in range(32 if bits else 4):
            (size,) = struct.unpack_from("<I", data, at)
            at += 4 + size
            if size:
                values = np.frombuffer(expand(data[at - size : at]), np.uint8)
                if bits:
                    block[:, plane // 8] |= np.unpackbits(values, count=len(block)) << (plane % 8)
                else:
                    block[:, plane] = values
    return out.view("<u4").ravel()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", bits: bool = False
) -> None:
    """Write the ids of every document, each closed by ``end_id``, to a new folder ``path``.

    One shuffle sorts the texts by id over many tasks; ids leave a task only in compressed form.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        end, chunk, start = struct.pack("<I", end_id), 0, 0
        names, held, size = [], [], 0

        def closed() -> pa.RecordBatch:
            ids, known = np.frombuffer(b"".join(held), "<u4"), [n for n in names if n is not None]
            lengths = np.array([len(x) // 4 for x in held], "<u8").tobytes()
            row = [part, chunk, min(known, default=None), max(known, default=None), start, len(ids),
                   pa.array(names, pa.int64()).fill_null(-(1 << 63)).to_numpy().astype("<i8").tobytes(), lengths, pack(ids, bits)]
            types = [pa.int32(), pa.int32(), *[pa.int64()] * 4, *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=CHUNKS.split()[::2])

        for batch in batches:
            for name, ids in encoder.encode_rows(batch):
                names.append(name)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= CHUNK:
                    yield closed()
                    chunk, start = chunk + 1, start + size
                    names, held, size = [], [], 0
        if held:
            yield closed()

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    rows.mapInArrow(run, CHUNKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``(key, start, ids)`` per document: the number of ids in all documents before it, and its own
    as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["planes"]).tobytes()
                names, lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
                starts = np.cumsum(lengths) - lengths
                own = [ids[4 * a : 4 * (a + n)] for a, n in zip(starts, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, mask=names == -(1 << 63)), pa.array(starts + row["start"]), pa.array(own, pa.binary())],
                    names=[key, "start", "ids"],
                )

    chunks = spark.read.parquet(path)
    totals = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    totals = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = chunks.join(broadcast_if_small(totals), "part")
    placed = placed.select((F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "lengths", "planes")
    return placed.mapInArrow(run, f"`{key}` long, start long, ids binary")
