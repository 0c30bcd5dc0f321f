"""Packing documents into training sequences of even attention cost.

Attention runs within a document, so a piece of n tokens costs about ``linear * n + n * n``. Each task gathers
whole sequences' worth of tokens, then takes the pieces from long to short and gives each to the sequence of lowest cost
so far that still has room for it; where none has, the piece is cut to fill the sequence of lowest cost with room
left. So every sequence is full. What remains at the end of a task is laid into
sequences whose lengths are powers of two, which need no padding either.

Defined cases: a null or empty text is a document of its end id alone. Documents longer than a sequence are cut first.
Repeated ids are packed as separate documents. An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.token_ids import REMEMBERED, word_encoder

# Sequences that are filled together.
TOGETHER = 256
# Tokens at which the linear part of the cost (feed-forward layers) equals the quadratic part.
LINEAR = 8192

PIECES = "start long, ids binary, doc_tokens long, sequence_id long, offset long"


def balanced(sizes: np.ndarray, sequences: int, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Lay pieces of at most ``capacity`` tokens into full sequences, from long to short.

    Returns (piece, first token, tokens, sequence, offset); what finds no room has sequence -1.
    """
    room, cost, out = np.full(sequences, capacity), np.zeros(sequences, np.int64), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        at, left = 0, int(sizes[piece])
        while left:
            fits = np.flatnonzero(room >= left)
            if not len(fits):  # no room for all of it: cut
                fits = np.flatnonzero(room)
            if not len(fits):
                out.append((piece, at, left, -1, 0))
                break
            to = int(fits[cost[fits].argmin()])
            size = min(left, int(room[to]))
            out.append((piece, at, size, to, capacity - int(room[to])))
            room[to] -= size
            cost[to] += LINEAR * size + size * size
            at, left = at + size, left - size
    return out


def powers_of_two(total: int) -> list[int]:
    """The powers of two that add up to ``total``, largest first."""
    return [1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1]


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", capacity: int = 4096, remembered: int = REMEMBERED
) -> DataFrame:
    """One row for each piece of a document: ``key``, ``start`` (tokens of the document before it),
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Each task packs what it reads, so no text is shuffled. ``remembered`` is the size of a worker's cache of words in bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = word_encoder(tokenizer, remembered), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        # waiting pieces: document, first token, ids, tokens of the document
        waiting: list[tuple[object, int, bytes, int]] = []
        held = 0

        def rows(laid: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*laid)) or [[]] * 6
            kinds = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[key, *PIECES.split()[::2]])

        def fill(sequences: int, size: int) -> pa.RecordBatch:
            nonlocal waiting, sequence, held
            laid, rest = [], []
            for piece, at, n, to, offset in balanced(np.array([len(w[2]) // 4 for w in waiting]), sequences, size):
                name, start, ids, total = waiting[piece]
                own = ids[4 * at : 4 * (at + n)]
                if to < 0:
                    rest.append((name, start + at, own, total))
                else:
                    laid.append((name, start + at, own, total, sequence + to, offset))
            waiting, sequence, held = rest, sequence + sequences, held - sequences * size
            return rows(laid)

        for batch in batches:
            kind = batch.column(0).type
            for name, ids in encoder.encode_rows(batch):
                ids += end
                total = len(ids) // 4
                held += total
                waiting += [(name, k, ids[4 * k : 4 * (k + capacity)], total) for k in range(0, total, capacity)]
                if held >= TOGETHER * capacity:
                    yield fill(held // capacity, capacity)
        if held >= capacity:
            yield fill(held // capacity, capacity)
        for size in powers_of_two(held):
            yield fill(1, size)

    source = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`"))
    return source.mapInArrow(run, f"`{key}` {source.schema[0].dataType.simpleString()}, {PIECES}")
