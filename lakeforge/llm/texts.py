"""Running a Python function over whole texts, and bounded samples to fit models on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Rows handed to Python functions at a time, so that memory follows a few texts, not a batch.
SLICE_ROWS = 256


def map_texts(
    docs: DataFrame,
    text: str,
    start: Callable[[], Callable[[list], list]],
    fields: list[StructField],
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns ``fields``, computed from column ``text`` of each row.

    ``start`` runs once per task and returns the function that turns a list of texts (null is
    None) into one list of values per field. ``keep`` names the input columns to return, by
    default all. An input column that has the name of a new one gives way to it. No shuffle.
    ``text`` may also be a field of a struct column that is kept, as ``struct.field``; then the text is read
    from there and not sent to Python a second time.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    schema = StructType([docs.schema[c] for c in kept] + fields)
    inner = [f"c{i}" for i in range(len(kept))]
    holder, _, name = text.partition(".")
    within = holder in kept and text not in docs.columns
    place = (kept.index(holder), [n.lower() for n in docs.schema[holder].dataType.names].index(name.lower())) if within else None
    beside = 0 if within else 1  # columns sent besides those kept
    source = docs.select(*[F.col(f"`{text}`").alias("text")][:beside], *(F.col(f"`{c}`").alias(i) for c, i in zip(kept, inner)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = part.column(place[0]).field(place[1]) if place else part.column(0)
                values = compute(texts.to_pylist())
                made = [pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[beside:], *made], names=schema.names)

    return source.mapInArrow(run, schema)


def hash_share(key: Column, seed: int = 0) -> Column:
    """A number from 0 up to 1 that depends on ``key`` alone."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def bounded_sample(rows: DataFrame, group: str, key: str, size: Column, limit: int) -> DataFrame:
    """Rows of each value of ``group``, drawn by a hash of ``key``, so that the expected sum of
    ``size`` is ``limit`` a group at most; smaller groups stay whole, and each keeps one row at least."""
    totals = rows.groupBy(group).agg(F.sum(size).alias("total"), F.min(hash_share(F.col(key))).alias("first")).collect()
    rates = [F.lit(x) for r in totals if r[group] is not None for x in (r[group], max(r["first"], min(1.0, limit / max(1, r["total"] or 0))))]
    if not rates:
        return rows.limit(0)
    return rows.where(hash_share(F.col(key)) <= F.create_map(*rates)[F.col(group)])
