"""MinHash fingerprints of documents, and near-duplicates found through them.

A fingerprint holds the smallest value that each of many universal hash functions gives to the 5-word
shingles of a text. The share of equal places in two fingerprints estimates the Jaccard similarity
of the texts; with 128 places its standard error is at most 0.045.

Defined cases: null and empty texts have the fingerprint of the empty set, which equals itself and
nothing else. Equal texts have equal fingerprints. Rows with a null id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.ngram_join import groups_by_keys
from lakeforge.llm.shingles import mixed, shingles

PLACES = 128
# Places of one band: two documents meet when all places of a band agree.
BAND = 4
# Shingles hashed at a time, so that the table of hashes stays in the processor's cache.
BLOCK = 512
EMPTY = np.uint16(0xFFFF)

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 63, (PLACES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 1 << 63, (PLACES, 1), np.uint64)


def min_hashes(found: np.ndarray) -> np.ndarray:
    """16 bits a place; all ones for the empty set alone.

    The smallest of many values starts with zeros, so its bits are mixed before they are cut.
    """
    if not len(found):
        return np.full(PLACES, EMPTY)
    out = np.full(PLACES, np.iinfo(np.uint64).max)
    for at in range(0, len(found), BLOCK):
        np.minimum(out, (found[at : at + BLOCK] * _FACTORS + _TERMS).min(1), out=out)
    return np.minimum((mixed(out) >> np.uint64(48)).astype(np.uint16), EMPTY - np.uint16(1))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places."""
    return float((a == b).mean())


def fingerprint(text: str | None) -> str:
    return min_hashes(shingles(text)).astype(">u2").tobytes().hex()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``(key, n_shingles, component_id)``: documents grouped by links of a Jaccard similarity of
    ``percent`` % or more. Candidates share a band of their fingerprints, and each link is verified
    on the shingles; a pair at 75 % is missed with a probability of 0.00001."""
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(PLACES // BAND, dtype=np.uint64)
        for batch in batches:
            for id_, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(value.as_py())
                if len(found):
                    keys = mixed(min_hashes(found).view(np.uint64) ^ mixed(band + np.uint64(1)))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array([id_] * len(keys))], names=["key", "id"])

    return groups_by_keys(docs, docs.mapInArrow(run, "key long, id long"), percent).withColumnRenamed("id", key)


def with_next(docs: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """Rows (bucket, guest, id, text) such that, within a bucket in descending order of ids and guests last, each
    document is followed by the next one of the whole table; the first follows the last.

    Only ids are looked at to cut the buckets; each bucket gets one guest, the first document
    of the bucket after it.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    shares = [k / buckets for k in range(1, buckets)]
    cuts = sorted(set(docs.approxQuantile("id", shares, 1 / (4 * buckets)))) if buckets > 1 else []
    placed = docs.withColumn("place", F.col("id").cast("double")).withColumn("bucket", F.lit(0))
    if cuts:
        cut = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place", outputCol="bucket")
        placed = cut.transform(placed.drop("bucket")).withColumn("bucket", F.col("bucket").cast("int"))
    tops = placed.groupBy("bucket").agg(F.max("id").alias("top")).orderBy("bucket").collect()  # one row a bucket
    guests = [(row["top"], tops[i + 1 - len(tops)]["bucket"]) for i, row in enumerate(tops)]
    first = F.broadcast(docs.sparkSession.createDataFrame(guests, "id long, host int"))
    own = F.struct(F.col("bucket"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest"))
    seats = F.explode(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, visit)))
    return placed.join(first, "id", "left").select(seats.alias("seat"), "id", "text").select("seat.*", "id", "text")


def fingerprints_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every document and of an edited copy, to see how fingerprints follow a change.

    The edited copy has the second half of the text (the shorter one) replaced by as many characters from the
    start of the next document, in descending order of ids. Columns: ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the fingerprint to that of the edited
    copy (``near_edited``) and of the next document (``near_next``).
    """
    schema = (
        f"`{key}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # bucket, id, text and hashes of the document that waits for the next one
        for batch in batches:
            rows = []
            for bucket, guest, id_, value in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                own = value.as_py() or ""
                hashes = min_hashes(shingles(own))
                if before and before[0] == bucket:
                    _, name, kept, print_ = before
                    half = len(kept) // 2
                    edited = kept[: len(kept) - half] + own[:half]
                    changed = min_hashes(shingles(edited))
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    prints = [p.astype(">u2").tobytes().hex() for p in (print_, changed)]
                    rows.append((name, len(kept), digest, *prints, likeness(print_, changed), likeness(print_, hashes)))
                before = None if guest else (bucket, id_, own, hashes)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next(docs, key, text, buckets).repartition("bucket")
    return rows.sortWithinPartitions("bucket", "guest", F.desc("id")).mapInArrow(run, schema)
