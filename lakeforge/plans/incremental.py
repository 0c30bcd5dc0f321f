"""Incremental order fact: merge batches of raw lines, headers and products into the stored fact.

Each batch is landed under its batch number, then the fact is recomputed only for the
order-id buckets the batch can change: buckets of its lines and headers, and buckets holding
lines of any product it delivers. Progress is a commit marker written after the fact; on restart
committed batches are skipped and an interrupted one is redone, and since every step of a batch
overwrites the same files, the final fact is the same as if nothing had stopped.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.cleaning import clean_order_lines, clean_orders, clean_products
from lakeforge.operators.star import FACT_COLUMNS, fact_orders
from lakeforge.schemas import FACT_ORDERS
from lakeforge.streaming.common import among, gathered


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _mark(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


class IncrementalFact:
    """The stored fact under ``root``, kept current batch by batch."""

    def __init__(self, spark: SparkSession, root: str, bucket_width: int = 1_000_000):
        self.spark = spark
        self.root = root
        self.bucket_width = bucket_width
        self.landing = os.path.join(root, "landing")
        self.fact_dir = os.path.join(root, "fact_orders")
        self.commits = os.path.join(root, "_commits")

    def _bucket(self) -> F.Column:
        return F.floor(F.col("order_id") / self.bucket_width)

    def committed(self, batch_no: int) -> bool:
        return _exists(self.spark, os.path.join(self.commits, f"{int(batch_no)}"))

    def _land(self, name: str, batch_no: int, df: DataFrame, bucketed: bool) -> None:
        path = os.path.join(self.landing, name, f"batch={int(batch_no)}")
        writer = df.withColumn("bucket", self._bucket()).write.mode("overwrite") if bucketed else df.write.mode("overwrite")
        (writer.partitionBy("bucket") if bucketed else writer).parquet(path)

    def _landed(self, name: str, rows: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Landed rows of all batches or of one, with the columns of ``rows``; the schema is
        declared because a batch without rows writes no file."""
        path = os.path.join(self.landing, name) + (f"/batch={int(batch_no)}" if batch_no is not None else "")
        schema = rows.schema if name == "products" else rows.withColumn("bucket", self._bucket()).schema
        return self.spark.read.schema(schema).parquet(path)

    def apply(self, batch_no: int, lines: DataFrame, headers: DataFrame, products: DataFrame) -> None:
        """Merge one batch of raw rows; a committed batch is skipped."""
        if self.committed(batch_no):
            return
        lines, products = clean_order_lines(lines), clean_products(products)
        headers = clean_orders(headers).where(F.col("order_id").isNotNull())
        self._land("lines", batch_no, lines, True)
        self._land("headers", batch_no, headers, True)
        self._land("products", batch_no, products, False)

        all_lines, all_heads = self._landed("lines", lines), self._landed("headers", headers)
        all_products = self._landed("products", products)
        new_products = self._landed("products", products, batch_no).select("product_id")
        touched = among(
            "bucket",
            self._landed("lines", lines, batch_no).select("bucket")
            .unionByName(self._landed("headers", headers, batch_no).select("bucket"))
            .unionByName(all_lines.join(new_products, "product_id", "left_semi").select("bucket")),
        )
        lines_t, heads_t = all_lines.where(touched).drop("bucket"), all_heads.where(touched).drop("bucket")
        fact = fact_orders(lines_t, heads_t, all_products).withColumn("bucket", self._bucket())
        (gathered(fact, "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.fact_dir))
        _mark(self.spark, os.path.join(self.commits, f"{int(batch_no)}"))

    def read(self) -> DataFrame:
        return self.spark.read.schema(FACT_ORDERS).parquet(self.fact_dir).select(*FACT_COLUMNS)


def incremental_fact_orders(spark: SparkSession, batches: Iterable[tuple[DataFrame, DataFrame, DataFrame]],
                            root: str, bucket_width: int = 1_000_000) -> DataFrame:
    """Apply (lines, headers, products) batches in order and return the stored fact."""
    store = IncrementalFact(spark, root, bucket_width)
    for batch_no, (lines, headers, products) in enumerate(batches):
        store.apply(batch_no, lines, headers, products)
    return store.read()
