"""Streaming order fact: lines and headers arrive as streams, the catalogue is a table.

Both streams are unioned into one query. Each micro-batch lands its cleaned lines and headers
under its batch id, bucketed by order id range, and then rebuilds the fact only for the buckets
it touched, from everything landed so far. A line whose header arrives later is therefore
completed when the header's batch runs. Order ids grow over time, so new batches touch few
buckets; a late header rewrites only its own bucket.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import schemas
from lakeforge.functions.numeric import micros_sum, micros_to_double
from lakeforge.operators.cleaning import clean_order_lines, clean_orders
from lakeforge.operators.star import FACT_COLUMNS, fact_orders
from lakeforge.streaming.common import among, batch_folder, file_stream, gathered, read_kept, run_available

_LINE_COLS = ["order_line_id", "order_id", "product_id", "quantity"]
_HEAD_COLS = ["order_id", "order_date", "customer_id", "status"]


def _tagged(df: DataFrame, kind: str, cols: list[str]) -> DataFrame:
    payload = {c: F.col(c) for c in cols}
    all_cols = ["order_line_id", "product_id", "quantity", "order_date", "customer_id", "status"]
    fields = [F.lit(kind).alias("kind"), F.col("order_id")]
    for c in all_cols:
        dtype = dict((f.name, f.dataType) for f in (schemas.ORDER_LINES.fields + schemas.ORDER_HEADERS.fields))[c]
        fields.append((payload[c] if c in payload else F.lit(None).cast(dtype)).alias(c))
    return df.select(*fields)


def stream_fact_orders(
    spark: SparkSession,
    lines_source: str,
    headers_source: str,
    products: DataFrame,
    root: str,
    lines_glob: str | None = None,
    headers_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    bucket_width: int = 1_000_000,
) -> tuple[str, str]:
    """Run the enriched-lines stream to completion; returns (fact_dir, revenue_partials_dir).

    Besides the fact (partitioned by order-id bucket), each touched bucket's revenue per date is
    stored as a partial table, so daily revenue is a small re-aggregation over buckets.
    """
    landing = os.path.join(root, "landing")
    fact_dir = os.path.join(root, "fact_orders")
    revenue_dir = os.path.join(root, "revenue_partials")
    lines = clean_order_lines(file_stream(spark, lines_source, schemas.ORDER_LINES, lines_glob, max_files_per_trigger))
    heads = clean_orders(file_stream(spark, headers_source, schemas.ORDER_HEADERS, headers_glob, max_files_per_trigger))
    events = _tagged(lines, "line", _LINE_COLS).unionByName(
        _tagged(heads.where(F.col("order_id").isNotNull()), "header", _HEAD_COLS)
    ).withColumn("bucket", F.floor(F.col("order_id") / bucket_width))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        gathered(batch, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(batch_folder(landing, batch_id))
        touched = among("bucket", spark.read.schema(batch.schema).parquet(batch_folder(landing, batch_id)))
        stored = spark.read.schema(batch.schema).parquet(landing).where(touched)
        line_rows = stored.where(F.col("kind") == "line").select("bucket", *_LINE_COLS)
        head_rows = stored.where(F.col("kind") == "header").select(*_HEAD_COLS)
        fact = fact_orders(line_rows.drop("bucket"), head_rows, products).withColumn(
            "bucket", F.floor(F.col("order_id") / bucket_width)
        )
        (gathered(fact, "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(fact_dir))
        written = spark.read.schema(fact.schema).parquet(fact_dir).where(touched)
        revenue = written.groupBy("bucket", "date").agg(
            micros_sum("extended_amount").alias("revenue")
        )
        (gathered(revenue, "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(revenue_dir))

    writer = events.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    run_available(writer)
    return fact_dir, revenue_dir


def stream_order_lines_enriched(spark: SparkSession, lines_source: str, headers_source: str,
                                products: DataFrame, root: str, **options) -> DataFrame:
    """The fact maintained from the line and header streams, as stored."""
    fact_dir, _ = stream_fact_orders(spark, lines_source, headers_source, products, root, **options)
    return read_kept(spark, fact_dir, schemas.FACT_ORDERS).select(*FACT_COLUMNS)


def stream_daily_revenue(spark: SparkSession, lines_source: str, headers_source: str,
                         products: DataFrame, root: str, **options) -> DataFrame:
    """Revenue per order date (null date included) maintained from the fact stream."""
    _, revenue_dir = stream_fact_orders(spark, lines_source, headers_source, products, root, **options)
    return read_kept(spark, revenue_dir, "date timestamp_ntz, revenue decimal(30,0)").groupBy("date").agg(
        micros_to_double(F.sum("revenue")).alias("revenue")
    )
