"""Structured Streaming jobs that keep silver and gold tables current as raw files arrive.

Sources are folders of Parquet files read with declared schemas. Stateless jobs append through
the exactly-once file sink. Jobs whose results change as late rows arrive use ``foreachBatch``
with two idempotent steps per micro-batch: the batch's partial aggregates (or landed rows) are
written to a folder named after the batch id, and then only the partitions the batch touched
are recomputed and replaced. A replayed batch after a restart rewrites the same files, so no
row is lost or counted twice, and no watermark has to bound how late a row may be.
"""
