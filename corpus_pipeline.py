"""From raw documents to training sequences, in four stages.

Each stage is a function of (session, documents, data folder). Its result is written as Parquet and read
again as the documents of the next, so a stage that fails can be run again by itself. All stages but the
last return the columns of the documents and leave out rows only: first texts in no known language, then
toxic ones, then all rows but one of each group of near-duplicates. The last packs the rest into
sequences. Null and empty texts have no language and leave in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import jobs, language_id, ngram_join, toxicity
from lakeforge.sources.workspace import new_run_folder


def _as_one_column(docs: DataFrame) -> DataFrame:
    """All columns in ``row``, so that no name can clash with a new column."""
    return docs.select(F.struct("*").alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text fits one of the languages of the corpus."""
    models = language_id.train_languages(docs)
    found = language_id.identify_languages(_as_one_column(docs), models, text="row.text", keep=["row"])
    return found.where(~F.col("rejected")).select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't call toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train_toxicity(docs, labels)
    found = toxicity.score_toxicity(_as_one_column(docs), model, text="row.text", keep=["row"])
    return found.where(F.col("predicted") == 0).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates.

    Rows are numbered first, as their ids may repeat or be null; the numbers are stored, so that they stay the same whenever
    a part of the work is done again.
    """
    path = os.path.join(new_run_folder(spark, "numbered"), "rows")
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = ngram_join.near_duplicate_groups(rows.select("number", F.col("row.text").alias("text")), key="number")
    return rows.join(groups.where(F.col("number") != F.col("component_id")).select("number"), "number", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences.

    Workers may still hold memory of the stages before, so they remember fewer words than packing alone would.
    """
    return jobs.packed(docs, remembered=30_000_000)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
    return docs
