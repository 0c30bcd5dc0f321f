"""One function per query: ``(spark, data_dir) -> DataFrame`` over the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import (
    decontamination,
    fingerprints,
    language_id,
    ngram_join,
    packing,
    piece_search,
    token_files,
    top_k,
    toxicity,
    url_filter,
)
from lakeforge.llm.token_ids import tokenizer_file
from lakeforge.sources.workspace import new_run_folder

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(key: Column) -> Column:
    """A fifth of the ids, on which models are judged and from which they never learn."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    models = language_id.train_languages(docs.where(~_held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs.select("doc_id", "text"), models, keep=["doc_id"])
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "entropy", "rejected")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return ngram_join.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and say where each document lies."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies of them."""
    return fingerprints.fingerprints_with_edits(_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document into pieces: how many pieces, a checksum of the
    ids, the scores, and whether the best one decodes to the text."""
    docs = _table(spark, data_dir, "documents")
    found = piece_search.segment_documents(docs.select("doc_id", "text"), keep=["doc_id"])
    return found.select(
        "doc_id", (F.length(F.col("segmentations")[0]) / 4).cast("long").alias("n_pieces"),
        F.transform("segmentations", F.crc32).alias("ids_crc32"), "scores", "restored",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors to every twentieth one."""
    return top_k.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed, by rules or by what its host is linked with."""
    found = url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packed(_table(spark, data_dir, "documents"))


def packed(docs: DataFrame, **options) -> DataFrame:
    """The pieces of ``docs`` in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(docs, tokenizer_file(), end_id=2, **options)
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    model = toxicity.train_toxicity(docs, labels)
    found = toxicity.score_toxicity(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "passages")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    leaks = decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = decontamination.span_words(F.col("spans"))
    return leaks.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans",
    )
