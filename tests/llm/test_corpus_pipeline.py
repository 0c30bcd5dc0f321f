"""The corpus pipeline and its stages on texts made up for the tests."""

import numpy as np
import pytest

import corpus_pipeline
from lakeforge.llm import jobs, language_id, url_filter

DOCS = "doc_id long, text string, lang string, source string, row string, number int"
SOUNDS = {"one": ["ba", "do", "ki"], "two": ["zu", "xe", "vo"]}


def _text(draw, lang, words=60):
    return " ".join("".join(draw.choice(SOUNDS[lang], 3)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = np.random.default_rng(1)
    rows = [(k, _text(draw, lang := "one" if k % 2 else "two"), lang, "web", "r", k) for k in range(120)]
    rows = [(k, t + " badword badword" * (k % 10 == 0), *rest) for k, t, *rest in rows]
    copy = rows[1][1]
    rows += [(i, copy, "one", None, None, None) for i in (1, None, None, 500)]
    rows += [(501, None, "one", "", "", 1), (502, "", None, "", "", 1), (503, "12 34 !", "two", "", "", 1)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(k % 10 == 0)) for k in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_one_row_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.one_of_each_group(spark, docs, folder)
    assert kept.schema == docs.schema
    texts = [r.text for r in kept.collect()]
    assert len(texts) == docs.count() - 4 and len({t for t in texts if t}) == len([t for t in texts if t])


def test_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = corpus_pipeline.known_language(spark, docs, folder)
    assert known.schema == docs.schema and {r.doc_id for r in docs.subtract(known).collect()} == {501, 502, 503}
    pieces = corpus_pipeline.run(spark, folder).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in sequences.values():
        held.sort()
        assert [at for at, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
    assert {p.doc_id for p in pieces} <= set(range(120)) | {None, 500} and len(pieces) > 80


def test_pipeline_without_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_a_language_with_one_document_is_learned(spark):
    draw = np.random.default_rng(5)
    for key in range(12):
        rows = [(100 + k, _text(draw, "one"), "one") for k in range(6)] + [(key, _text(draw, "two"), "two")]
        models = language_id.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), characters=300)
        assert models.languages == ["one", "two"]


def test_distrust_follows_long_chains(spark):
    pages = [(k, f"http://h{k}.org/", f"see h{k + 1}.org") for k in range(20)] + [(20, "http://h20.org/", ""), (21, "http://other.org/", "")]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), {"h20.org/": "block"}).collect()
    assert {r.page_id for r in found if r.verdict == "allow"} == {21}


def test_texts_are_sent_to_python_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.not_toxic):
        plan = stage(spark, docs, folder)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        sent = plan[next(i for i, line in enumerate(plan) if "MapInArrow" in line) + 1]
        assert sent.count("text#") == 1, sent
