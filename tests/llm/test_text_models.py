"""Language identification and toxicity on small corpora written for these tests; the "toxic" words are
invented."""

import numpy as np
import pytest

from lakeforge.llm import language_id, toxicity

ENGLISH = "the cat sat on the mat and then the dog came in and they all went out to see what was there"
GERMAN = "der hund und die katze sind nicht in dem haus und wir gehen auch noch nach draussen zu den kindern"


def _texts(words, n, seed):
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(words.split(), 40)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, t, "en") for i, t in enumerate(_texts(ENGLISH, 60, 1))]
    rows += [(100 + i, t, "de") for i, t in enumerate(_texts(GERMAN, 60, 2))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_probabilities_of_a_context_sum_to_one():
    text = "abracadabra abba cab "
    codes = np.concatenate(list(language_id.normalised_pieces(text))).astype(np.uint64)
    grams = np.lib.stride_tricks.sliding_window_view(codes, language_id.ORDER)
    model = language_id.KneserNey(grams, np.ones(len(grams)))
    letters = np.unique(codes)
    for context in (codes[3:6], codes[10:13]):
        rows = np.stack([np.append(context, c) for c in letters])
        rest = (language_id.ALPHABET - len(letters)) * model.probability(np.append(context, 0xFFFF)[None].astype(np.uint64))[0]
        assert model.probability(rows).sum() + rest == pytest.approx(1, abs=1e-9)


def test_languages_and_odd_texts(spark, corpus):
    models = language_id.train_languages(corpus)
    long = " ".join(_texts(GERMAN, 4000, 3))  # longer than the blocks that texts are read in
    noise = "".join(np.random.default_rng(0).choice(list("qxzjkvwpyfg"), 400))
    rows = [(1, _texts(ENGLISH, 1, 9)[0]), (2, long), (3, None), (4, ""), (5, "12 !? 3"), (6, noise), (7, "THE CAT"), (8, "THE CAT")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, models).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert [found[i].rejected for i in range(1, 8)] == [False, False, True, True, True, True, False]
    assert found[7][1:] == found[8][1:] and all(0 <= r.score <= 1 for r in found.values())


def test_blocks_do_not_change_scores(spark, corpus, monkeypatch):
    models = language_id.train_languages(corpus)
    text = "  ".join(_texts(ENGLISH, 30, 4))
    whole, size = models.totals([text])
    monkeypatch.setattr(language_id, "BLOCK", 50)
    parts, same = models.totals([text])
    assert size == same and np.allclose(whole, parts, rtol=1e-5)


def test_nothing_to_learn_from(spark, corpus):
    models = language_id.train_languages(corpus.limit(0))
    assert language_id.identify_languages(corpus, models).where("lang_pred != 'und' or not rejected").isEmpty()


def _segments_by_definition(scores):
    """Maximal scoring segments by recursion: the best one, then those to its left and right."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    right = [(a + j, b + j, s) for a, b, s in _segments_by_definition(scores[j:])]
    return _segments_by_definition(scores[:i]) + [(i, j, best[0])] + right


def test_segments_match_their_definition():
    draw = np.random.default_rng(5)
    for _ in range(200):
        values = [draw.integers(1, 40) / 7 + draw.random() / 100 if draw.random() < 0.4 else -1.0 for _ in range(draw.integers(1, 25))]
        hits = [(i, v) for i, v in enumerate(values) if v > 0]
        found = [(hits[a][0], hits[b][0] + 1, pytest.approx(s)) for a, b, s in toxicity.maximal_segments(hits, 1.0)]
        assert _segments_by_definition(values) == found


def test_toxic_passages(spark, corpus):
    insults = ["blorf", "snarg", "vextle"]
    draw = np.random.default_rng(6)
    rows = []
    for i, text in enumerate(_texts(ENGLISH, 400, 7)):
        words, toxic = text.split(), i % 4 == 0
        for _ in range(4 * toxic):
            words.insert(int(draw.integers(len(words))), str(draw.choice(insults)))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.where("doc_id < 300"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    assert set(model.weights) == set(insults)
    found = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert all(r.predicted == r.toxic for r in found)
    for r in found:
        assert all(r.text[p.start : p.end].split()[0] in insults for p in r.passages)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "İ " * 50 + "blorf snarg vextle")], "doc_id long, text string")
    odd = toxicity.score_toxicity(odd, model).orderBy("doc_id").collect()
    assert [r.predicted for r in odd] == [0, 0, 1] and odd[2].passages[0].start == 100


def test_without_labels_of_both_kinds_nothing_is_toxic(spark, corpus):
    labels = corpus.selectExpr("doc_id", "0 as toxic")
    scored = toxicity.score_toxicity(corpus, toxicity.train_toxicity(corpus, labels))
    assert scored.where("score != 0 or predicted != 0").isEmpty()
