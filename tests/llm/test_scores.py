"""Language, quality and language-model scores: held-out accuracy and exact counts on made-up texts."""

import math
from collections import Counter

import numpy as np
import pytest

from lifeboat.llm.attention import CONTEXT, GROUP, STRIDE, Attention, windows
from lifeboat.llm.language_id import fit_profiles, identify
from lifeboat.llm.language_model import score_texts
from lifeboat.llm.quality import fit_quality, score_quality
from lifeboat.llm.sentencepiece_codec import read_model


def test_languages_are_told_apart(spark, words):
    rows = [(words(i, 60, "aeioulmn"), "x") for i in range(20)] + [(words(i, 60, "krtzpäöü"), "y") for i in range(20)] + [(None, "x"), ("abc", None)]
    profiles = fit_profiles(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(words(90, 30, "aeioulmn"), "x"), (words(91, 30, "KRTZPÄÖÜ"), "y"), (None, "und"), ("", "und"), ("123 !?", "und"), ("кириллица", "x")]
    got = identify(spark.createDataFrame(asked, "text string, lang_pred string"), profiles).collect()
    assert [r.lang_pred for r in got] == [lang for _, lang in asked]
    assert all(0 <= r.lang_score <= 1 for r in got) and got[5].lang_score == 0
    assert identify(spark.createDataFrame(asked, "text string, want string"), fit_profiles(
        spark.createDataFrame([], "text string, lang string"))).where("lang_pred <> 'und'").count() == 0


def test_quality_learns_the_labels(spark, words):
    # Made-up texts: plain words are good, shouting with marks is bad.
    text = lambda i, good: words(i, 80) if good else words(i, 80).upper().replace(" ", "!! ")
    labelled = spark.createDataFrame([(i, text(i, i % 2), i % 2) for i in range(120)] + [(120, None, 1), (121, "", 0), (None, "x", 1), (122, "y", None)],
                                     "doc_id long, text string, quality int")
    model = fit_quality(labelled, labelled)
    got = score_quality(spark.createDataFrame([(text(i, i % 2),) for i in range(500, 540)] + [(None,), ("",)], "text string"), model).collect()
    assert sum((r.quality_score >= 0.5) == i % 2 for i, r in enumerate(got[:40])) >= 38
    assert got[40].quality_score == got[41].quality_score and 0 <= got[40].quality_score <= 1
    one = spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, quality int")
    one_label = fit_quality(one, one)
    assert score_quality(spark.createDataFrame([("b",)], "text string"), one_label).first().quality_score > 0.99


def test_windows_score_each_subword_once():
    size = np.array([1, 16, 17, 100, 3])
    begin = np.cumsum(size) - size
    text, first, before, scored = windows(begin, size)
    places = [(t, f + CONTEXT - STRIDE + k) for t, f, s in zip(text, first, scored) for k in range(s)]
    assert places == [(t, b + k) for t, (b, s) in enumerate(zip(begin, size)) for k in range(s)]
    assert ((before > 0) == (first < begin[text])).all()


def test_network_probabilities_sum_to_one_and_ignore_the_future():
    net, r = Attention(groups=2), np.random.default_rng(0)
    inputs, before = r.integers(0, 2 * GROUP + 1, (1, CONTEXT)), np.array([0])
    every = np.arange(2 * GROUP + 1)
    p = [net.log_probs(inputs, before, np.full((1, STRIDE), t))[0] for t in every]
    assert np.allclose(np.exp(p).sum(0), 1, atol=1e-4)
    later = inputs.copy()
    later[0, -3:] = 5
    assert np.allclose(net.log_probs(later, before, np.full((1, STRIDE), 3))[0, :-3], np.array(p[3])[:-3], atol=1e-5)


def test_scores_and_counts(spark, words):
    texts = [words(i % 7, 40) for i in range(40)] + [None, "", "new words\tHERE"]
    docs = spark.createDataFrame([(i, t, i % 5 == 1 or i > 39) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in score_texts(docs, read_model()).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if not (i % 5 == 1 or i > 39) for w in t)
    total = sum(seen.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(seen[w] > 0 for w in t), total)
        assert abs(got[i].base_score - base) < 1e-6 * max(1, abs(base)) and got[i].score < 0
    assert got[1].score > got[42].score * 10


def test_network_learns_from_every_text_however_often_one_is_repeated(spark, words):
    texts = [words(1, 40), words(2, 40)]
    docs = spark.createDataFrame([(i, texts[i % 2], i < 2) for i in range(4_200)], "doc_id long, text string, held_out boolean")
    for r in score_texts(docs, read_model()).where("held_out").collect():
        assert r.score > r.base_score / 2


def test_attention_scores_windows_alike_alone_and_together():
    rng = np.random.default_rng(0)
    network, n = Attention(), 150
    inputs, targets = rng.integers(0, network.rare + 1, (n, CONTEXT)), rng.integers(0, network.rare + 1, (n, STRIDE))
    before = np.where(np.arange(n) % 3, 0, CONTEXT - STRIDE)
    together = network.log_probs(inputs, before, targets)
    alone = [network.log_probs(inputs[i : i + 1], before[i : i + 1], targets[i : i + 1])[0] for i in range(n)]
    np.testing.assert_allclose(together, alone, atol=1e-4)
    # A step along the gradient changes the mean loss as the gradient says.
    slope, counted = network.gradient(inputs, before, targets, np.ones((n, STRIDE), bool)), -together.mean(dtype=float)
    for name, g in slope.items():
        network.w[name] -= np.float32(1e-3 / np.linalg.norm(g)) * g
    expected = 1e-3 * sum(np.linalg.norm(g) for g in slope.values())
    assert counted + network.log_probs(inputs, before, targets).mean(dtype=float) == pytest.approx(expected, rel=0.1)
