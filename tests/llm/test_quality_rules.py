"""Quality rules: counts against plain Python, and cutoffs that keep their promise on made-up texts."""

import math
import re
from collections import Counter

import numpy as np

from lifeboat.llm.quality_rules import chance_of_at_most, judge, proven_cutoff

LABELS = "doc_id long, quality int"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark, documents, words):
    base = words(1, 60)
    texts = [None, "", " \n\t", "a", "a b c", "a b c A b c", "a b c a b c", "x x x x", "ü ß# é|é\nline\nline\n line\n\n\n", base + "\n" + base, base.upper(),
             words(2, 200_000), "w " * 5_000, "a\x00b <b>", "one\r\ntwo\r\none\r\n", base + "   　x"]
    got = judge(documents(texts), spark.createDataFrame([], LABELS)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or want[4] * 100 > want[0] * 50) and r.kept == (not r.base_failed)


def test_binomial_chance_and_cutoffs():
    for n, p in ((10, 0.3), (200, 0.02), (1_000, 0.05)):
        for k in range(int(n * p)):
            exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
            assert math.isclose(chance_of_at_most(k, n, p), exact, rel_tol=1e-9)
    # 2 of 3,000 good texts exceed the strictest cutoff, 300 the next one down the list of steps.
    assert proven_cutoff(np.array([2998, 0, 0, 2]), np.array([5, 40, 50, 0]), [3.0, 2.0, 1.0], 0.01, 0.01) == 1.0
    assert proven_cutoff(np.array([2700, 300, 0, 0]), np.array([5, 40, 50, 0]), [3.0, 2.0, 1.0], 0.01, 0.01) == 2.0
    assert proven_cutoff(np.array([20, 0, 0, 0]), np.array([0, 0, 0, 20]), [3.0, 2.0, 1.0], 0.01, 0.01) is None


def test_rules_reject_faults_and_spare_good_texts_of_each_language(spark, words):
    def text(i, good, lang):
        # Made up: in one language good texts are full of symbols, in the other only bad ones.
        return words(i % 50, 60).replace(" ", " # " if lang == "xx" or not good else " ") + f" {i}"

    rows = [(i, text(i, i % 4 > 0, lang), lang) for i in range(4_000) for lang in [("xx", "yy", "zz")[i % 50 == 0 and 2 or i % 2]]]
    docs = spark.createDataFrame(rows + [(1, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(4_000) if i % 3] + [(5, None), (None, 1)], LABELS)
    kept = {(r.doc_id, r.stratum): r.kept for r in judge(docs, labels).collect()}
    assert len(kept) == 4_001 and not kept[1, ""]
    for i, _, lang in rows:
        # Too few labels prove nothing about zz, and xx has no fault that good texts lack.
        assert kept[i, lang] == (lang != "yy" or i % 4 > 0)
    assert judge(docs.limit(0), labels).count() == 0
