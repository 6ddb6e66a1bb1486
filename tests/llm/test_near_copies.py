"""N-gram groups, repeated passages and benchmark passages against plain Python over all pairs."""

from itertools import combinations

from lifeboat.llm.components import connected_components
from lifeboat.llm.decontaminate import find_benchmark, without_benchmark
from lifeboat.llm.ngram_join import ngram_groups, without_near_copies
from lifeboat.llm.substring_dedup import repeated_passages, without_repeats


def shingles(text, n):
    w = (text or "").lower().split()
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def edited(text, *places):
    w = text.split()
    for p in places:
        w[p] = "changed"
    return " ".join(w)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(300, 340)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path + star, "x long, y long").repartition(7)).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(300, 340)}


def test_ngram_groups_equal_all_pairs(documents, words):
    base, other = words(1, 200), words(2, 60)
    texts = [base, edited(base, 3), edited(base, 3, 90), edited(base, 10, 60, 110, 160), base.upper(), other, edited(other, 30),
             other + " more", None, "", "  \n", "one two", "ONE two", "one two three", words(3, 5000), edited(words(3, 5000), 7)]
    texts += [edited(base, i, i + 40) for i in range(0, 150, 5)]
    for n, percent in ((5, 80), (4, 85), (1, 50)):
        sets = [shingles(t, n) for t in texts]
        links = [(a, b) for a, b in combinations(range(len(texts)), 2)
                 if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        low = list(range(len(texts)))
        for _ in texts:
            for a, b in links:
                low[a] = low[b] = min(low[a], low[b])
        want = {(i, len(s), sum(i in x for x in links), low[i]) for i, s in enumerate(sets)}
        assert {tuple(r) for r in ngram_groups(documents(texts), n, percent).collect()} == want


def test_one_document_of_each_group_stays(documents, words):
    base = words(1, 100)
    docs = documents([base, edited(base, 50), words(2, 90), base, None, None, words(2, 90)], [4, 9, 3, 2, 8, 8, 3])
    kept = without_near_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 8] and kept.columns == docs.columns
    assert without_near_copies(docs.limit(0)).count() == 0


def test_one_id_on_different_texts(documents, words):
    base, other = words(1, 100), words(2, 90)
    docs = documents([base, edited(base, 50), other, other, edited(other, 9), words(3, 70)], [1, 2, 2, 2, 5, 2])
    got = sorted((r.doc_id, r.n_shingles, r.n_links, r.component_id) for r in ngram_groups(docs).collect())
    assert got == [(1, 96, 1, 1), (2, 66, 0, 2), (2, 86, 2, 2), (2, 86, 2, 2), (2, 96, 1, 1), (5, 86, 2, 2)]
    assert sorted((r.doc_id, r.text) for r in without_near_copies(docs).collect()) == sorted(
        [(1, base), (2, edited(base, 50)), (2, other), (2, words(3, 70))])


def test_passages_are_found_with_their_ends_and_cut_after_the_first(documents, words):
    shared = words(5, 60)
    fuzzy = edited(shared, 30)
    texts = [words(10, 80) + " " + shared + " " + words(11, 40), words(12, 33) + "\n" + shared.upper() + "  " + words(13, 70),
             fuzzy + " " + words(14, 50), words(15, 100), None, "", words(16, 30) + " " + shared, shared]
    docs = documents(texts)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert sorted(found) == [1, 2, 6, 7] and {r.source_id for r in found.values()} == {0}
    assert (found[1].start, found[1].stop, found[1].source_start, found[1].source_stop, found[1].same) == (33, 93, 80, 140, 60)
    assert (found[2].start, found[2].stop, found[2].same) == (0, 60, 59)
    left = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert sorted(left) == [0, 1, 2, 3, 4, 5, 6]
    assert left[1].text == words(12, 33) + "\n" + words(13, 70) and left[1].n_chars == len(left[1].text) and left[1].hits == 7
    assert left[0].text == texts[0] and left[4].text is None and left[2].text == words(14, 50)


def test_passages_with_changes_at_any_place_are_found(documents, words):
    shared = words(5, 60)
    w = shared.split()
    copies = [edited(shared, *places) for i in range(60) for places in ((i,), (i, i * 7 % 60), (i, (i + 3) % 60, (i + 20) % 60))]
    copies += [" ".join(w[:i] + more + w[i + 1 :]) for i in range(60) for more in ([], [w[i], "added"])]
    texts = [words(10, 40) + " " + shared + " " + words(11, 40)] + [f"{words(100 + i, 20)} {c} {words(900 + i, 20)}" for i, c in enumerate(copies)]
    found = {r.doc_id: r for r in repeated_passages(documents(texts)).where("source_id = 0").collect()}
    assert sorted(found) == list(range(1, len(texts)))
    assert all(r.same >= 0.8 * max(r.stop - r.start, r.source_stop - r.source_start) for r in found.values())


def test_exact_repeats_are_found_though_their_parts_occur_earlier(documents, words):
    shared = [words(1_000 + i, 60).split() for i in range(40)]
    parts = [" ".join(s[a : a + 30]) + " " + words(2_000 + i + a, 9) for a in (0, 30) for i, s in enumerate(shared)]
    whole = [f"{words(3_000 + 50 * k + i, 9)} {' '.join(s)} {words(4_000 + 50 * k + i, 9)}" for k in (0, 1) for i, s in enumerate(shared)]
    covered = {i: set() for i in range(120, 160)}
    for r in repeated_passages(documents(parts + whole)).collect():
        assert r.source_id == r.doc_id - 40
        covered[r.doc_id] |= set(range(r.start, r.stop))
    assert all(c >= set(range(9, 69)) for c in covered.values())


def test_one_id_on_different_texts_and_endless_repetition(documents, words):
    shared, loop = words(5, 60), "one two three " * 400
    texts = [words(10, 90) + " " + shared, shared + " " + words(11, 50), words(12, 90), loop, words(13, 20) + " " + loop]
    docs = documents(texts, [1, 2, 2, 3, 4])
    found = {r.doc_id: r for r in repeated_passages(docs).collect() if r.doc_id == 2}
    left = sorted(r.text for r in without_repeats(docs).where("doc_id = 2").collect())
    # Only one of the two texts with id 2 takes part; the other stays whole either way.
    assert left == sorted([words(11, 50) if found else texts[1], words(12, 90)])
    assert [r.text for r in without_repeats(docs).where("doc_id = 4").collect()] == [words(13, 20) + " "]


def test_benchmark_runs_and_near_matches(spark, documents, words):
    item = words(20, 14)
    benchmark = spark.createDataFrame([(1, item), (10, "Two, words!"), (2, None), (3, "..."), (1, item)], "item_id long, text string")
    texts = [words(21, 30) + " " + ", ".join(item.split()[2:13]).upper(), "the two WORDS.", " ".join(item.split()[:9]), None, "",
             " ".join(item.split()[:5] + ["extra"] + item.split()[5:])]
    docs = documents(texts)
    got = {r.doc_id: r for r in find_benchmark(docs, benchmark, slack=1).collect()}
    assert got[0].hits == list(range(30, 41)) and got[0]["items"] == ["1"] and got[0].n_words == 41
    assert got[1].hits == [1, 2] and got[1]["items"] == ["10"]
    assert not got[2].hits and not got[5].hits and got[5].near_items == ["1"] and got[3].n_words == got[4].n_words == 0
    parts = {r.doc_id: (r.hits, r["items"]) for r in find_benchmark(docs, benchmark, part_words=12).collect()}
    assert parts == {i: (r.hits, r["items"]) for i, r in got.items()}
    clean = without_benchmark(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5] and clean.columns == docs.columns
