"""Token ids, URL rules, embeddings and web archives: the library's own search, plain Python, and round trips."""

import numpy as np
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

import corpus_pipeline
from lifeboat.llm.embedding_dedup import link_vectors
from lifeboat.llm.sentencepiece_codec import Codec, decode_ids, encode_texts, read_model
from lifeboat.llm.url_filter import RULES, build_filter, judge_urls, may_have
from lifeboat.llm.warc import merge_runs, read_captures, write_archives
from lifeboat.session import run_folder


@pytest.mark.parametrize("unigram", [False, True])
def test_ids_equal_the_reference_search(words, unigram):
    spec = ModelProto()
    spec.ParseFromString(read_model())
    if unigram:
        spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
        for p in spec.pieces:
            p.score = max(p.score, -50_000)
    codec, reference = Codec(spec.SerializeToString()), sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    texts = [words(1, 300, "etaoinshrdlu.,ABé"), "", " ", "  two  spaces ", "line\n\tbreaks\r\n", "😀 一二", "x" * 500, "abab" * 200, "\x00"]
    for t in texts:
        ids = codec.encode(t)
        assert ids.tolist() == reference.encode(t) and codec.decode(ids) == t


def test_encoded_frame_decodes(documents, words):
    texts = [words(3, 2000), None, "", "é"]
    back = decode_ids(encode_texts(documents(texts), read_model()), read_model()).orderBy("doc_id").collect()
    assert [r.decoded for r in back] == texts and [r.round_trip for r in back] == [True, None, True, True]


def test_url_rules(spark):
    urls = {"http://Example.COM/en/1?x": "example.com/en/", "https://www.example.com/en/2": "www.example.com/en/", "http://a.net/fr/": "net/fr/",
            "http://internet/fr/": None, "http://a.com": None, "http://b.com/": "com/", "http://a.net?u=/es/": None, "no url": None, None: None}
    got = judge_urls(spark.createDataFrame([(u, 1) for u in urls] * 2, "url string, rule int"), spark.createDataFrame(RULES, "rule string, verdict string"))
    rows = got.collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        assert r.rule == urls[r.row.url] and r.verdict == dict(RULES).get(r.rule, "allow")


def test_filter_never_misses(spark):
    listed = [f"host{i}.example/{i}/" for i in range(3000)]
    bloom = build_filter(spark.createDataFrame([(x,) for x in listed], "rule string"))
    assert may_have(listed, bloom).all() and may_have([x + "?" for x in listed], bloom).mean() < 0.1


def test_vectors_link_by_cosine(spark):
    r = np.random.default_rng(4)
    near = r.standard_normal(24)
    x = np.concatenate([near + 0.12 * r.standard_normal((60, 24)), r.standard_normal((80, 24)), [near, near, 3 * near]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    low = np.arange(len(x))
    for _ in x:
        low = np.minimum(low, np.where(links, low, len(x)).min(1))
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] * 24, [1.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    got = sorted(map(tuple, link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()))
    want = [(i, int(links[i].sum()), int(low[i]), bool(low[i] == i)) for i in range(len(x))] + [(len(x) + k, 0, len(x) + k, True) for k in range(len(odd))]
    assert got == want


def test_no_link_is_lost_among_many_vectors(spark):
    r = np.random.default_rng(4)
    x, y = r.standard_normal((2, 9_000, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    both = np.concatenate([x, 0.9501 * x + (1 - 0.9501**2) ** 0.5 * y])
    got = link_vectors(spark.createDataFrame(list(enumerate(both.tolist())), "vec_id long, embedding array<double>"))
    assert got.where("n_links = 1 and component_id = vec_id % 9000").count() == 18_000


def test_merge_runs_orders_everything():
    r = np.random.default_rng(1)
    for k in range(6):
        runs = [sorted((str(a), "t", int(b)) for a, b in r.integers(0, 9, (r.integers(0, 30), 2))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_archives_round_trip(spark):
    pages = [(1, "http://www.b.org/x", "same"), (5, "http://a.org/\r\nX: y", "same"), (3, None, None), (4, "http://a.org/", ""),
             (None, "http://c.org", "WARC/1.1\r\n\r\n\r\n"), (9, "http://a.org/é", "naïve 😀" * 9000)]
    folder = run_folder(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = read_captures(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        1: (4, "revisit", 5), 5: (4, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
        None: (14, "response", None), 9: (len("naïve 😀".encode()) * 9000, "response", None)}
    assert [r.url_key for r in got] == sorted(r.url_key for r in got) and got[-1].url_key == "org,c)/"


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == [*docs.columns, "ids", "round_trip"] and kept.where("not round_trip").count() == 0
    assert 0.8 * docs.count() < kept.count() < docs.count()
