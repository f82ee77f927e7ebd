"""Token files, nearest neighbours and URL verdicts against direct computations."""

from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np

from teamlens.llm import cross_polytope, language_id, token_files, url_filter
from teamlens.llm.queries import URL_RULES

#: Made-up texts with every kind of white space and symbol that could join pieces.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "two  spaces", "tab\t x", "line\n next", "line \n next", "end \n", "\n \n", "it's we'll DON'T",
    "  lead   and trail  ", "née École x   y", "12 345 6,7", "emoji 🙂 🙂🙂 !", "a<|endoftext|>b <|endoftext|> c", "x" * 5000, "w " * 3000,
    "\x85 \x1c a 　 b", "one two three one two three",
]


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(len(TEXTS) - i, text, 1) for i, text in enumerate(TEXTS)] + [(None, "no id", 1), (None, "none", 1), (3, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(4)
    found = token_files.read_token_files(spark, token_files.write_token_files(docs, path, scratch)).collect()
    plain, wanted = Tokenizer.from_file(path), []
    for doc_id, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        wanted.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted(((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found), key=str) == sorted(wanted, key=str)
    found.sort(key=lambda r: r["start"])
    assert [r["start"] for r in found] == np.cumsum([0, *[r["n_tokens"] for r in found]])[:-1].tolist()
    ids = [r["doc_id"] for r in found]
    assert ids[:2] == [None, None] and ids[2:] == sorted(ids[2:])


def test_token_files_of_an_empty_table(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, path, scratch)).count() == 0


def test_neighbours_recall_and_exact_scores(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 64))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5001, [0.0] * 64, 0), (5002, [float("nan")] * 64, 0), (5003, [None, *[1.0] * 63], 0), (5004, [1.0], 0)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = cross_polytope.nearest_neighbours(data, data.filter("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = total = 0
    for query in range(0, 3000, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5].tolist()
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - unit[r["vec_id"]] @ unit[query]) < 1e-12 for r in own)
        hits += len({r["vec_id"] for r in own} & set(best))
        total += 5
    assert hits / total >= 0.9
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == [100, 101, 102, 103, 104]
    assert cross_polytope.nearest_neighbours(data.limit(0), data.limit(0)).count() == 0


def test_outlying_queries_get_all_their_neighbours(spark):
    draw = np.random.default_rng(7)
    tight = draw.normal(size=(1, 64)) + 0.01 * draw.normal(size=(300, 64))
    vectors = np.concatenate((tight, draw.normal(size=(20, 64))))
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = cross_polytope.nearest_neighbours(data, data.filter("vec_id >= 300")).collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(q, rank) for q in range(300, 320) for rank in range(1, 6)]
    few = cross_polytope.nearest_neighbours(data.filter("vec_id >= 316"), data.filter("vec_id >= 316")).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in few) == [(a, b) for a in range(316, 320) for b in range(316, 320) if a != b]


def test_ties_go_to_the_smaller_id(spark):
    vector = np.random.default_rng(6).normal(size=16)
    rows = [(i, (vector * (i + 1)).tolist()) for i in range(40)] + [(i, (-vector * i).tolist()) for i in range(40, 60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = cross_polytope.nearest_neighbours(table, table.filter("vec_id in (0, 3)")).collect()
    near = {query: [row["vec_id"] for row in sorted(found, key=lambda r: r["rank"]) if row["query_id"] == query] for query in (0, 3)}
    assert near == {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5]}


def test_url_rules_and_trees(spark):
    """Made-up URLs; hosts with 'casino' or 'spam' are labelled unwanted."""
    fixed = [
        (None, "", "", None), ("no scheme", "", "", None), ("http://A.Net/x?y#z", "a.net", "/x", "net/"), ("http://a.net", "a.net", "", None),
        ("https://Www.Example.net/en/1", "www.example.net", "/en/1", "example.net/en/"), ("http://badexample.com/de/", "badexample.com", "/de/", None),
        ("http://x.example.com/de/7", "x.example.com", "/de/7", "example.com/de/"), ("ftp://q.org/fr/#a", "q.org", "/fr/", "org/fr/"),
        ("http://q.org?u=http://b.net/", "q.org", "", None), ("://h.org#x", "h.org", "", None),
    ]
    hosts = ["www.casino-win.com", "spam-farm.org", "calm.example.com", "garden.org", "river.example.org"]
    pages = [(i, url, "x") for i, (url, *_) in enumerate(fixed)]
    pages += [(100 + i, f"http://{hosts[i % 5]}/en/{i}", "x") for i in range(200)]
    data = spark.createDataFrame(pages, "page_id long, url string, host string")
    labelled = url_filter.with_host_and_path(data).select("url", url_filter.unwanted_host().alias("label"))
    found = {r["page_id"]: r for r in url_filter.judge_urls(data, labelled, URL_RULES).collect()}
    assert len(found) == len(pages)
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(len(fixed))] == [row[1:] for row in fixed]
    assert [found[i]["verdict"] for i in (2, 4, 6, 7)] == ["block", "allow", "block", "allow"]
    assert all(found[100 + i]["verdict"] == ("block" if i % 5 < 2 else "allow") for i in range(200))
    alike = url_filter.judge_urls(data, labelled.limit(0), URL_RULES)
    assert {r["verdict"] for r in alike.filter("rule is null").collect()} == {"allow"}


def test_suffix_statistics_cover_urls_outside_the_fitting_sample(spark):
    """Made-up hosts that only their labels tell apart; few of them are in the sample of 400."""
    rows = [(h * 10 + i, f"http://site{h:04d}.example/page{i}", float(h % 2)) for h in range(400) for i in range(10)]
    data = spark.createDataFrame(rows, "page_id long, url string, label double")
    judged = url_filter.judge_urls(data.select("page_id", "url"), data.select("url", "label"), training_rows=400).collect()
    assert len(judged) == len(rows)
    right = sum((r["verdict"] == "block") == (r["page_id"] // 10 % 2 == 1) for r in judged)
    assert right >= 0.98 * len(rows)


def test_ids_stay_right_when_the_memory_of_pieces_is_full(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "CACHED_PIECES", 50)
    encode, width = token_files.encoder.__wrapped__(path)
    plain = Tokenizer.from_file(path)
    for batch in range(6):
        texts = [f"common words and w{batch}x{i} of their own " + "é" * (i % 3) for i in range(40)]
        expected = [np.array(plain.encode(text, add_special_tokens=False).ids, width).tobytes() for text in texts]
        assert encode(texts) == expected


def test_hashing_a_text_takes_a_small_multiple_of_its_size():
    text = b"some words " * 100_000
    tracemalloc.start()
    try:
        language_id.trigrams([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 16 * len(text)
