"""Repeated bytes, ranked search and whitening against plain versions of the same results."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from teamlens.llm import ranked_search, repeated_bytes, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def texts_with_repeats() -> list[tuple[int, str | None]]:
    """Made-up texts that share passages of many lengths, and odd ones."""
    draw = random.Random(1)

    def noise(most: int) -> str:
        return "".join(draw.choice("abcdef é") for _ in range(draw.randint(0, most)))

    shared = "".join(draw.choice("abcdef é") for _ in range(3000))
    rows = [(0, shared), (1, shared), (2, None), (3, ""), (4, "a" * 500), (5, "xy" * 300), (6, "a" * 99), (7, "a" * 100)]
    for i in range(8, 50):
        text = noise(400)
        for _ in range(draw.randint(0, 4)):
            start = draw.randint(0, 2900)
            text += shared[start : start + draw.randint(50, 300)] + noise(30)
        rows.append((i, text))
    return rows


def kept_bytes(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    """Every string of ``length`` bytes is looked up in a set of the earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                gone[start : start + length] = [True] * length
            seen.add(window)
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, drop in zip(data, gone) if not drop))
    return out


@pytest.mark.parametrize("many_pieces", [20_000, 3])
def test_repeated_bytes_are_those_found_by_looking_up_every_string(spark, many_pieces):
    rows = texts_with_repeats()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' runs", "1 twin", "2 kept").repartition(5)
    found = repeated_bytes.without_repeated_bytes(docs, many_pieces=many_pieces).collect()
    assert {row[0]: (*row[1:4], bytes(row[4])) for row in found} == kept_bytes(rows, repeated_bytes.LENGTH)


def test_repeated_bytes_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert repeated_bytes.without_repeated_bytes(spark.createDataFrame([], schema)).count() == 0
    text = texts_with_repeats()[0][1][:400]
    rows = [(None, text), (5, text), (5, text[100:]), (5, text)]
    found = repeated_bytes.without_repeated_bytes(spark.createDataFrame(rows, schema)).collect()
    removed = sorted((row["doc_id"] or -1, row["n_bytes"], row["n_removed"]) for row in found)
    whole = len(text.encode())
    assert len(found) == 4 and removed[0] == (-1, whole, whole)


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ranked(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every query."""
    counts = {doc_id: Counter(TERM.findall(lower_ascii(text))) for doc_id, text in docs}
    documents = sum(1 for c in counts.values() if c)
    total = sum(sum(c.values()) for c in counts.values())
    held = Counter(term for c in counts.values() for term in c)
    out = []
    for item, text in queries:
        scores = []
        for doc_id, c in counts.items():
            penalty = 10 + 90 * sum(c.values()) * documents // total
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * penalty))
                for t in set(TERM.findall(lower_ascii(text))) if t in c
            )
            scores += [(-score, doc_id)] * (score > 0)
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_queries", [1_000, 3])
def test_search_ranks_like_scoring_every_document(spark, block_queries):
    draw = random.Random(3)
    words = ["Über", "the", "THE", "a1", "naïve", "2024", "x_y", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 80)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "!?"), (303, docs[0][1]), (304, "w1 " * 5000)]
    queries = [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(9)] + [(9, None), (10, "unheard")]
    found = ranked_search.search(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 score", "2 query").repartition(4),
        spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "3 doc_id"), k=5, block_queries=block_queries,
    )
    assert sorted(tuple(row) for row in found.collect()) == ranked(docs, queries, 5)


def test_search_of_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs, queries).count() == 0
    assert ranked_search.search(spark.createDataFrame([(1, "a")], docs.schema), queries.limit(0)).count() == 0


def test_bounds_are_never_below_scores():
    hashes, own = ranked_search.terms_of([b"a b b c", b"", b"d " * 50 + b"a"])
    penalty = ranked_search.penalties(np.bincount(own, minlength=3), 2, 55)
    sketch = ranked_search.sketches(hashes, own, penalty)
    assert sketch.shape == (ranked_search.BUCKETS, 3) and not sketch[:, 1].any()
    assert sketch[:, 2].max() == ranked_search.impacts(np.array([50]), penalty[2:])[0]


def test_whitening_agrees_with_eigenvectors(spark):
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(size=(200, 6)) @ draw.normal(size=(6, 6)) * 10)
    vectors[:, 5] = vectors[:, 0] + vectors[:, 1]  # a direction without variance
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), vectors[0].tolist(), *odd])]
    table = whitening.usable(spark.createDataFrame(rows, "vec_id long, v array<double>"), "v")
    model = whitening.fit(table, "v", 8)
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert model.rows == len(distinct) and len(model.variances) == 5
    np.testing.assert_allclose(model.variances, variances[::-1][:5], rtol=1e-9)
    np.testing.assert_allclose(np.abs((model.components * directions[:, ::-1].T[:5]).sum(axis=1)), 1, rtol=1e-9)
    assert whitening.identity_error(table, "v", model) < 1e-9
    white = {row["vec_id"]: row["whitened"] for row in whitening.whiten(table, "v", model).collect()}
    assert len(white) == 201 and white[0] == white[200]


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, v array<double>")
    for rows in (table, table.limit(0)):
        model = whitening.fit(whitening.usable(rows, "v"), "v")
        assert not len(model.variances)
        assert all(row["whitened"] == [] for row in whitening.whiten(rows, "v", model).collect())
