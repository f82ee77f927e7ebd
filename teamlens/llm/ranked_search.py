"""Ranked lexical search: upper bounds from hashed max-sketches, exact scores in falling order of bound.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
A term scores its weight times its impact in the document, in 64-bit integers; the impact
rises with its count and falls with the document's length (see ``impacts``).

All impacts of a document are folded into a sketch: terms are hashed to ``BUCKETS``
coordinates, each of which keeps the largest impact. The weights of a query times the
sketch can't be less than its score. So each task looks up all queries in the
sketches of its documents at once, scores documents exactly in falling order of this
bound, and stops when the bound falls below the k-th best score so far. The best of
all tasks are merged.

Queries are read to the driver in blocks of ``BLOCK_QUERIES``, each of which meets all
documents. Terms are compared by 64-bit hashes. Texts that are null or without a term
match nothing. Rows of ``queries`` that share an id are one query with the terms of
all. Equal scores rank by ascending document id, ids that are null last.
Other columns of both tables are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teamlens.llm.common import bytes_where, chunks, laid_out, utf8, word_hashes

BUCKETS = 1024
BLOCK_QUERIES = 1_000
RESCORED_AT_ONCE = 32
SATURATION = 1000
LENGTH_SHARE = 90
SCALE = 1_000_000_000
TERM_BYTE = bytes_where(lambda b: chr(b).isalnum() if b < 0x80 else True)
LAST_ID = (1 << 63) - 1


def terms_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and the number of the text that holds it."""
    data, starts, _ = laid_out([text.lower() for text in texts], 1)
    places, hashes = word_hashes(data, TERM_BYTE)
    return hashes, np.searchsorted(starts, places, side="right") - 1


def impacts(counts: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """What a term with ``counts`` occurrences adds to a score for each unit of its weight."""
    return SCALE * counts // (SATURATION * counts + 8 * penalties)


def penalties(sizes: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """The length penalty of documents with ``sizes`` terms, out of ``documents`` that hold ``terms``."""
    return 100 - LENGTH_SHARE + (LENGTH_SHARE * sizes * documents) // max(terms, 1)


class _Queries:
    """A block of queries: their terms, and where each term is looked up."""

    def __init__(self, ids: list, texts: list[bytes]):
        hashes, own = terms_of(texts)
        names = {name: i for i, name in enumerate(dict.fromkeys(ids))}
        own = np.array([names[name] for name in ids], dtype=np.int64)[own] if len(own) else own
        self.ids = list(names)
        self.terms, term = np.unique(hashes, return_inverse=True)
        pairs = np.unique(np.stack((own, term), axis=1), axis=0) if len(own) else np.zeros((0, 2), np.int64)
        self.of_query = np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, len(names))))

    def found(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the query terms among ``hashes``, and their numbers."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[self.terms >> np.uint64(48)] = True
        places = np.flatnonzero(maybe[hashes >> np.uint64(48)])
        term = np.minimum(np.searchsorted(self.terms, hashes[places]), len(self.terms) - 1)
        right = self.terms[term] == hashes[places]
        return places[right], term[right]


def _statistics(texts: DataFrame, queries: _Queries) -> np.ndarray:
    """Documents with a term, all terms, and for each query term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries.terms) + 2, dtype=np.int64)
        for _, values in chunks(batches, "text"):
            hashes, own = terms_of(values)
            places, term = queries.found(hashes)
            total[0] += len(np.unique(own))
            total[1] += len(hashes)
            held = np.unique(own[places] * len(queries.terms) + term)
            total[2:] += np.bincount(held % max(len(queries.terms), 1), minlength=len(queries.terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "n"])

    parts = texts.select("text").mapInArrow(count, "i int, n long")
    summed = parts.groupBy("i").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(queries.terms) + 2, dtype=np.int64)
    out[summed["i"]] = summed["n"]
    return out


def sketches(hashes: np.ndarray, own: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """The largest impact of each document in each coordinate: (BUCKETS, documents).

    Terms whose hashes agree in 40 bits are counted as one, which can only raise a bound.
    """
    low = np.uint64(24)
    keys = np.sort((hashes >> low << low) | own.astype(np.uint64))
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    document = (keys[new] & np.uint64((1 << 24) - 1)).astype(np.int64)
    values = impacts(np.diff(new, append=len(keys)), penalty[document])
    cells = (keys[new] % np.uint64(1 << 40) >> low).astype(np.int64) % BUCKETS * len(penalty) + document
    out = np.zeros(BUCKETS * len(penalty))
    rising = np.argsort(values, kind="stable")
    out[cells[rising]] = values[rising]
    return out.reshape(BUCKETS, len(penalty))


def _search(texts: DataFrame, queries: _Queries, k: int) -> DataFrame:
    """The k best documents of each query in each task: (query, doc_id, score)."""
    documents, all_terms, *held = _statistics(texts, queries).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held], dtype=np.int64)
    bucket = ((queries.terms >> np.uint64(24)) % np.uint64(1 << 16)).astype(np.int64) % BUCKETS

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = np.zeros((len(queries.ids), BUCKETS))
        for row, terms in zip(lookup, queries.of_query, strict=True):
            np.add.at(row, bucket[terms], weights[terms])
        top = [[] for _ in queries.ids]
        for batch, values in chunks(batches, "text"):
            ids = batch.column("doc_id").to_pylist()
            hashes, own = terms_of(values)
            penalty = penalties(np.bincount(own, minlength=len(values)), documents, all_terms)
            bounds = lookup @ sketches(hashes, own, penalty)
            places, term = queries.found(hashes)
            keys, counts = np.unique(own[places] * len(queries.terms) + term, return_counts=True)
            worth = np.append(impacts(counts, penalty[keys // max(len(queries.terms), 1)]) * weights[keys % max(len(queries.terms), 1)], 0)
            keys = np.append(keys, -1)
            for query, (terms, bound) in enumerate(zip(queries.of_query, bounds, strict=True)):
                least = -top[query][k - 1][0] if len(top[query]) >= k else 1
                hopeful = np.flatnonzero(bound >= least)
                hopeful = hopeful[np.argsort(-bound[hopeful], kind="stable")]
                for start in range(0, len(hopeful), RESCORED_AT_ONCE):
                    if len(top[query]) >= k and bound[hopeful[start]] < -top[query][k - 1][0]:
                        break
                    some = hopeful[start : start + RESCORED_AT_ONCE]
                    wanted = some[:, None] * len(queries.terms) + terms
                    at = np.searchsorted(keys[:-1], wanted)
                    scores = np.where(keys[at] == wanted, worth[at], 0).sum(axis=1)
                    met = [(-int(s), LAST_ID if ids[d] is None else ids[d], ids[d]) for s, d in zip(scores, some, strict=True) if s > 0]
                    top[query] = sorted(top[query] + met, key=lambda x: x[:2])[:k]
        rows = [(query, doc, -score) for query, found in enumerate(top) for score, _, doc in found]
        yield pa.RecordBatch.from_pandas(
            pd.DataFrame(rows, columns=["query", "doc_id", "score"]), preserve_index=False,
            schema=pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())]),
        )

    return texts.mapInArrow(best, "query int, doc_id long, score long")


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "item_id", block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest scores above 0 for each query."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    kind = queries.schema[id_column].dataType.simpleString()
    asked = queries.select(F.col(id_column).alias("id"), utf8().alias("text")).filter("length(text) > 0")
    blocks = -(-asked.count() // block_queries)
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        wanted = _Queries([row["id"] for row in rows], [bytes(row["text"]) for row in rows])
        names = spark.createDataFrame(list(enumerate(wanted.ids)), f"query int, item_id {kind}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = _search(texts, wanted, k).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        out = out.unionByName(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return out
