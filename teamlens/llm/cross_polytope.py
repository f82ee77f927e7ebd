"""Nearest neighbours by cosine with multiprobe cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns each unit vector, and the signed axis nearest to it names its
bucket. Each of ``TABLES`` tables has its own rotation. Queries also look into the
buckets of their next nearest axes. In every bucket met, all candidates are ranked
by exact cosine, and each query's best are merged over all buckets. Queries that met
fewer than k candidates this way are ranked against all vectors, block by block.

Equal vectors are indexed once with their smallest ids, which is all that a result
of k rows can hold of them. Large buckets are cut into parts of bounded size, each
met by all queries of the bucket. Queries that share an id are answered as one. Vectors that are null, zero, or hold null, NaN or infinite
components take no part, nor do vectors of another length than the majority's.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamlens.llm.common import materialize

TABLES = 16
PROBES = 4
ROUNDS = 3
SEED = 5
PART_ROWS = 20_000
BLOCK_QUERIES = 2_000
ROUNDING = 1e-9
# Cosines that agree to so many decimals are ties.
DECIMALS = 12
SCORED_AT_ONCE = 100_000


def hadamard(values: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the row length is a power of two."""
    rows, width = values.shape
    half = 1
    while half < width:
        pairs = values.reshape(rows, -1, 2, half)
        values = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(rows, width)
        half *= 2
    return values / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector in each table: (rows, tables, probes)."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, ROUNDS, width))
    out = []
    for flips in signs:
        turned = padded
        for flip in flips:
            turned = hadamard(turned * flip)
        both = np.concatenate((turned, -turned), axis=1)
        out.append(np.argsort(-both, axis=1, kind="stable")[:, :probes])
    return np.stack(out, axis=1)


def usable(vector: str = "embedding") -> Column:
    """Whether a vector can have a cosine: no missing or non-finite component, not all zero."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return value.isNotNull() & finite & F.exists(value, lambda x: x != 0)


def _keys(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """``rows`` with (table, axis) pairs, one row for each."""

    @F.pandas_udf("array<int>")
    def hashed(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        axes = nearest_axes(np.stack(vectors.to_list()).astype(np.float64), tables, probes)
        return pd.Series(list((axes + np.arange(tables)[:, None] * (1 << 20)).reshape(len(axes), -1).astype(np.int32)))

    return rows.withColumn("bucket", F.explode(hashed("vector")))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    tables: int = TABLES,
    probes: int = PROBES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each row of ``queries``, itself excluded.

    Score is the cosine in double precision. Ties go to the smaller id.
    """
    def plain(df):
        return df.filter(usable(vector_column)).select(
            F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
        )

    index = plain(vectors).groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    index = index.withColumn("ids", F.slice("ids", 1, k + 1))
    width = index.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("vector") == width["width"]
    held = _keys(index.filter(fits), tables, 1)
    large = held.groupBy("bucket").count().filter(F.col("count") > PART_ROWS).collect()
    cuts = F.lit(1)
    if large:
        known = F.create_map(*[F.lit(x) for row in large for x in (row["bucket"], -(-row["count"] // PART_ROWS))])
        cuts = F.coalesce(known[F.col("bucket")], F.lit(1))
    held = held.withColumn("part", F.pmod(F.xxhash64("ids"), cuts).cast("int"))
    wanted = plain(queries).filter(fits)
    asked = _keys(wanted, tables, probes)
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), (cuts - 1).cast("int"))))

    def rank(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(rows):
            return pd.DataFrame({"query_id": [], "ids": [], "score": []}, dtype=object)
        q, x = np.stack(asking["vector"].to_list()), np.stack(rows["vector"].to_list())
        rough = (q / np.linalg.norm(q, axis=1)[:, None]) @ (x / np.linalg.norm(x, axis=1)[:, None]).T
        last = min(k + 2, len(x)) - 1
        least = -np.partition(-rough, last, axis=1)[:, last] - ROUNDING
        # Every row that rounding might have put behind others is scored exactly.
        of, at = np.nonzero(rough >= least[:, None])
        score = np.empty(len(of))
        for start in range(0, len(of), SCORED_AT_ONCE):
            some = slice(start, start + SCORED_AT_ONCE)
            a, b = q[of[some]], x[at[some]]
            score[some] = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        first_id = np.fromiter((ids[0] for ids in rows["ids"]), np.int64, len(rows))
        order = np.lexsort((first_id[at], -np.round(score, DECIMALS), of))
        of = of[order]
        best = np.arange(len(of)) - np.searchsorted(of, of) <= k
        of, chosen = of[best], order[best]
        return pd.DataFrame({"query_id": asking["id"].to_numpy()[of], "ids": rows["ids"].to_numpy()[at[chosen]], "score": score[chosen]})

    group = ["bucket", "part"]

    def best(asked: DataFrame, held: DataFrame) -> DataFrame:
        met = asked.groupBy(*group).cogroup(held.groupBy(*group)).applyInPandas(rank, "query_id long, ids array<long>, score double")
        order = Window.partitionBy("query_id").orderBy(F.round("score", DECIMALS).desc(), "vec_id")
        return (
            met.distinct().select("query_id", F.explode("ids").alias("vec_id"), "score")
            .filter(F.col("query_id") != F.col("vec_id"))
            .withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )

    found = materialize(best(asked, held), "neighbours")
    full = found.filter(F.col("rank") == k).select("query_id")
    short = wanted.join(full, F.col("id") == F.col("query_id"), "left_anti")
    blocks = -(-short.count() // BLOCK_QUERIES)
    if not blocks:
        return found
    parts = -(-index.filter(fits).count() // PART_ROWS)

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = short.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))
    held = index.filter(fits).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).withColumn("bucket", every(blocks))
    return found.join(full, "query_id", "left_semi").unionByName(best(asked, held))
