"""Mix sources to target weights by systematic sampling.

A source's documents all have the same expected number of copies: its target
size over its own size. Laid out by size, the expected copies are summed up;
with one random offset per source, a document is emitted once for each whole
number that its stretch of the sum crosses. Neighbours in the order have nearly
equal sizes, so the words taken differ from the target by about one document.

Null texts have size 0 and a null source is a source of its own, ordered last.
Repeated rows are sampled separately. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_REPEATS = 3
ID_BUCKETS = 1024


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target size of each source: shares by weight, never above ``max_repeats`` times its size.

    ``sizes`` has a row (source, source_size) per source. Weights repeat in
    order of the source's name. What a full source can't take goes to the others
    by weight: with a common level L, a source gets min(cap, weight * L). Sources
    are sorted by the level at which they fill up; the level that the rest of them
    would share rises while full ones are taken out and falls afterwards, so L is
    its maximum. One task handles this table of one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_level = Window.orderBy("full_at", "turn")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("turn", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(turns, ((F.col("turn") - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.col("left") / F.col("left_weight"))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    max_repeats: float = MAX_REPEATS,
    seed: int = 7,
    id_column: str = "doc_id",
    name: str = "mix",
) -> DataFrame:
    """``docs`` with a struct ``name``: size, source_size, target and copies to take of each document.

    It replaces a column of that name; all other columns stay, whatever they are called.

    Positions in the order by size come from counts per (source, size, id
    bucket), summed in two bounded steps, so no task ever sorts a whole source.
    """
    # Columns go by number here, so that none of them clashes with the names used below.
    own = {column: f"column{i}" for i, column in enumerate(docs.columns)}
    docs = docs.toDF(*own.values()).select(
        "*",
        F.struct(
            word_count(own["text"]).alias("size"),
            F.col(own["source"]).alias("source"),
            F.pmod(F.xxhash64(F.lit(seed), F.col(own[id_column])), F.lit(ID_BUCKETS)).alias("bucket"),
        ).alias("mix"),
    )
    cells = docs.groupBy("mix").count().select("mix.*", "count")
    by_size = cells.groupBy("source", "size").agg(F.sum("count").alias("n"))
    targets = source_targets(
        by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, max_repeats
    )
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cells.withColumn("in_size", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .alias("c")
        .join(
            by_size.withColumn("below", F.coalesce(F.sum("n").over(smaller), F.lit(0))).alias("s"),
            F.col("c.source").eqNullSafe(F.col("s.source")) & (F.col("c.size") == F.col("s.size")),
        )
        .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select(
            F.struct("c.size", "c.source", "c.bucket").alias("cell"),
            (F.col("below") + F.col("in_size")).alias("first"),
            "t.source_size",
            "t.target",
        )
    )
    rank = F.row_number().over(Window.partitionBy("mix").orderBy(own[id_column], F.xxhash64(own["text"])))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = (F.xxhash64(F.lit(seed), F.coalesce("mix.source", F.lit("\0"))) / F.lit(2.0**64)) + 0.5
    upto = F.col("first") + F.col("nth")
    copies = F.floor(upto * F.col("rate") + start) - F.floor((upto - 1) * F.col("rate") + start)
    placed = docs.withColumn("nth", rank).join(offsets, F.col("mix") == F.col("cell")).withColumn("rate", rate)
    return placed.select(
        *[F.col(number).alias(column) for column, number in own.items() if column != name],
        F.struct(F.col("mix.size"), "source_size", "target", copies.cast("long").alias("copies")).alias(name),
    )


def take_copies(mixed: DataFrame, name: str = "mix") -> DataFrame:
    """The mix itself: each document repeated as often as the struct ``name`` says; that column goes."""
    columns, copies = [c for c in mixed.columns if c != name], F.col(name)["copies"]
    return mixed.filter(copies > 0).select(*columns, F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias(name)).select(*columns)
