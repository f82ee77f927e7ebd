"""Judge URLs by host rules and, where none applies, by gradient-boosted trees on lexical features.

The trees see lengths, path depth, digit share, character entropy, hyphens, query
parameters, and how often labelled URLs under the same host suffix were bad, counted
over all of them. The trees are fitted on a bounded sample of labelled URLs; every URL is judged. All of it is
DataFrame and Spark ML work.

A null URL, or one without ``://``, has an empty host and path; it is judged by the trees like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
TREES = 10
DEPTH = 4
PRIOR_WEIGHT = 2.0
HOT_SHARE = 1000
SEED = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words in host names that mark a URL as unwanted when no labels are at hand.
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra")

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "host_labels", "hyphens",
    "digit_share", "host_entropy", "path_entropy", "parameters", "suffix_bad",
]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        of_host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return of_host & F.col("path").startswith(self.path)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lowered) and ``path``, both empty without ``://``."""
    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    after = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumn("path", after).withColumn("host", F.translate(host, UPPER, LOWER))


def entropy(text: str) -> Column:
    """Shannon entropy of a string's characters in bits."""
    return F.expr(
        f"""aggregate(array_distinct(split({text}, '')), 0D, (sum, c) -> sum
            - ((length({text}) - length(replace({text}, c, ''))) / greatest(length({text}), 1))
            * log2(greatest(length({text}) - length(replace({text}, c, '')), 1) / greatest(length({text}), 1)))"""
    )


def with_features(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``pages`` (host, path, url, suffix) with the trees' inputs.

    ``suffixes`` may grow with the labelled URLs. Those with more than one in ``HOT_SHARE`` of them can't
    be more than ``HOT_SHARE``, so every task gets a copy; their pages are spread out when the
    others are joined.
    """
    url = F.coalesce("url", F.lit(""))
    hot = F.col("labelled") > suffixes.select(F.sum("labelled") / HOT_SHARE).scalar()
    often = suffixes.filter(hot).select("suffix", F.col("bad").alias("often_bad"), F.col("labelled").alias("often_labelled"))
    seldom = suffixes.filter(~hot).withColumnRenamed("suffix", "join_key")
    spread = F.when(F.col("often_labelled").isNull(), F.col("suffix")).otherwise(F.xxhash64("url", F.lit(SEED)))
    known = pages.join(F.broadcast(often), "suffix", "left").withColumn("join_key", spread).join(seldom, "join_key", "left")
    known = known.withColumns({c: F.coalesce(f"often_{c}", c) for c in ("bad", "labelled")})
    own = F.coalesce(F.col("own_label"), F.lit(0.0))
    seen = F.coalesce("labelled", F.lit(0)) - F.when(F.col("own_label").isNotNull(), 1).otherwise(0)
    share = (F.coalesce("bad", F.lit(0.0)) - own + PRIOR_WEIGHT * 0.5) / (seen + PRIOR_WEIGHT)
    columns = {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": F.regexp_count(F.col("path"), F.lit("/[^/]")).cast("double"),
        "host_labels": F.regexp_count(F.col("host"), F.lit("[^.]+")).cast("double"),
        "hyphens": F.regexp_count(F.col("host"), F.lit("-")).cast("double"),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "host_entropy": entropy("host"),
        "path_entropy": entropy("path"),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "suffix_bad": share,
    }
    return known.withColumns(columns)


def unwanted_host() -> Column:
    """A label for each URL (1 unwanted, 0 not) from words in its host."""
    return F.col("host").rlike(rf"(^|[.-])({'|'.join(UNWANTED_WORDS)})([.-]|$)").cast("double")


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = (), training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block) and the trees' bad-URL probability.

    ``labelled`` holds (url, label), 1 for unwanted. Suffix statistics cover all of it; the trees
    are fitted to up to ``training_rows`` of its rows, chosen by hash. The longest rule that fits decides. If the labels
    are all alike, that label is the trees' answer.
    """
    suffix = F.xxhash64(F.regexp_extract("host", r"([^.]+\.){0,2}[^.]*$", 0))
    known = with_host_and_path(labelled.filter("label is not null")).withColumn("suffix", suffix).withColumn("own_label", F.col("label").cast("double"))
    taken = known.orderBy(F.xxhash64("url", F.lit(SEED))).limit(training_rows)
    suffixes = known.groupBy("suffix").agg(F.sum("own_label").alias("bad"), F.count("own_label").alias("labelled"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="lexical_features")
    low, high = known.agg(F.min("own_label"), F.max("own_label")).first()

    split = with_host_and_path(pages).withColumn("suffix", suffix).withColumn("own_label", F.lit(None).cast("double"))
    if low == high:
        judged = split.withColumn("bad_probability", F.lit(low or 0.0))
    else:
        rows = assembler.transform(with_features(taken, suffixes)).select("lexical_features", "own_label")
        trees = GBTClassifier(featuresCol="lexical_features", labelCol="own_label", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
        trees.setPredictionCol("bad_url").setRawPredictionCol("bad_url_raw").setProbabilityCol("bad_url_probability")
        model: GBTClassificationModel = trees.fit(rows)
        judged = model.transform(assembler.transform(with_features(split, suffixes)))
        judged = judged.withColumn("bad_probability", vector_to_array("bad_url_probability")[1])

    verdict = F.when(F.col("bad_probability") > 0.5, "block").otherwise("allow")
    rule = F.lit(None).cast("string")
    for one in sorted(rules, key=lambda r: len(r.text)):
        verdict = F.when(one.fits(), "allow" if one.allow else "block").otherwise(verdict)
        rule = F.when(one.fits(), one.text).otherwise(rule)
    return judged.select(
        *[c for c in pages.columns if c not in OUTPUTS], "host", "path", rule.alias("rule"), verdict.alias("verdict"), "bad_probability"
    )


OUTPUTS = ("host", "path", "rule", "verdict", "bad_probability")
