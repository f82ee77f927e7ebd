"""The corpus operators applied to a folder of tables with production settings.

Each function takes ``(spark, tables_dir)`` and returns one row per input row,
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamlens.llm import (
    cross_polytope, decontamination, language_id, license_scan, line_dedup, lm_scoring, mixing, ranked_search, repeated_bytes,
    simhash_dedup, token_files, url_filter, whitening,
)
from teamlens.llm.common import doc_bucket, read_table
from teamlens.llm.url_filter import Rule

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule("net", "/", allow=False),
    Rule("example.net", "/en/", allow=True),
    Rule("example.com", "/de/", allow=False),
    Rule("org", "/fr/", allow=True),
)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of each document and the digest of what stays after repeated lines are dropped."""
    kept = line_dedup.dedup_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL, by rule or by the trees."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labelled = url_filter.with_host_and_path(pages).select("url", url_filter.unwanted_host().alias("label"))
    return url_filter.judge_urls(pages, labelled, URL_RULES)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document under a word model and the mixing model; a tenth is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = doc_bucket("doc_id", 10) == 0
    return lm_scoring.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near duplicates."""
    groups = simhash_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    return decontamination.contaminated_spans(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id: one row per query and rank."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return cross_polytope.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size, its source's target and the words of it that the mix takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named in each document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode all documents into token files and return each one's place and checksum as read back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_token_files(spark, token_files.write_token_files(read_table(spark, tables_dir, "documents"), path))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language; a third of the documents is not learnt from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = doc_bucket("doc_id", 3) == 1
    predicted = language_id.with_language(docs.select("doc_id", "text"), language_id.train(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous"
    )


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, and the digest of what stays without them."""
    kept = repeated_bytes.without_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding, counted in steps of 1/64, along the sixteen principal components: one row for each component."""
    vectors = whitening.usable(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    counted = vectors.select("vec_id", steps.alias("steps"))
    model = whitening.fit(counted, "steps")
    error = whitening.identity_error(counted, "steps", model)
    rows = F.lit(model.rows).cast("long")
    away = F.zip_with("steps", F.array(*map(F.lit, model.sums.tolist())).cast("array<long>"), lambda x, total: F.try_subtract(F.try_multiply(rows, x), total))
    apart = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*map(F.lit, (model.variances / (model.total_variance or 1.0)).tolist())).cast("array<double>")
    white = whitening.whiten(counted.withColumn("deviation", apart), "steps", model)
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), rows.alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )
