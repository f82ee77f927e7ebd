"""From raw documents to token files: the corpus operators run one after another.

Each stage takes ``(spark, docs, tables_dir)`` and returns the rows it keeps, which
are stored and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from teamlens.llm import decontamination, language_id, mixing, simhash_dedup, token_files
from teamlens.llm.common import free_name, materialize, read_table
from teamlens.llm.queries import SOURCE_WEIGHTS


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in which no language is recognised."""
    name = free_name(docs, "language")
    predicted = language_id.with_language(docs, language_id.train(docs), name=name)
    return predicted.filter(~language_id.rejected(predicted[name])).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash_dedup.one_per_group(docs, simhash_dedup.near_duplicate_groups(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    name = free_name(docs, "mix")
    return mixing.take_copies(mixing.mix_sources(docs, SOURCE_WEIGHTS, name=name), name)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the mix into token files and return their index."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_token_files(spark, token_files.write_token_files(docs, path))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_target_weights),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
