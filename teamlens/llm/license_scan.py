"""Find licence notices by voting on alignment diagonals.

Every run of ``K`` words in every text is hashed and joined with the same hashes
of the known notices. A match at word i of the text and word j of a notice votes
for diagonal i - j. Votes are summed per text, notice and diagonal; neighbouring
diagonals, as an inserted or missing word makes them, are merged into one span.
A span counts if its votes, checked by a second hash, cover enough of the notice.

Whole licence texts are cut into overlapping passages, each a notice of its own, so that any
part of a text that holds one is recognised. Passages that other licences share tell nothing and are left out.

Words are runs of ASCII letters, digits and all other non-ASCII characters, with
A-Z lowered. Null and empty texts have no words and no labels; repeated rows are
scanned separately.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamlens.llm.common import MIX, bytes_where, chunks, laid_out, mixed, utf8, word_hashes
from teamlens.llm.license_texts import CREATIVE_COMMONS, CREATIVE_COMMONS_VERSIONS, LICENSE_TEXTS

K = 3
MERGE_WITHIN = 3
MIN_COVERED = 0.75
PASSAGE_WORDS = 24
BROADCAST_RUNS = 100_000
WORD_BYTE = bytes_where(lambda b: b > 0x7F or chr(b).isalnum())

#: Phrases that name a licence when their words stand next to each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Short notices and the opening words of well-known licence texts.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2.0": "apache-2",
    "you may not use this file except in compliance with the license": "apache-2",
    "licensed under the gnu general public license version": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution share alike": "cc-by-sa",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "of the gnu general public license": "gpl",
    "of the gnu lesser general public license": "lgpl",
} | {
    f"creative commons {name} {version}": label for name, label in CREATIVE_COMMONS.items() for version in CREATIVE_COMMONS_VERSIONS
}


def word_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """All K-word runs of the texts: text number, first word's number, hash and check hash.

    The last array is the number of words in each text.
    """
    data, starts, ends = laid_out([t.lower() for t in texts], 1)
    at, hashes = word_hashes(data, WORD_BYTE)
    of_text = np.searchsorted(ends, at, "right")
    count = np.bincount(of_text, minlength=len(texts))
    number = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    whole = np.flatnonzero(of_text[K - 1 :] == of_text[: len(at) - K + 1]) if len(at) >= K else np.zeros(0, np.int64)
    run = check = np.zeros(len(whole), np.uint64)
    for i in range(K):
        run = (run ^ hashes[whole + i]) * MIX
        check = mixed(check + hashes[whole + i])
    return of_text[whole], number[whole], mixed(run), check, count


def telling_notices(notices: Mapping[str, str], texts: Mapping[str, str]) -> dict[str, str]:
    """``notices`` and the passages of whole licence ``texts``, without those that a text of another licence covers."""
    passages = dict(notices)
    for text, label in texts.items():
        words = text.split()
        last = max(0, len(words) - PASSAGE_WORDS)
        for start in (*range(0, last, PASSAGE_WORDS // 2), last):
            passages[" ".join(words[start : start + PASSAGE_WORDS])] = label
    runs_of = {text: set(word_runs([text.encode()])[2].tolist()) for text in (*passages, *texts)}

    def shared(passage: str, label: str) -> bool:
        runs = runs_of[passage]
        return any(len(runs & runs_of[text]) >= MIN_COVERED * len(runs) for text, other in texts.items() if other != label)

    return {passage: label for passage, label in passages.items() if not shared(passage, label)}


def notice_table(docs: DataFrame, notices: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """(gram, known_check, notice, label, is_phrase, notice_at, runs) for every K-word run of the notices.

    Up to ``BROADCAST_RUNS`` rows are sent to every task; a longer table is joined by a shuffle.
    """
    of, at, runs, checks, _ = word_runs([text.encode() for text, _, _ in notices])
    size = np.bincount(of, minlength=len(notices))
    rows = [
        (g, c, n, notices[n][1], notices[n][2], p, int(size[n]))
        for n, p, g, c in zip(of.tolist(), at.tolist(), runs.view(np.int64).tolist(), checks.view(np.int64).tolist(), strict=True)
    ]
    schema = "gram long, known_check long, notice int, label string, is_phrase boolean, notice_at int, runs int"
    table = docs.sparkSession.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_RUNS else table


def joined_labels(kind: Column) -> Column:
    """The distinct labels of the rows for which ``kind`` holds, sorted and joined by commas."""
    return F.concat_ws(",", F.array_sort(F.collect_set(F.when(kind, F.col("label")))))


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    texts: Mapping[str, str] = LICENSE_TEXTS,
    id_column: str = "doc_id",
) -> DataFrame:
    """One row per document: word count, phrase places, labels and the best span's coverage.

    ``spans`` lists every accepted span with its label, first word, word count and
    coverage. A phrase counts only where all its words stand in place. ``notices`` are short
    wordings, ``texts`` whole licences; both map to labels.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            of, at, runs, checks, count = word_runs(texts)
            rows, ids = batch.column("row").to_numpy(), batch.column("doc_id")
            none = pa.nulls(len(of), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), ids, pa.array(count, pa.int64()), *[pa.nulls(len(texts), pa.int64())] * 3], NAMES
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[of]), none, none, pa.array(at, pa.int64()), pa.array(runs.view(np.int64)), pa.array(checks.view(np.int64))],
                NAMES,
            )

    known = notice_table(docs, [(p, x, True) for p, x in phrases.items()] + [(p, x, False) for p, x in telling_notices(notices, texts).items()])
    grams = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"), utf8().alias("text")
    ).mapInArrow(scan, ", ".join(f"{name} long" for name in NAMES))
    votes = (
        grams.join(known, "gram", "left")
        .filter(F.col("n_words").isNotNull() | (F.col("check") == F.col("known_check")))
        .withColumn("diagonal", F.col("at") - F.col("notice_at"))
    )
    diagonals = votes.groupBy("row", "notice", "label", "is_phrase", "runs", "diagonal").agg(
        F.count("at").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
    )
    in_notice = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.when(F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal").over(in_notice) > MERGE_WITHIN), 1).otherwise(0)
    spans = (
        diagonals.withColumn("new", apart)
        .withColumn("span", F.sum("new").over(in_notice))
        .groupBy("row", "notice", "label", "is_phrase", "runs", "span")
        .agg(
            F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"),
            F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        )
        .withColumn("covered", F.least(F.coalesce(F.col("votes") / F.col("runs"), F.lit(0.0)), F.lit(1.0)))
        .withColumn("accepted", F.col("covered") >= F.when(F.col("is_phrase"), 1.0).otherwise(MIN_COVERED))
    )
    phrase = F.col("accepted") & F.col("is_phrase")
    span = F.struct("label", "first", (F.col("last") - F.col("first") + K).alias("words"), "covered")
    return spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("first"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).alias("last_word"),
        joined_labels(phrase).alias("base_labels"),
        joined_labels(F.col("accepted")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("accepted"), F.col("covered"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(F.col("accepted"), span))).alias("spans"),
    ).drop("row")


NAMES = ["row", "doc_id", "n_words", "at", "gram", "check"]
