"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each bit a binary classifier over
byte trigrams tells the languages with +1 from those with -1: naive Bayes log
odds, taken from trigram counts over all training texts. A text's mean log odds
per bit are decoded to the codeword with the lowest logistic loss, in which each
bit weighs as much as its classifier separates the two sides. Predictions see
the text only.

Null texts and texts without a letter are ``und`` with score 0. With no training
rows at all, every text is ``und``. A text is ambiguous if the best codeword's
share of belief stays below ``MIN_SCORE``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.llm.common import MIX, SMALL_CHUNK_BYTES, chunks, laid_out, utf8

HASH_BITS = 16
SMOOTHING = 0.5
MIN_SCORE = 0.5
CODE_SEED = 11
UNKNOWN = "und"
TRIGRAM = np.uint64(0xFFFFFF)


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 per language.

    Up to five languages get all ways to split them in two; more get seeded random
    splits, ten for each doubling, with no two alike.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1.0, -1.0)
    draw, columns = np.random.default_rng(CODE_SEED), {}
    while len(columns) < 10 * int(np.ceil(np.log2(languages))):
        column = draw.choice([-1.0, 1.0], languages) * 1.0
        column *= column[0]
        if abs(column.sum()) < languages:
            columns[column.tobytes()] = column
    return np.stack(list(columns.values()), axis=1)


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigram that starts at each byte, with a space on both sides of every text.

    Also returns where each text's trigrams begin.
    """
    data, starts, _ = laid_out([b" " + text.lower() + b" " for text in texts], 8)
    grams = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) & TRIGRAM
    grams *= MIX
    grams >>= np.uint64(64 - HASH_BITS)
    return grams.astype(np.int32), starts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    log_odds: np.ndarray
    bit_weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The share of belief in each language, a row per text."""
        grams, starts = trigrams(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
        bounds = np.stack((starts, starts + sizes), axis=1).ravel()
        bits = np.stack([np.add.reduceat(odds[grams], bounds)[::2] for odds in self.log_odds], axis=1)
        evidence = bits / np.sqrt(sizes)[:, None]
        losses = np.logaddexp(0, -evidence[:, None, :] * self.codes[None]) @ self.bit_weights
        belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return belief / belief.sum(axis=1, keepdims=True)


def train(docs: DataFrame) -> LanguageModel:
    """Count trigrams per language over all rows with text and lang, and set up the classifiers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            labels = batch.column("lang").to_pylist()
            for label in sorted(set(labels)):
                grams, starts = trigrams(own := [t for t, x in zip(texts, labels, strict=True) if x == label])
                counts = np.bincount(grams, minlength=1 << HASH_BITS)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(seen)), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())],
                    ["lang", "gram", "n"],
                )

    counted = (
        docs.filter("text is not null and lang is not null").select("lang", utf8().alias("text"))
        .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique().tolist())
    counts = np.zeros((len(languages), 1 << HASH_BITS))
    counts[rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int), rows["gram"]] = rows["n"]
    shares = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.ones((1, 1 << HASH_BITS), np.float32), np.ones(1))
    plus = np.stack([shares[column > 0].mean(axis=0) for column in codes.T])
    minus = np.stack([shares[column < 0].mean(axis=0) for column in codes.T])
    log_odds = np.log(plus / minus)
    separation = ((plus - minus) * log_odds).sum(axis=1)
    return LanguageModel(languages, codes, log_odds.astype(np.float32), separation / separation.mean())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name``: lang, score and ambiguous. It replaces a column of that name."""

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predict(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for value in values:
            parts = []
            for _, texts in chunks([pa.RecordBatch.from_arrays([value], ["text"])], "text", SMALL_CHUNK_BYTES):
                shares = model.scores(texts) if model.languages else np.zeros((len(texts), 1))
                best, top = shares.argmax(axis=1), shares.max(axis=1)
                letters = np.fromiter((any(map(str.isalpha, t.decode())) for t in texts), bool, len(texts))
                known = letters & bool(model.languages)
                names = np.where(known, np.array([*model.languages, UNKNOWN], dtype=object)[best], UNKNOWN)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(names, pa.string()), pa.array(np.where(known, top, 0.0)), pa.array(known & (top < MIN_SCORE))],
                    ["lang", "score", "ambiguous"],
                ))
            yield pa.concat_arrays(parts) if parts else pa.array([], LANGUAGE_TYPE)

    return docs.withColumn(name, predict(utf8(text)))


LANGUAGE_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


def rejected(language: Column) -> Column:
    """Whether a prediction speaks against keeping the document: no letters, or no clear language."""
    return (language["lang"] == UNKNOWN) | language["ambiguous"]
