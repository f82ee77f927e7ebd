"""Score texts with a byte-level language model that mixes context bit predictors.

Each bit of a text is predicted from the 0 to 5 bytes before it: one predictor per
context length, from exact counts of what followed that context. The predictions are
combined in the logistic domain by weights that a gate selects (the bit's position and
how many contexts are known). A last stage refines the mixed prediction by what
followed such predictions before.

Counting covers every training text. Texts are cut once, in parts of bounded size, into
their distinct 6-byte strings with counts. All parts' strings meet by context, where they are
added up; each string's predictions go straight back to the parts that hold it. So
the counts may grow with the corpus while a task holds one part. Contexts of up to two bytes
have few counts, which every task gets; only the predictions of longer ones are stored.

Weights and last stage are fitted to every byte of every training text by Newton
steps, whose sums are made in tasks. A byte is predicted from counts without itself;
equal strings have equal predictions, so each is worked out once. While a text is
scored, both go on learning from it, ``STEP`` bytes at a time.

Beside it stands a word model with additive smoothing. A word more frequent than one in
``FREQUENT`` is looked up in a table that can't exceed that many rows; the
others are joined by their 64-bit hash.

Null texts are scored as empty ones: one end symbol. A-Z are lowered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.llm.common import ASCII_SPACE, bytes_where, chunks, laid_out, materialize, utf8, word_hashes

ORDERS = 6
SHORT = 3
FREQUENT = 1 << 20
SMOOTHING = 0.1
PIECE = 1 << 16
TEXT_BYTES = 1 << 20
PART_BYTES = 32 << 20
HELD_KEYS = 1 << 20
PASSES = 8
LANES = 128
STEP = 64
RATE = 0.0007
FOLLOW = 1 / STEP
BINS = 24
SCALE = 16
UNKNOWN = -128
WORD_BYTE = bytes_where(lambda b: b not in ASCII_SPACE.encode())
CONTEXT = np.uint64((1 << 40) - 1)
BYTE = np.uint64(8)


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end symbol, that byte and the five before it as one number.

    The newest byte is on top. Also returns where each text begins.
    """
    data, starts, ends = laid_out(texts, 8)
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    at = np.repeat((starts - 7 - first).astype(np.int32), sizes)
    at += np.arange(len(at), dtype=np.int32)
    strings = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[at]
    strings >>= np.uint64(16)
    return strings, first


def places(strings: np.ndarray) -> np.ndarray:
    """The strings as numbers that sort by context, its newest byte first, and then by the byte that follows."""
    return (strings & CONTEXT) << BYTE | strings >> np.uint64(40)


def strings_at(place: np.ndarray) -> np.ndarray:
    """The strings that have these ``places``."""
    return place >> BYTE | (place & np.uint64(255)) << np.uint64(40)


def shortened(place: np.ndarray, order: int) -> np.ndarray:
    """Places with only the newest ``order`` bytes of the context."""
    return place >> BYTE >> np.uint64(40 - 8 * order) << BYTE | place & np.uint64(255)


def byte_bits(place: np.ndarray) -> np.ndarray:
    """The eight bits of the byte that follows, the highest first."""
    return np.unpackbits((place & np.uint64(255)).astype(np.uint8)[:, None], axis=1)


def counts_along(known: np.ndarray, times: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """How often each asked context was followed by the first 0 to 8 bits of its byte: (9, asked). ``known`` is sorted."""
    total = np.concatenate(([0], np.cumsum(times, dtype=np.int64)))
    found = np.empty((9, len(asked)), np.int64)
    for bits in range(9):
        rest = np.uint64(8 - bits)
        first = asked >> rest << rest
        found[bits] = total[np.searchsorted(known, first + (np.uint64(1) << rest))] - total[np.searchsorted(known, first)]
    return found


def summed(place: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places, sorted, and the sum of their times."""
    known, at = np.unique(place, return_inverse=True)
    return known, np.bincount(at, times, len(known)).astype(np.int64)


def odds_along(asked: np.ndarray, known: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log odds of a one for the eight bits after each asked context, in steps of 1 / ``SCALE``: (2, asked, 8).

    The second array is the same without one occurrence of the asked byte itself. A context that was never seen has ``UNKNOWN``.
    """
    found, sign = counts_along(known, times, asked), byte_bits(asked).T * 2.0 - 1
    odds = np.empty((2, len(asked), 8), np.int8)
    for own in range(2):
        seen, other = np.maximum(found[1:] - own, 0), found[:-1] - found[1:]
        steps = np.clip(np.rint(np.log((seen + 0.4) / (other + 0.4)) * SCALE), -127, 127)
        odds[own] = np.where(seen + other > 0, steps * sign, UNKNOWN).T
    return odds


def short_odds(place: np.ndarray, short: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``odds_along`` the contexts of under ``SHORT`` bytes, whose counts are in ``short``: (2, string, 8, SHORT)."""
    odds = np.empty((2, len(place), 8, SHORT), np.int8)
    for order, (known, times) in enumerate(short):
        asked, at = np.unique(shortened(place, order), return_inverse=True)
        odds[..., order] = odds_along(asked, known, times)[:, at]
    return odds


def long_odds(place: np.ndarray, times: np.ndarray) -> np.ndarray:
    """``odds_along`` the longer contexts: (2, string, 8, ORDERS - SHORT).

    ``place`` must hold all strings that share their newest ``SHORT`` context bytes.
    """
    odds = np.empty((2, len(place), 8, ORDERS - SHORT), np.int8)
    for order in range(SHORT, ORDERS):
        asked, at = np.unique(shortened(place, order), return_inverse=True)
        odds[..., order - SHORT] = odds_along(asked, asked, np.bincount(at, times, len(asked)))[:, at]
    return odds


def gated(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """The mixing model's inputs: all predictors' log odds, 0 if unknown, and last how many contexts are known: (string, 8, ORDERS + 1)."""
    inputs = np.zeros((len(short), 8, ORDERS + 1), np.int8)
    inputs[..., :SHORT], inputs[..., SHORT:ORDERS] = short, long
    known = inputs[..., :ORDERS] != UNKNOWN
    inputs[..., :ORDERS] *= known
    inputs[..., ORDERS] = known.sum(axis=2)
    return inputs


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def prediction_bin(x: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(x * 1.5 + (BINS - 1) / 2), 0, BINS - 1).astype(np.int64)


def mix(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The mixed log odds of a one: (string, 8)."""
    chosen = weights.astype(np.float32)[np.arange(8), inputs[:, :, ORDERS]]
    return np.einsum("sbo,sbo->sb", inputs[:, :, :ORDERS].astype(np.float32), chosen) / SCALE


class MixingModel:
    """The gated weights (bit, contexts known, order) and the last, refining stage (bit, bin)."""

    def __init__(self):
        self.weights = np.full((8, ORDERS + 1, ORDERS), 0.3)
        self.refined = np.tile(squash((np.arange(BINS) - (BINS - 1) / 2) / 1.5), (8, 1))

    def prepared(self, inputs: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each string's predictions, bits and mixed log odds; a last row of zeros stands for what follows a text's end."""
        pieces = [mix(inputs[at : at + PIECE], self.weights) for at in range(0, len(inputs), PIECE)]
        rows = inputs[:, :, :ORDERS].reshape(-1, 8 * ORDERS)
        return tuple(np.concatenate((x, np.zeros_like(x, shape=(1, x.shape[1])))) for x in (rows, bits, np.concatenate(pieces)))

    def score(self, strings: tuple[np.ndarray, np.ndarray, np.ndarray], codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, learning on from each text as it goes.

        ``codes`` gives the row of ``strings``, which are ``prepared``, at each byte of the texts; they begin at ``first``.
        """
        sizes = np.diff(first, append=len(codes))
        order, total = np.argsort(-sizes, kind="stable"), np.zeros(len(first))
        for at in range(0, len(order), LANES):
            lanes = order[at : at + LANES]
            total[lanes] = self._score_lanes(strings, codes, first[lanes], sizes[lanes])
        return total

    def _score_lanes(self, strings, codes: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``score`` of a few texts side by side, the longest first."""
        inputs, bits, mixed = strings
        total = np.zeros(len(first))
        # A text's own weights (input, bit) are zero where the input belongs to another bit.
        rate = np.kron(np.eye(8), np.full((ORDERS, 1), RATE / SCALE**2)).astype(np.float32)
        own = np.zeros((len(first), 8 * ORDERS, 8), np.float32)
        refined = np.tile(self.refined.astype(np.float32).ravel(), (len(first), 1))
        rows = np.arange(len(first) * 8).reshape(-1, 1, 8) * BINS
        for start in range(0, int(sizes[0]), STEP):
            live = int(np.searchsorted(-sizes, -start))
            at = start + np.arange(min(STEP, int(sizes[0]) - start))
            inside = at < sizes[:live, None]
            which = np.where(inside, codes.take(first[:live, None] + at, mode="clip"), len(inputs) - 1)
            x = inputs.take(which, axis=0).astype(np.float32)
            odds = x @ own[:live]
            odds += mixed.take(which, axis=0)
            bit, one = bits.take(which, axis=0).astype(np.float32), squash(odds)
            cell = prediction_bin(odds)
            cell += rows[:live]
            likely = np.abs(np.clip((one + refined.take(cell)) / 2, 1e-6, 1 - 1e-6) + (bit - 1))
            likely[~inside] = 1
            # One logarithm serves four bits.
            likely = likely.reshape(live, -1, 4)
            total[:live] += np.log(likely[..., 0] * likely[..., 1] * (likely[..., 2] * likely[..., 3])).sum(axis=1)
            own[:live] += (x.transpose(0, 2, 1) @ (bit - one)) * rate
            zeros, ones = np.bincount((cell * 2 + (bit > 0)).ravel(), minlength=live * 16 * BINS).reshape(live, -1, 2).transpose(2, 0, 1)
            refined[:live] += FOLLOW * (ones - (zeros + ones) * refined[:live])
        return total / np.log(10)


class Tally:
    """Distinct 64-bit keys and how often each was counted."""

    def __init__(self):
        self.keys, self.times = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, values: np.ndarray, counted: np.ndarray) -> None:
        """Take in ``values``, counting those for which ``counted`` is 1."""
        codes, keys = pd.factorize(values)
        times = np.bincount(codes, counted, len(keys))
        codes, self.keys = pd.factorize(np.concatenate((self.keys, keys)))
        self.times = np.bincount(codes, np.concatenate((self.times, times)), len(self.keys)).astype(np.int64)

    def rows(self, part: int | None) -> Iterator[pa.RecordBatch]:
        """All counts, by key, as rows of ``in_parts``; starts anew."""
        order = np.argsort(self.keys)
        for start in range(0, len(order), PIECE):
            at = order[start : start + PIECE]
            none = [pa.nulls(len(at), kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(at), pa.int64()), *none, pa.array(self.keys[at].view(np.int64)), pa.array(self.times[at])], PART_NAMES
            )
        self.__init__()


def in_parts(docs: DataFrame, learnt: Column, id_column: str) -> DataFrame:
    """The texts of ``docs``, lowered, in parts of bounded size, with what was counted in them.

    (part, row, doc_id, text, key, n): a row has a text, or a 6-byte string's place with its count in
    the part, or without a part a word with its count. Only texts for which ``learnt`` holds are
    counted; other texts' strings are there with n = 0. The end of a text is word 0.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size, words, strings = None, 0, Tally(), Tally()
        for batch, texts in chunks(batches, "text", TEXT_BYTES):
            texts = [text.lower() for text in texts]
            part = batch.column("row")[0].as_py() if part is None else part
            columns = [pa.array(np.full(len(texts), part)), batch.column("row"), batch.column("doc_id"), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(texts), pa.int64()), pa.nulls(len(texts), pa.int64())], PART_NAMES)
            counted = batch.column("learnt").to_numpy(zero_copy_only=False).astype(np.int8)
            found, first = byte_strings(texts)
            strings.add(found, np.repeat(counted, np.diff(first, append=len(found))))
            learn = [text for text, yes in zip(texts, counted, strict=True) if yes]
            found = np.append(word_hashes(laid_out(learn, 1, b"\n")[0], WORD_BYTE)[1], np.zeros(len(learn), np.uint64))
            words.add(found, np.ones(len(found), np.int8))
            size += sum(map(len, texts))
            if size >= PART_BYTES or len(strings.keys) >= HELD_KEYS:
                strings.keys = places(strings.keys)
                yield from strings.rows(part)
                part, size = None, 0
            if len(words.keys) >= HELD_KEYS:
                yield from words.rows(None)
        strings.keys = places(strings.keys)
        yield from strings.rows(part)
        yield from words.rows(None)

    source = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"), utf8().alias("text"),
        F.coalesce(learnt, F.lit(False)).alias("learnt"),
    )
    return source.mapInArrow(cut, "part long, row long, doc_id long, text binary, key long, n long")


def part_strings(parts: DataFrame) -> DataFrame:
    """(part, place, n) for each part's distinct strings."""
    return parts.filter("part is not null and key is not null").select("part", F.col("key").alias("place"), "n")


def short_counts(strings: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each context length under ``SHORT``, the sorted places and their counts: at most 2 ** 24 of them."""
    older = ((1 << 8 * (ORDERS - SHORT)) - 1) << 8
    rows = strings.filter("n > 0").groupBy(F.expr(f"place & ~{older}L").alias("place")).agg(F.sum("n").alias("n")).toPandas()
    place, times = rows["place"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    return [summed(shortened(place, order), times) for order in range(SHORT)]


def whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows (place, part, n), sorted by place, in runs that keep together what shares its newest ``SHORT`` context bytes."""
    shared = 8 * (ORDERS - SHORT)
    held: list[list[np.ndarray]] = []
    for batch in batches:
        held.append([batch.column(name).to_numpy() for name in ("place", "part", "n")])
        if sum(len(x[0]) for x in held) >= PIECE:
            held = [[np.concatenate(x) for x in zip(*held, strict=True)]]
            cut = int(np.searchsorted(held[0][0], held[0][0][-1] >> shared << shared))
            if cut:
                place, part, times = (x[:cut] for x in held[0])
                yield place.view(np.uint64), part, times
                held = [[x[cut:] for x in held[0]]]
    if held:
        place, part, times = (np.concatenate(x) for x in zip(*held, strict=True))
        yield place.view(np.uint64), part, times


def packed(rows: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each run of ``rows``; the runs end at ``ends``."""
    width = rows[:1].nbytes if len(rows) else 1
    offsets = np.concatenate(([0], ends * width)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type, *shape: int) -> np.ndarray:
    """The rows of all values of a ``packed`` column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, *shape)


def string_predictions(strings: DataFrame) -> DataFrame:
    """(part, place, n, odds): the longer contexts' predictions for each part's strings, many in one row.

    Rows without a part are there to learn from: each counted string once, with its count in all parts, and
    predictions that leave out one occurrence of itself.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, part, times in whole_contexts(batches):
            distinct, at = np.unique(place, return_inverse=True)
            total = np.bincount(at, times, len(distinct)).astype(np.int64)
            odds, left_out = long_odds(distinct, total)
            learnt = np.flatnonzero(total)
            if len(learnt):
                whole = np.array([len(learnt)])
                columns = [packed(x[learnt], whole) for x in (distinct, total, left_out)]
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), *columns], PREDICTED)
            order = np.argsort(part, kind="stable")
            ends = np.append(np.flatnonzero(np.diff(part[order])) + 1, len(part))
            columns = [packed(place[order], ends), pa.nulls(len(ends), pa.binary()), packed(odds[at[order]], ends)]
            yield pa.RecordBatch.from_arrays([pa.array(part[order][ends - 1]), *columns], PREDICTED)

    placed = strings.repartition(F.shiftright("place", 8 * (ORDERS - SHORT))).sortWithinPartitions("place")
    return placed.mapInArrow(predict, "part long, place binary, n binary, odds binary")


def fit_sums(inputs: np.ndarray, bits: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over all occurrences for each bit and gate: loss, slope and curvature by the weights; then zeros and ones by bin."""
    sums, cells = np.zeros((8, ORDERS + 1, 1 + ORDERS + ORDERS**2)), np.zeros((8, BINS, 2))
    mixed = mix(inputs, weights)
    one = squash(mixed.astype(np.float64))
    for i in range(8):
        cells[i] = np.bincount(prediction_bin(mixed[:, i]) * 2 + bits[:, i], times, 2 * BINS).reshape(-1, 2)
        for gate in range(1, ORDERS + 1):
            rows = np.flatnonzero(inputs[:, i, ORDERS] == gate)
            x, p, bit, n = inputs[rows, i, :ORDERS] / SCALE, one[rows, i], bits[rows, i], times[rows]
            curve = (x * (n * p * (1 - p))[:, None]).T @ x
            sums[i, gate] = np.concatenate(([-(n * np.log(np.where(bit, p, 1 - p))).sum()], (n * (bit - p)) @ x, curve.ravel()))
    return np.concatenate((sums.ravel(), cells.ravel()))


def train(predicted: DataFrame, short: list[tuple[np.ndarray, np.ndarray]]) -> MixingModel:
    """Fit the mixing model to every counted occurrence in ``predicted``, the rows of ``string_predictions``."""
    counted, model = predicted.filter("part is null").select("place", "n", "odds"), MixingModel()
    shared = predicted.sparkSession.sparkContext.broadcast([(known, odds_along(known, known, times)[1]) for known, times in short])

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
                place = unpacked(row.column("place"), np.uint64)
                times, long = unpacked(row.column("n"), np.int64), unpacked(row.column("odds"), np.int8, 8, ORDERS - SHORT)
                of_short = [odds[np.searchsorted(known, shortened(place, order))] for order, (known, odds) in enumerate(shared.value)]
                total = total + fit_sums(gated(np.stack(of_short, axis=2), long), byte_bits(place), times, weights)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

        total = np.zeros(8 * ((ORDERS + 1) * (1 + ORDERS + ORDERS**2) + 2 * BINS))
        for row in counted.mapInArrow(add_up, "sums binary").collect():
            total += np.frombuffer(row["sums"])
        return total[: -16 * BINS].reshape(8, ORDERS + 1, -1), total[-16 * BINS :].reshape(8, BINS, 2)

    weights, step = model.weights, np.zeros_like(model.weights)
    lowest = np.full((8, ORDERS + 1), np.inf)
    for _ in range(PASSES):
        now, _ = sums(weights + step)
        better = now[:, :, 0] < lowest
        weights = np.where(better[:, :, None], weights + step, weights)
        lowest = np.where(better, now[:, :, 0], lowest)
        curve = now[:, :, 1 + ORDERS :].reshape(8, ORDERS + 1, ORDERS, ORDERS) + np.eye(ORDERS)
        newton = np.linalg.solve(curve, now[:, :, 1 : 1 + ORDERS, None])[..., 0]
        step = np.where(better[:, :, None], newton, step / 2)
    cells = sums(weights)[1]
    model.weights, model.refined = weights, (cells[:, :, 1] + model.refined) / (cells.sum(axis=2) + 1)
    return model


def mixing_scores(parts: DataFrame, predicted: DataFrame, short: list[tuple[np.ndarray, np.ndarray]], model: MixingModel) -> DataFrame:
    """(row, score): the mixing model's log10 probability of each text in ``parts``."""
    shared = parts.sparkSession.sparkContext.broadcast((model, short))

    def score(texts: pa.Table, strings: pa.Table) -> pa.Table:
        model, short = shared.value
        place = unpacked(strings["place"], np.uint64)
        inputs = gated(short_odds(place, short)[0], unpacked(strings["odds"], np.int8, 8, ORDERS - SHORT))
        known, prepared = pd.Index(strings_at(place)), model.prepared(inputs, byte_bits(place))
        rows, scores = [], []
        for batch, run in chunks(texts.to_batches(), "text", 4 * TEXT_BYTES):
            at, first = byte_strings(run)
            rows.append(batch.column("row").to_numpy())
            scores.append(model.score(prepared, known.get_indexer(at), first))
        return pa.table({"row": np.concatenate(rows), "score": np.concatenate(scores)})

    strings = predicted.filter("part is not null").select(F.col("part").alias("of_part"), "place", "odds")
    texts = parts.filter("text is not null").select("part", "row", "text")
    return texts.groupBy("part").cogroup(strings.groupBy("of_part")).applyInArrow(score, "row long, score double")


def score_texts(docs: DataFrame, learnt: Column, id_column: str = "doc_id") -> DataFrame:
    """Both models' log10 probability of each text in ``docs``, learnt from those for which ``learnt`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte,
    a row for each row of ``docs``.
    """
    parts = materialize(in_parts(docs, learnt, id_column), "language-texts", "zstd")
    words = parts.filter("part is null").groupBy("key").agg(F.sum("n").alias("n"))
    words = materialize(words, "language-words")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = words.filter(F.col("n") > tokens / FREQUENT).toPandas().sort_values("key")
    shared = docs.sparkSession.sparkContext.broadcast((frequent["key"].to_numpy(), frequent["n"].to_numpy()))
    short = short_counts(part_strings(parts))
    predicted = materialize(string_predictions(part_strings(parts)), "language-predictions", "zstd")
    scores = mixing_scores(parts, predicted, short, train(predicted, short))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = shared.value
        for batch, texts in chunks(batches, "text", TEXT_BYTES):
            data, _, ends = laid_out(texts, 1, b"\n")
            at, words = word_hashes(data, WORD_BYTE)
            of = np.append(np.searchsorted(ends, at, "right"), np.arange(len(texts)))
            words = np.append(words, np.zeros(len(texts), np.uint64)).view(np.int64)
            place = np.minimum(np.searchsorted(keys, words), max(0, len(keys) - 1))
            found = keys[place] == words if len(keys) else np.zeros(len(words), bool)
            logs = np.log10(counts[place[found]] + SMOOTHING) if len(keys) else np.zeros(0)
            rows = batch.column("row").to_numpy()
            known, size = of[found], len(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), pa.nulls(size, pa.int64()), batch.column("doc_id"), pa.array(np.bincount(of, minlength=size)),
                    pa.array(np.bincount(known, minlength=size)), pa.array(np.bincount(known, logs, size).astype(float)),
                    pa.array(np.fromiter(map(len, texts), np.int64, size)),
                ],
                NAMES,
            )
            rare = ~found
            none = [pa.nulls(int(rare.sum()), kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(rows[of[rare]]), pa.array(words[rare]), *none], NAMES)

    schema = "row long, key long, doc_id long, n_tokens long, n_known long, base double, n_bytes long"
    scanned = parts.filter("text is not null").select("row", "doc_id", "text").mapInArrow(scan, schema)
    # Document rows get keys of their own, spread out, so that the join doesn't send them all to one task.
    spread = scanned.withColumn("text_row", F.col("key").isNull()).withColumn("key", F.coalesce("key", F.xxhash64("row")))
    rare_words = words.select(F.col("key"), F.col("n"), F.lit(False).alias("text_row"))
    rare = F.col("n_tokens").isNull()
    joined = spread.join(rare_words, ["key", "text_row"], "left")
    joined = joined.unionByName(scores.withColumn("n_tokens", F.lit(0).cast("long")), allowMissingColumns=True)
    norm = float(np.log10(tokens + SMOOTHING * (vocabulary + 1)))
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            (F.max("n_known") + F.count(F.when(rare, F.col("n")))).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (
                F.max("base")
                + F.coalesce(F.sum(F.when(rare, F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING))), F.lit(0.0))
                - F.max("n_tokens") * F.lit(norm)
            ).alias("base_score"),
            F.max("score").alias("score"),
            (-F.max("score") / float(np.log10(2)) / (F.max("n_bytes") + 1)).alias("bits_per_byte"),
        )
        .drop("row")
    )


NAMES = ["row", "key", "doc_id", "n_tokens", "n_known", "base", "n_bytes"]
PART_NAMES = ["part", "row", "doc_id", "text", "key", "n"]
PREDICTED = ["part", "place", "n", "odds"]
