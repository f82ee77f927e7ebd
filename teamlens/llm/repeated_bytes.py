"""Removing byte strings that occur earlier in the collection, built up one column at a time.

A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a
document with a smaller id, or further left in the same document. Strings never
cross documents, and they are judged on the texts as given.

Sorting whole documents by one inserted symbol a round would take as many rounds as
the longest text has bytes. So texts are first cut into short pieces that line up:

1. The smallest hash among the 16-byte grams of a window of ``length`` bytes is its
   anchor. Equal windows have equal anchors at equal distances. Windows in a row that
   share one anchor form a piece. Anchors met only once need no further look.
2. Pieces around equal anchors stand below each other. Every round inserts one
   symbol of each piece and updates their order by the symbols read so far (the
   Burrows-Wheeler transform of that column) and the length that each has in
   common with the one before. Where ``length`` symbols agree, windows are equal,
   and all but the earliest are repeats.

Spark's sorted shuffle files feed the columns, so a task holds the pieces of one batch
of anchors. Pieces that agree in full are met once per 4 MB of text. An anchor that
is met very often is left to a plain aggregation of its single windows.

Null and empty texts lose nothing. Rows with one id and different texts are documents
of their own, ordered by a checksum; rows that agree in both are one document. Rows
without an id come last. Only ``doc_id`` and ``text`` are read, so other columns may
have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from teamlens.llm.common import CHUNK_BYTES, MIX, MIX2, chunks, laid_out, utf8

LENGTH = 100
GRAM = 16
# An anchor met more often than this is settled window by window.
MANY_PIECES = 200_000
PLACED_AT_ONCE = 10_000
LAST_ID = (1 << 63) - 1
# UTF-8 never holds this byte: it stands where a piece has no symbol.
ABSENT = 0xFF


def anchored_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int):
    """Runs of windows that share an anchor.

    Returns for each run its text's number, first window, number of windows, the anchor's
    distance from the first window, and the anchor itself. Places are places in ``data``.
    """
    span = length - GRAM + 1
    grams = len(data) - GRAM + 1
    low = np.ndarray((grams,), "<u8", data, strides=(1,))
    high = np.ndarray((grams,), "<u8", data, offset=8, strides=(1,))
    keys = (low * MIX) ^ ((high * MIX2) >> np.uint64(7))
    keys ^= keys >> np.uint64(31)
    keys *= MIX2
    # Ties go to the left: the place fills the lower bits.
    keys &= ~np.uint64(0xFFFFFFF)
    keys |= np.arange(grams, dtype=np.uint64)
    padded = np.full(-(-grams // span) * span + span, ~np.uint64(0))
    padded[:grams] = keys
    blocks = padded.reshape(-1, span)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(after[:grams], before[span - 1 : span - 1 + grams])
    change = np.empty(grams, dtype=bool)
    change[0], change[1:] = True, least[1:] != least[:-1]
    long = np.flatnonzero(ends - starts >= length)
    change[starts[long]] = True
    stops = ends[long] - length + 1
    change[stops[stops < grams]] = True
    first = np.flatnonzero(change)
    count = np.diff(first, append=grams)
    own = np.searchsorted(starts[long], first, side="right") - 1
    inside = (own >= 0) & (first < stops[own]) if len(long) else np.zeros(len(first), bool)
    first, count, own = first[inside], count[inside], long[own[inside]]
    place = (least[first] & np.uint64(0xFFFFFFF)).astype(np.int64)
    return own, first, count, place - first, (least[first] >> np.uint64(28)).astype(np.int64)


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``first``, one range after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def earliest_windows(symbols: np.ndarray, group: np.ndarray, age: np.ndarray, length: int) -> np.ndarray:
    """Which windows are the earliest of their text: (columns - length + 1, rows).

    ``symbols`` has a column of all pieces in each row. ``group`` is ascending; only rows of one
    group are compared. ``age`` tells which of two rows is earlier.
    """
    rows = len(group)
    order = np.arange(rows)
    common = np.zeros(rows, dtype=np.int32)
    opens = np.empty(rows, dtype=bool)
    opens[0], opens[1:] = True, group[1:] != group[:-1]
    common[opens] = -1
    number = np.cumsum(opens) - 1
    kept = np.zeros((len(symbols) - length + 1, rows), dtype=bool)
    for column, read in enumerate(symbols):
        symbol = read[order]
        breaks = np.flatnonzero((symbol[1:] != symbol[:-1]) & ~opens[1:]) + 1
        common += ~opens
        if len(breaks):
            mixed = np.zeros(number[-1] + 1, dtype=bool)
            mixed[number[breaks]] = True
            at = np.flatnonzero(mixed[number])
            rank = np.argsort(number[at] * 256 + symbol[at], kind="stable")
            old = common[at]
            same = (number[at][rank][1:] == number[at][rank][:-1]) & (symbol[at][rank][1:] == symbol[at][rank][:-1])
            new = np.zeros(len(at), dtype=np.int32)
            # What two rows share is the least that any two neighbours between them share.
            bounds = np.stack((rank[:-1][same] + 1, rank[1:][same] + 1), axis=1).ravel()
            new[1:][same] = np.minimum.reduceat(np.append(old, 0), bounds)[::2] if len(bounds) else 0
            new[opens[at]] = -1
            common[at], order[at] = new, order[at][rank]
        if column >= length - 1:
            alike = common >= length
            heads = np.flatnonzero(~alike)
            if len(heads) == rows:
                kept[column - length + 1] = True
                continue
            least = np.minimum.reduceat(age[order], heads)
            sizes = np.diff(heads, append=rows)
            kept[column - length + 1, order] = age[order] == np.repeat(least, sizes)
    return kept


def _document() -> list[Column]:
    """What names a document: its id, and a checksum that tells apart texts of one id."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"),
        F.coalesce((F.crc32(utf8()) % (1 << 16)).cast("int"), F.lit(0)).alias("twin"),
    ]


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, doc, run) for all texts; ``run`` packs checksum, first window, windows and the anchor's distance."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in chunks(batches, "text"):
            data, starts, ends = laid_out(values, length)
            own, first, count, distance, anchor = anchored_runs(data, starts, ends, length)
            twin = batch.column("twin").to_numpy()[own].astype(np.int64)
            run = (((twin << 32) | (first - starts[own])) << 14) | (count << 7) | distance
            yield pa.RecordBatch.from_arrays([pa.array(anchor), batch.column("doc").take(pa.array(own)), pa.array(run)], ["anchor", "doc", "run"])

    return texts.mapInArrow(cut, "anchor long, doc long, run long")


def _unpacked(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and the anchor's distance."""
    return (runs >> 14) & 0xFFFFFFFF, (runs >> 7) & 127, runs & 127


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Texts as they travel between executors: each compressed on its own."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(text) for text in texts.to_pylist()], pa.binary())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Runs of rows with about ``CHUNK_BYTES`` of text, and their texts unpacked."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        texts, start, size = [], 0, 0
        for i, packed in enumerate(batch.column("text").to_pylist(), 1):
            texts.append(unpack(packed))
            size += len(texts[-1])
            if size >= CHUNK_BYTES or i == len(batch):
                yield batch.slice(start, i - start), texts
                texts, start, size = [], i, 0


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each run; of pieces that agree in full within a chunk, the earliest."""
    for batch, values in _texts(batches):
        data, starts, _ = laid_out(values, 8)
        lists = batch.column("runs")
        sizes = lists.value_lengths().to_numpy()
        flat = lists.flatten()
        own = np.repeat(np.arange(len(sizes)), sizes)
        anchor, run = flat.field("anchor").to_numpy(), flat.field("run").to_numpy()
        first, count, distance = _unpacked(run)
        size = count + length - 1
        text = data[spread(starts[own] + first, size)]
        doc = batch.column("doc").to_numpy()[own]
        offsets = np.concatenate(([0], np.cumsum(size)))
        weights = np.cumprod(np.full(size.max(initial=1), MIX2, dtype=np.uint64))
        sums = (text + np.uint64(1)) * weights[np.arange(len(text)) - np.repeat(offsets[:-1], size)]
        digest = np.add.reduceat(sums, offsets[:-1]) if len(size) else np.zeros(0, np.uint64)
        order = np.lexsort((run, doc, digest, anchor))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (digest[order][1:] != digest[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
        chosen = order[new]
        texts = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[chosen]), pa.array(doc[chosen]), pa.array(run[chosen]), texts.take(pa.array(chosen))],
            ["anchor", "doc", "run", "piece"],
        )


def _settle(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The earliest windows among pieces that arrive sorted by anchor, as ranges of windows."""

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        anchor, doc, run = (rows.column(c).to_numpy() for c in ("anchor", "doc", "run"))
        first, count, distance = _unpacked(run)
        pieces = rows.column("piece").combine_chunks()
        offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1].astype(np.int64)
        text = np.frombuffer(pieces.buffers()[2], np.uint8)
        most = length - GRAM
        symbols = np.full((most + length, len(run)), ABSENT, dtype=np.uint8)
        for start in range(0, len(run), PLACED_AT_ONCE):
            some = np.arange(start, min(start + PLACED_AT_ONCE, len(run)))
            size = offsets[some + 1] - offsets[some]
            symbols[spread(most - distance[some], size), np.repeat(some, size)] = text[offsets[some[0]] : offsets[some[-1] + 1]]
        age = np.empty(len(run), dtype=np.int64)
        age[np.lexsort((run, doc))] = np.arange(len(run))
        kept = earliest_windows(symbols, anchor, age, length)
        window = np.arange(len(kept))[:, None] - (most - distance)
        kept &= (window >= 0) & (window < count)
        edge = np.diff(np.pad(kept, ((1, 1), (0, 0))).astype(np.int8), axis=0)
        own, begin = np.nonzero(edge.T == 1)
        end = np.nonzero(edge.T == -1)[1]
        begin_at = first[own] + begin - (most - distance[own])
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[own]), pa.array((run[own] >> 46).astype(np.int32)), pa.array(begin_at), pa.array((end - begin).astype(np.int64))],
            ["doc", "twin", "first", "count"],
        )

    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        anchor = rows.column("anchor").to_numpy()
        whole = int(np.searchsorted(anchor, anchor[-1]))
        if whole:
            yield ranges(rows.slice(0, whole))
        held = rows.slice(whole)
    if held:
        yield ranges(held)


def _removed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated bytes."""
    for batch, values in _texts(batches):
        left, removed, spans = [], [], []
        for i, text in enumerate(values):
            runs, kept = batch.column("runs")[i].as_py(), batch.column("kept")[i].as_py()
            gone = np.zeros(len(text), dtype=bool)
            if runs:
                first, count, _ = _unpacked(np.array(runs))
                repeats = np.zeros(len(text), dtype=np.int8)
                repeats[spread(first, count)] = 1
                if kept:
                    repeats[spread(*np.array([(x["first"], x["count"]) for x in kept]).T)] = 0
                steps = np.zeros(len(text) + length, dtype=np.int32)
                steps[: len(text)] += repeats
                steps[length:] -= repeats
                gone = np.cumsum(steps[: len(text)]) > 0
            left.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])))
        sizes = [len(text) for text in values]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(left, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _single_windows(pieces: DataFrame, length: int) -> DataFrame:
    """The earliest windows of ``pieces`` by grouping equal windows, however many there are."""
    first, count = F.shiftright("run", 14).bitwiseAND(0xFFFFFFFF), F.shiftright("run", 7).bitwiseAND(127)
    windows = pieces.select("doc", F.shiftright("run", 46).cast("int").alias("twin"), first.alias("first"), "piece",
                            F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))).alias("step"))
    place = F.struct("doc", "twin", (F.col("first") + F.col("step")).alias("first"))
    text = F.expr(f"substring(piece, step + 1, {length})")
    return windows.groupBy(F.sha2(text, 256).alias("window")).agg(F.min(place).alias("place")).select("place.*", F.lit(1).cast("long").alias("count"))


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH, many_pieces: int = MANY_PIECES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each document and the bytes that stay, as binary.

    ``length`` lies between 17 and 112. The result is one plan in which the texts are dealt out by document
    once, for cutting pieces and for removing bytes. Anchors are found twice, which is cheaper than storing them.
    """
    document = ["doc", "twin"]
    texts = docs.select(*_document(), utf8().alias("text"))
    runs = _runs(texts, length)
    repeated = runs.groupBy("anchor").count().filter("count > 1").select("anchor", (F.col("count") > many_pieces).alias("crowded"))
    of_document = (
        runs.join(repeated, "anchor").withColumn("twin", F.shiftright("run", 46).cast("int"))
        .groupBy(*document).agg(F.collect_list(F.struct("anchor", "run", "crowded")).alias("runs"))
    )
    marked = texts.withColumn("text", _packed("text")).join(of_document, document, "left")

    def pieces(crowded: bool) -> DataFrame:
        wanted = F.filter("runs", lambda run: run["crowded"] == crowded)
        return marked.withColumn("runs", wanted).filter(F.size("runs") > 0).mapInArrow(
            lambda batches: _pieces(batches, length), "anchor long, doc long, run long, piece binary"
        )

    kept = pieces(False).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _settle(batches, length), "doc long, twin int, first long, count long"
    )
    kept = kept.unionByName(_single_windows(pieces(True), length))
    kept = kept.groupBy(*document).agg(F.collect_list(F.struct("first", "count")).alias("kept"))
    return marked.join(kept, document, "left").select(
        F.nullif("doc", F.lit(LAST_ID)).alias("doc_id"), "text", F.col("runs.run").alias("runs"), "kept"
    ).mapInArrow(lambda batches: _removed(batches, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
