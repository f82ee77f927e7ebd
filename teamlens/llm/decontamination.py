"""Find benchmark passages in documents by the q-gram lemma.

Texts are compared with A-Z lowered and every run of other ASCII characters than
letters and digits as one space. Benchmark items are cut into overlapping windows
of ``WINDOW`` bytes; a shorter item is one window. For partial quotes there are also
windows of ``QUOTE_WINDOW`` bytes, which start so close to each other that every quote
of ``SHORTEST_QUOTE`` bytes (about 13 words) holds a whole one, wherever it begins. A window of length L that occurs
in a document with at most k edits shares at least L + 1 - q - k * q of its q-grams
with it, all of them within k of one diagonal.

Per document, (1) a table of all benchmark q-grams marks the positions that hold
one, and only stretches with enough marks go on; (2) their q-grams are looked up,
and matches are counted per window in diagonal bands that overlap by half, so that
any k neighbouring diagonals lie in one band; (3) bands that reach the bound are
verified by a banded alignment of the window against that region.

Shorter windows get a smaller k. Null and empty documents and items, and items
of less than ``2 * Q`` bytes, match nothing; repeated items are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.llm.common import MIX, SMALL_CHUNK_BYTES, chunks, free_name, utf8

Q = 10
WINDOW = 80
STEP = 40
SHORTEST_QUOTE = 75
QUOTE_WINDOW = 60
MAX_EDITS = 5
MARK_BITS = 20
BLOCK_BYTES = 5 << 20
SEPARATE = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
FOUND = "array<struct<item_id:long,start:int,end:int,edits:int>>"


def normalised(text: bytes) -> bytes:
    return b" ".join(text.translate(SEPARATE).split())


def qgrams(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each byte."""
    low = np.ndarray((len(text) - Q + 1,), "<u8", text, strides=(1,))
    high = np.ndarray((len(text) - Q + 1,), "<u2", text, offset=8, strides=(1,))
    return (low ^ (high.astype(np.uint64) * MIX)) * MIX


def edits_within(window: bytes, region: bytes, limit: int) -> tuple[int, int, int] | None:
    """Best alignment of the whole window to a part of the region: (edits, start, end), if within ``limit``.

    Rows run over the window, cells over the region; free start and end in the region.
    """
    if (exact := region.find(window)) >= 0:
        return 0, exact, exact + len(window)
    cells = np.frombuffer(region, np.uint8)
    steps = np.arange(len(cells) + 1)
    row = np.zeros(len(cells) + 1, dtype=np.int64)
    for i, byte in enumerate(window, 1):
        after = np.minimum(row[:-1] + (cells != byte), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate(([i], after)) - steps) + steps
        if row.min() > limit:
            return None
    end = int(row.argmin())
    return int(row[end]), max(0, end - len(window)), end


def spans(size: int, window: int, step: int) -> set[tuple[int, int]]:
    """Start and end of windows every ``step`` bytes of a text, the last of them at its end."""
    last = max(0, size - window)
    return {(start, min(size, start + window)) for start in (*range(0, last, step), last)}


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from each ``low`` up to its ``high``, and the place of the pair it comes from."""
    counts = np.maximum(high - low, 0)
    of = np.repeat(np.arange(len(low)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + low[of]


def joined(hits: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Hits (item_id, start, end, edits) with those of one item that touch made one; the most edits of a window stay."""
    out: list[tuple[int, int, int, int]] = []
    for item, start, end, edits in sorted(hits):
        if out and out[-1][0] == item and start <= out[-1][2]:
            _, start, before, most = out.pop()
            end, edits = max(end, before), max(edits, most)
        out.append((item, start, end, edits))
    return out


class Passages:
    """A block of benchmark items, each indexed once by q-gram, and the windows cut from them.

    Positions count bytes of all items written one after another. Windows overlap, so
    which of them hold a q-gram is worked out when one is met.
    """

    def __init__(self, items: list[tuple[int, bytes]]):
        texts = [(item_id, text) for item_id, raw in items if len(text := normalised(raw)) >= 2 * Q]
        self.text = b"".join(text for _, text in texts)
        windows, size = [], 0
        whole = np.ones(len(self.text), dtype=bool)
        for item_id, text in texts:
            cut = spans(len(text), WINDOW, STEP) | spans(len(text), QUOTE_WINDOW, SHORTEST_QUOTE - QUOTE_WINDOW + 1)
            windows.append(np.array([(size + start, size + end, item_id) for start, end in sorted(cut)], np.int64))
            size += len(text)
            whole[size - Q + 1 : size] = False
        self.start, self.end, self.item = np.concatenate([np.zeros((0, 3), np.int64), *windows]).T.copy()
        length = self.end - self.start
        self.edits = np.minimum(MAX_EDITS, (length + 1 - Q) * 5 // (7 * Q))
        self.bound = length + 1 - Q - self.edits * Q
        self.least = int(self.bound.min()) if len(length) else 0
        self.at = np.flatnonzero(whole).astype(np.int32)
        keys = qgrams(np.frombuffer(self.text, np.uint8))[self.at] if texts else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.at = keys[order], self.at[order]
        self.marks = np.zeros(1 << MARK_BITS, dtype=bool)
        self.marks[self.keys >> np.uint64(64 - MARK_BITS)] = True

    def marked(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each q-gram of ``data`` and whether it lies in a stretch with enough marks."""
        grams = qgrams(data)
        total = np.concatenate(([0], np.cumsum(self.marks[grams >> np.uint64(64 - MARK_BITS)], dtype=np.int32)))
        span = min(WINDOW + MAX_EDITS, len(grams))
        dense = np.flatnonzero(total[span:] - total[:-span] >= self.least)
        near = np.zeros(len(grams) + 1, dtype=np.int32)
        np.add.at(near, dense, 1)
        np.add.at(near, dense + span, -1)
        return grams, np.cumsum(near[:-1]) > 0

    def search(self, text: bytes, grams: np.ndarray, positions: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Verified passages (item_id, start, end, edits) among the q-grams at ``positions`` of one text."""
        hashes = grams[positions]
        which, entry = ranges(np.searchsorted(self.keys, hashes, "left"), np.searchsorted(self.keys, hashes, "right"))
        position, at = positions[which], self.at[entry].astype(np.int64)
        of, window = ranges(np.searchsorted(self.start, at + Q - WINDOW, "left"), np.searchsorted(self.start, at, "right"))
        inside = self.end[window] >= at[of] + Q
        of, window = of[inside], window[inside]
        diagonal = position[of] - at[of] + self.start[window] + WINDOW
        band = MAX_EDITS + 1
        cells = np.concatenate([window * (1 << 32) + diagonal // band, window * (1 << 32) + np.maximum(diagonal // band - 1, 0)])
        cells, shared = np.unique(cells, return_counts=True)
        found: list[tuple[int, int, int, int]] = []
        last, reached = -1, 0
        for cell in cells[shared >= self.bound[cells >> 32]].tolist():
            w, start = cell >> 32, (cell & 0xFFFFFFFF) * band - WINDOW
            if w == last and start <= reached:
                continue
            begin = max(0, start - band)
            wanted = self.text[self.start[w] : self.end[w]]
            if hit := edits_within(wanted, text[begin : start + len(wanted) + 3 * band], int(self.edits[w])):
                last, reached = w, begin + hit[2]
                found.append((int(self.item[w]), begin + hit[1], reached, hit[0]))
        return joined(found)

    def in_texts(self, raw: list[bytes]) -> list[list[tuple[int, int, int, int]]]:
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in raw]
        texts = [normalised(text) for text in raw]
        data = np.frombuffer(b"\0".join(texts) + b"\0" * Q, np.uint8)
        grams, near = self.marked(data)
        ends = np.cumsum([len(t) + 1 for t in texts])
        where = np.flatnonzero(near)
        of_text = np.searchsorted(ends, where, "right")
        for i in np.unique(of_text).tolist():
            if i < len(texts):
                start = int(ends[i]) - len(texts[i]) - 1
                found[i] = self.search(texts[i], grams[start:], where[of_text == i] - start)
        return found


def benchmark_blocks(benchmark: DataFrame, id_column: str = "item_id") -> list[list[tuple[int, bytes]]]:
    """The items in blocks of about ``BLOCK_BYTES``, so that a task holds one bounded block at a time."""
    items = benchmark.filter("text is not null").select(F.col(id_column).alias("item_id"), utf8().alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    return [[(r["item_id"], bytes(r["text"])) for r in items.filter(part == i).collect()] for i in range(blocks)]


def with_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "passages") -> DataFrame:
    """``docs`` with a column ``name``, which replaces one of that name: the benchmark passages found in each text.

    Positions count bytes of the compared form of the text. Each block of the
    benchmark is one more column expression over the same scan.
    """
    context = docs.sparkSession.sparkContext
    columns = []
    for items in benchmark_blocks(benchmark):
        columns.append(_finder(context.broadcast(Passages(items)))(utf8(text)))
    found = F.concat(*columns) if columns else F.array().cast(FOUND)
    return docs.withColumn(name, found)


def _finder(passages):
    @F.arrow_udf(FOUND)
    def find(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for value in values:
            found = []
            for _, texts in chunks([pa.RecordBatch.from_arrays([value], ["text"])], "text", SMALL_CHUNK_BYTES):
                found += passages.value.in_texts(texts)
            rows = [[dict(zip(("item_id", "start", "end", "edits"), hit, strict=True)) for hit in hits] for hits in found]
            yield pa.array(rows, FOUND_TYPE)

    return find


FOUND_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
)


def contaminated_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits, passages): each benchmark item found in each document.

    An item may be quoted in several places: ``passages`` counts them, start and end are the first one's
    start and the last one's end. ``edits`` is the most that a window of it needed.
    """
    hits = with_passages(docs.select("doc_id", "text"), benchmark).select("doc_id", "passages")
    return (
        hits.filter(F.size("passages") > 0)
        .select("doc_id", F.explode("passages").alias("hit"))
        .groupBy("doc_id", "hit.item_id")
        .agg(F.min("hit.start").alias("start"), F.max("hit.end").alias("end"), F.max("hit.edits").alias("edits"), F.count("hit").alias("passages"))
    )


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage was found."""
    name = free_name(docs, "passages")
    return with_passages(docs, benchmark, name=name).filter(F.size(name) == 0).select(*docs.columns)
