"""Near-duplicate groups by 64-bit SimHash, found with a Gray-order hierarchical index.

Two fingerprints within ``max_bits`` bits agree on at least one of
``max_bits + 1`` bit blocks. So each distinct fingerprint is sent once per block
to the bucket named by that block's value, and every link shows up in some
bucket. A task sorts its buckets by Gray rank, where neighbours share most bits,
and builds a tree over them: a node holds the bits its members have in common (a
mask and a pattern). Pairs of nodes are compared from the roots down. The
difference on common bits only grows on the way, so a pair is dropped with all
its members once it exceeds the limit; and if common differences and free bits
together stay within it, all members are linked at once.

Copies share a fingerprint and cost one row. A bucket returns a forest of links,
not all pairs, and the components of all forests are joined up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.llm.common import chunks, free_name, materialize, utf8
from teamlens.llm.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
FANOUT = 8
# Most pairs of nodes opened at once, and most fingerprints put in one index (but always whole buckets).
FRONTIER = 1 << 17
INDEX_ROWS = 1 << 17


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit by bit the majority over the XXH64 of its word shingles.

    A-Z are lowered first. Repeated shingles count each time; a text with fewer
    words is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:count].tolist(), (ends[min(len(words), shingle_words) - 1 :] - 1).tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 255):
        ones += bits[start : start + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id") -> DataFrame:
    """(doc_id, text_hash, fingerprint) for each row; the fingerprint is a signed 64-bit number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            prints = np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    source = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), utf8().alias("text")
    )
    return source.mapInArrow(scan, "doc_id long, text_hash long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Trees over the fingerprints of many buckets, one level of nodes per array."""

    def __init__(self, buckets: np.ndarray, values: np.ndarray):
        order = np.lexsort((gray_rank(values), buckets))
        self.values = values[order]
        self.component = np.arange(len(values))
        group = buckets[order]
        every = np.full(len(values), ~np.uint64(0))
        self.levels = [(self.values, every, np.arange(len(values)), np.arange(len(values)) + 1)]
        low, high = self.values, self.values
        while len(group) > 1 and (group[1:] == group[:-1]).any():
            new = np.concatenate(([True], group[1:] != group[:-1]))
            first = np.flatnonzero(new)
            within = np.arange(len(group)) - np.repeat(first, np.diff(first, append=len(group)))
            starts = np.flatnonzero(within % FANOUT == 0)
            ends = np.append(starts[1:], len(group))
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            group = group[starts]
            self.levels.append((low, ~(low ^ high), starts, ends))

    def links(self, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of fingerprints that hang each linked group together."""
        roots = np.arange(len(self.levels[-1][0]))
        self._descend(len(self.levels) - 1, roots, roots, max_bits)
        hung = np.flatnonzero(self.component != np.arange(len(self.component)))
        return self.values[hung], self.values[self.component[hung]]

    def _descend(self, level: int, a: np.ndarray, b: np.ndarray, max_bits: int) -> None:
        if level == 0:
            apart = self.component[a] != self.component[b]
            a, b = a[apart], b[apart]
        pattern, mask, starts, ends = self.levels[level]
        common = mask[a] & mask[b]
        differ = np.bitwise_count((pattern[a] ^ pattern[b]) & common)
        all_near = differ + np.bitwise_count(~common) <= max_bits
        self._join(level, a[all_near], b[all_near])
        open_ = (differ <= max_bits) & ~all_near
        if level == 0:
            return
        a, b = a[open_], b[open_]
        step = max(1, FRONTIER // FANOUT**2)
        for i in range(0, len(a), step):
            self._descend(level - 1, *self._children(level, a[i : i + step], b[i : i + step]), max_bits)

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a child of ``a`` and a child of ``b``, each pair once."""
        _, _, starts, ends = self.levels[level]
        wide, high = ends[a] - starts[a], ends[b] - starts[b]
        cells = wide * high
        pair = np.repeat(np.arange(len(a)), cells)
        cell = np.arange(len(pair)) - np.repeat(np.cumsum(cells) - cells, cells)
        left, right = starts[a][pair] + cell // high[pair], starts[b][pair] + cell % high[pair]
        keep = left <= right
        return left[keep], right[keep]

    def _join(self, level: int, a: np.ndarray, b: np.ndarray) -> None:
        """Unite all members below the nodes ``a`` and ``b``, pair by pair."""
        if not len(a):
            return
        first, last = a, a + 1
        first_b, last_b = b, b + 1
        for _, _, starts, ends in self.levels[level:0:-1]:
            first, last = starts[first], ends[last - 1]
            first_b, last_b = starts[first_b], ends[last_b - 1]
        inner = [np.stack((np.repeat(f, n - f), np.concatenate([np.arange(x, y) for x, y in zip(f, n, strict=True)])))
                 for f, n in ((first, last), (first_b, last_b)) if level]
        u, v = np.concatenate([np.stack((first, first_b)), *inner], axis=1)
        part = self.component
        while True:
            u, v = part[u], part[v]
            apart = u != v
            if not apart.any():
                break
            u, v = u[apart], v[apart]
            np.minimum.at(part, np.maximum(u, v), np.minimum(u, v))
            while (part[part] != part).any():
                part[:] = part[part]


def whole_buckets(batches: Iterator[pa.RecordBatch], rows: int = INDEX_ROWS) -> Iterator[pa.Table]:
    """Rows sorted by block and value, in tables of about ``rows`` rows that never part a bucket."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            block, value = batch["block"].to_numpy(), batch["value"].to_numpy()
            last = int(np.argmax((block == block[-1]) & (value == value[-1])))
            if last:
                yield pa.Table.from_batches([*held[:-1], batch.slice(0, last)])
                held, size = [batch.slice(last)], batch.num_rows - last
    if held:
        yield pa.Table.from_batches(held)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) between distinct fingerprints that connect all those within ``max_bits`` bits."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned(F.col("fingerprint"), a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"),
        )
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
    ]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            bucket = table["value"].to_numpy() * np.int64(max_bits + 1) + table["block"].to_numpy()
            u, v = GrayIndex(bucket, table["fingerprint"].to_numpy().view(np.uint64)).links(max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    spread = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*blocks)).alias("at"))
    buckets = spread.select("at.block", "at.value", "fingerprint").repartition("block", "value")
    buckets = buckets.sortWithinPartitions("block", "value")
    return buckets.mapInArrow(search, "u long, v long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_column: str = "doc_id"
) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id) for each row of ``docs``.

    component_id is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits, or null if no reachable row has an id. Null and
    empty texts have fingerprint zero and are linked like any other.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_column), "fingerprints")
    nodes = connected_components(near_links(prints, max_bits))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    named = smallest.join(nodes, smallest["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = named.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, groups: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with one document kept per group: that with the smallest id.

    Rows without an id come last in their group. Of exact repeats of a row, one stays.
    """
    name = free_name(docs, "kept_row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    without_id = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = (
        groups.groupBy("component_id", without_id.alias("without_id"))
        .agg(F.min(order).alias("kept"))
        .select(F.struct("kept.doc_id", "kept.text_hash").alias(name))
    )
    row = F.struct(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    found = docs.withColumn(name, row).join(kept, name, "left_semi")
    return found.dropDuplicates([name]).select(*docs.columns)
