"""Drop lines that many documents share, with an index that can be undone.

A line's key is the line without ASCII white space at its ends and with A-Z
lowered; the index holds its 96-bit hash. Reference rows (key, document) are the
exact record: adding a document adds its rows, removing it takes them out. From
them follow each key's document count and keeper, the largest id that holds it.

Keys that reach the count go into cuckoo filters, one for each shard of the key
space. Documents are scanned against the filters without a shuffle; only lines
that a filter knows, and texts that hold such a line, go on to the exact join.
Filters take insertions and deletions, so an update changes only the shards of
keys whose state changed. They are probed in blocks of bounded size, so the
memory of a task doesn't depend on the number of keys.

Null and empty texts are one empty line. Repeated rows of one document count
once. A null id counts as a document that is smaller than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.llm.common import ASCII_SPACE, MIX, chunks, materialize, mixed, utf8

MIN_CODE_POINTS = 40
MIN_DOCUMENTS = 5
SLOTS = 4
MAX_KICKS = 500
FILTER_BUCKETS = 1 << 14
KEYS_PER_SHARD = 1 << 15
PROBE_BLOCK_SHARDS = 1 << 10
NO_ID = -(2**63)

SPACE = ASCII_SPACE.encode()


class CuckooFilter:
    """16-bit fingerprints in buckets of four; supports insertion, lookup and deletion.

    Fingerprints that find no place after ``MAX_KICKS`` moves are kept in a short
    overflow list, so no inserted key is ever missed.
    """

    def __init__(self, table: np.ndarray | None = None, overflow: list[int] | None = None):
        self.table = np.zeros((FILTER_BUCKETS, SLOTS), dtype=np.uint16) if table is None else table
        self.overflow = overflow or []

    @staticmethod
    def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key."""
        spread = mixed(keys.astype(np.uint64))
        prints = ((spread >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = (spread & np.uint64(FILTER_BUCKETS - 1)).astype(np.int64)
        return prints, first, CuckooFilter.other(first, prints)

    @staticmethod
    def other(bucket, prints):
        step = (np.asarray(prints).astype(np.uint64) * MIX) >> np.uint64(40)
        return bucket ^ (step & np.uint64(FILTER_BUCKETS - 1)).astype(np.int64)

    def insert(self, keys: np.ndarray) -> None:
        for value, first, second in zip(*(a.tolist() for a in self.places(keys)), strict=True):
            bucket = first
            for kick in range(MAX_KICKS):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = value
                    break
                if kick:
                    slot = kick % SLOTS
                    held = int(self.table[bucket, slot])
                    self.table[bucket, slot] = value
                    value = held
                    bucket = int(self.other(np.int64(bucket), np.uint16(value)))
                else:
                    bucket = second
            else:
                self.overflow.append(value)

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for value, first, second in zip(*(a.tolist() for a in self.places(keys)), strict=True):
            for bucket in (first, second):
                held = np.flatnonzero(self.table[bucket] == value)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
            else:
                if value in self.overflow:
                    self.overflow.remove(value)

    def to_bytes(self) -> bytes:
        return self.table.tobytes() + np.array(self.overflow, dtype=np.uint16).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        values = np.frombuffer(data, dtype=np.uint16).copy()
        cut = FILTER_BUCKETS * SLOTS
        return cls(values[:cut].reshape(FILTER_BUCKETS, SLOTS), values[cut:].tolist())


def line_keys(text: bytes, min_code_points: int) -> list[bytes | None]:
    """The key of each line; None for lines too short to be considered."""
    keys: list[bytes | None] = []
    for line in text.split(b"\n"):
        key = line.strip(SPACE).lower() if len(line) >= min_code_points else b""
        if len(key) < min_code_points or not key.isascii() and len(key.decode()) < min_code_points:
            keys.append(None)
        else:
            keys.append(key)
    return keys


def hashes_of(key: bytes) -> tuple[int, int]:
    """Two independent hashes of a key: a signed 64-bit one and a 32-bit one."""
    return xxhash.xxh64_intdigest(key) - (1 << 63), xxhash.xxh32_intdigest(key)


def line_references(docs: DataFrame, min_code_points: int = MIN_CODE_POINTS, id_column: str = "doc_id") -> DataFrame:
    """The reference rows of ``docs``: (key, check, doc_id) for each long line, once per row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            ids, keys, checks = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                for key in {k for k in line_keys(text, min_code_points) if k is not None}:
                    value, check = hashes_of(key)
                    ids.append(doc_id)
                    keys.append(value)
                    checks.append(check)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(checks, pa.int64()), pa.array(ids, pa.int64())],
                ["key", "check", "doc_id"],
            )

    ids = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(ids, utf8().alias("text")).mapInArrow(scan, "key long, check long, doc_id long")


def without_documents(references: DataFrame, removed: DataFrame) -> DataFrame:
    """The reference rows after the documents in ``removed`` (a doc_id column) are taken out."""
    return references.join(removed.select("doc_id").distinct(), "doc_id", "left_anti")


def repeated_keys(references: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keys found in at least ``min_documents`` documents, with that count and the largest id."""
    by_document = references.groupBy("key", "check", "doc_id").agg(F.lit(1).alias("one"))
    counts = by_document.groupBy("key", "check").agg(F.count("one").alias("n_docs"), F.max("doc_id").alias("keeper"))
    return counts.filter(F.col("n_docs") >= min_documents)


def _shard(shards: int):
    return F.pmod(F.shiftright(F.col("key"), 20), F.lit(shards)).cast("int")


def build_filters(repeated: DataFrame, shards: int) -> DataFrame:
    """One filter per shard: (shard, filter)."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter()
        made.insert(rows["key"].to_numpy())
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "filter": [made.to_bytes()]})

    keyed = repeated.select(_shard(shards).alias("shard"), "key")
    return keyed.groupBy("shard").applyInPandas(build, "shard int, filter binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int) -> DataFrame:
    """Filters for the repeated keys ``after`` an update, made from those ``before`` it.

    Only shards in which a key became or ceased to be repeated are touched.
    """
    pair = ["key", "check"]
    changes = (
        after.join(before, pair, "left_anti").select("key", F.lit(True).alias("insert"))
        .unionByName(before.join(after, pair, "left_anti").select("key", F.lit(False).alias("insert")))
        .withColumn("shard", _shard(shards))
    )

    def apply(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        current = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter()
        if len(rows):
            current.delete(rows.loc[~rows["insert"], "key"].to_numpy())
            current.insert(rows.loc[rows["insert"], "key"].to_numpy())
        shard = (old if len(old) else rows)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "filter": [current.to_bytes()]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(apply, "shard int, filter binary")


class _Probe:
    """A block of filters, stacked so that many keys are looked up at once."""

    def __init__(self, rows: list, shards: int):
        self.shards = shards
        self.row = np.full(shards, -1)
        self.tables = np.zeros((len(rows) + 1, FILTER_BUCKETS, SLOTS), dtype=np.uint16)
        self.overflow = set()
        for i, row in enumerate(rows):
            held = CuckooFilter.from_bytes(bytes(row["filter"]))
            self.row[row["shard"]] = i
            self.tables[i] = held.table
            self.overflow |= {(row["shard"], value) for value in held.overflow}

    def known(self, keys: np.ndarray) -> np.ndarray:
        shard = (keys >> 20) % self.shards
        prints, first, second = CuckooFilter.places(keys)
        table = self.row[shard]
        found = (self.tables[table, first] == prints[:, None]).any(1) | (self.tables[table, second] == prints[:, None]).any(1)
        if self.overflow:
            found |= np.fromiter(((s, p) in self.overflow for s, p in zip(shard.tolist(), prints.tolist(), strict=True)), bool, len(keys))
        return found


def drop_repeated_lines(
    docs: DataFrame,
    repeated: DataFrame,
    filters: DataFrame,
    shards: int,
    min_code_points: int = MIN_CODE_POINTS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Each row of ``docs`` as (doc_id, n_lines, n_dropped, text) without its repeated lines.

    The filters are collected in blocks of ``PROBE_BLOCK_SHARDS``; each task holds one
    block at a time. Lines that a filter knows are confirmed by the exact join.
    """
    context = docs.sparkSession.sparkContext
    blocks = []
    for first in range(0, shards, PROBE_BLOCK_SHARDS):
        block = filters.filter(F.col("shard").between(first, first + PROBE_BLOCK_SHARDS - 1)).collect()
        if block:
            blocks.append(context.broadcast(_Probe(block, shards)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            keys = [line_keys(text, min_code_points) for text in texts]
            hashed = [hashes_of(k) if k is not None else None for of_doc in keys for k in of_doc]
            values = np.array([h[0] if h else 0 for h in hashed], dtype=np.int64)
            known = np.zeros(len(values), dtype=bool)
            for block in blocks:
                known |= block.value.known(values)
            out: list[tuple] = []
            at = 0
            for row, doc_id, text, of_doc in zip(
                batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), texts, keys, strict=True
            ):
                hits = {hashed[at + i] for i in np.flatnonzero(known[at : at + len(of_doc)]) if hashed[at + i]}
                at += len(of_doc)
                out.append((row, doc_id, len(of_doc), text, bool(hits), row, 0))
                out.extend((row, doc_id, None, None, True, key, check) for key, check in hits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), SCAN_TYPES, strict=True)], SCAN_NAMES
            )

    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"),
        utf8().alias("text"),
    ).mapInArrow(scan, "row long, doc_id long, n_lines long, text binary, suspect boolean, key long, check long")
    scanned = materialize(scanned, "scanned-lines")

    lines = scanned.filter(F.col("n_lines").isNull()).select("row", "doc_id", "key", "check")
    confirmed = (
        lines.join(repeated, ["key", "check"]).filter(F.col("doc_id") != F.col("keeper"))
        .groupBy("row").agg(F.collect_set(F.struct("key", "check")).alias("drop"))
    )
    whole = scanned.filter(F.col("n_lines").isNotNull())
    texts = whole.filter("suspect").join(confirmed, "row", "left")
    untouched = whole.filter("not suspect").withColumn("drop", F.lit(None).cast("array<struct<key:long,check:long>>"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, kept in chunks(batches, "text"):
            dropped = []
            for i, drop in enumerate(batch.column("drop").to_pylist()):
                gone = {(d["key"], d["check"]) for d in drop or ()}
                dropped.append(0)
                if gone:
                    lines, keys = kept[i].split(b"\n"), line_keys(kept[i], min_code_points)
                    left = [x for x, k in zip(lines, keys, strict=True) if k is None or hashes_of(k) not in gone]
                    dropped[i], kept[i] = len(lines) - len(left), b"\n".join(left)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_lines"), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_lines", "n_dropped", "text"],
            )

    columns = ["doc_id", "n_lines", "text", "drop"]
    rebuilt = texts.select(*columns).mapInArrow(rebuild, "doc_id long, n_lines long, n_dropped long, text binary")
    return rebuilt.unionByName(
        untouched.select("doc_id", "n_lines", F.lit(0).cast("long").alias("n_dropped"), "text")
    ).select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_lines", "n_dropped", F.col("text").cast("string").alias("text"))


SCAN_NAMES = ["row", "doc_id", "n_lines", "text", "suspect", "key", "check"]
SCAN_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_(), pa.int64(), pa.int64()]


def dedup_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_code_points: int = MIN_CODE_POINTS) -> DataFrame:
    """Index ``docs`` from scratch and return them without their repeated lines."""
    repeated = materialize(repeated_keys(line_references(docs, min_code_points), min_documents), "repeated-lines")
    shards = max(1, -(-repeated.count() // KEYS_PER_SHARD))
    filters = materialize(build_filters(repeated, shards), "line-filters")
    return drop_repeated_lines(docs, repeated, filters, shards, min_code_points)
