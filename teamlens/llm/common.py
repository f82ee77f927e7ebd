"""Helpers shared by the corpus operators: table access, stored intermediates, text as arrays.

Texts reach Python as UTF-8 bytes. ``bytes.split``, ``strip`` and ``lower``
treat exactly the ASCII white space ``[\\x20\\x09-\\x0D]`` and the letters A-Z,
so byte operations give the word rules of these operators without a decode.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamlens.session import new_run_id, output_root

CHUNK_BYTES = 4 << 20
# For steps whose arrays or objects take many times the room of their texts.
SMALL_CHUNK_BYTES = 1 << 20
ASCII_SPACE = " \t\n\x0b\x0c\r"
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xBF58476D1CE4E5B9)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; also bounds the Arrow batches in which its texts will reach Python."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(CHUNK_BYTES))
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts lineage and survives lost executors; the stored table stays
    until the owner of the shared folder clears it. Page sizes are checked every
    100 rows: thousands of texts between two checks would make one page, which each
    task holds in memory whole, to write and to read it.
    """
    spark = df.sparkSession
    path = f"{output_root(spark)}/corpus/{name}-{new_run_id()}"
    df.write.option("parquet.page.size.row.check.max", 100).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(column: str = "text") -> Column:
    """The text's UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def doc_bucket(column: str, buckets: int) -> Column:
    """crc32 of the id written as text, modulo ``buckets`` (a null id is written as '')."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % buckets


def chunks(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of whole rows holding about ``chunk_bytes`` of ``column``."""
    for batch in batches:
        values = batch.column(column).to_pylist()
        start = size = 0
        for i, value in enumerate(values):
            size += len(value)
            if size >= chunk_bytes:
                yield batch.slice(start, i + 1 - start), values[start : i + 1]
                start, size = i + 1, 0
        if start < len(values):
            yield batch.slice(start), values[start:]


def laid_out(texts: list[bytes], gap: int, fill: bytes = b"\0") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one byte array with ``gap`` times the byte ``fill`` before each and after the last.

    Returns the array and each text's start and end in it.
    """
    pad = fill * gap
    data = np.frombuffer(pad + pad.join(texts) + pad, dtype=np.uint8)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(sizes + gap)
    return data, ends - sizes, ends


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX2
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every maximal run of bytes for which ``word_byte`` holds.

    ``data`` must begin with a byte that belongs to no word.
    """
    inside = word_byte[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    gaps = np.diff(starts, append=len(data))
    offset = np.arange(starts[0], len(data), dtype=np.int32)
    offset -= np.repeat(starts.astype(np.int32), gaps)
    powers = np.cumprod(np.full(int(gaps.max()), MIX2, dtype=np.uint64))
    values = powers[offset]
    values *= (data[starts[0] :] + np.uint16(1)) * inside[starts[0] :]
    return starts, mixed(np.add.reduceat(values, starts - starts[0]))


def bytes_where(keep) -> np.ndarray:
    """A 256-entry table that tells for each byte value whether ``keep`` holds."""
    return np.array([bool(keep(b)) for b in range(256)])
