"""Write token ids as flat binary files that training jobs can map into memory, and read them back.

A token set is a folder with three files per part, in ascending id order:

- ``<part>.ids``: all token ids, little-endian unsigned integers, 16-bit if the
  vocabulary fits and else 32-bit. Every document ends with id 0.
- ``<part>.offsets``: 64-bit start of each document in the part, and the part's end.
- ``<part>.docs``: 64-bit document ids.

A manifest table names the files of the tasks that succeeded, so files left by a
failed or repeated attempt are never read. A part's base, the tokens before it,
is the prefix sum over the manifest, one row per part. Documents without an id come first;
the manifest counts them. Null texts are empty: one end id.

Files go through ``pyarrow.fs``, so the folder may be a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teamlens.llm.common import SMALL_CHUNK_BYTES, chunks
from teamlens.session import new_run_id, output_root

END_ID = 0
# Pieces of text whose ids a worker remembers, about 200 bytes each. Beyond that, only those met again are kept.
CACHED_PIECES = 500_000
RUN_PIECES = 256
PART_BYTES = 32 << 20
MANIFEST = "part int, name string, width int, n_docs long, n_without_id long, n_tokens long"


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str) -> tuple[Callable[[list[str]], list[bytes]], type]:
    """A function from texts to their ids as bytes, and the ids' integer type.

    A byte-level tokenizer never joins text across a single space that stands before
    a word, so texts are cut there and the ids of each piece are kept for the next
    time it occurs. Where a space stands before other white space or the end, the
    tokenizer may join them; such texts are encoded whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    width = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    known: dict[str, bytes] = {}
    met_again: set[str] = set()

    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        sizes[number] = len(token)

    def plain(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, width) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(pieces: set[str]) -> None:
        """Encode new pieces in runs; a token's size in bytes tells to which piece it belongs."""
        new = pieces.difference(known)
        met_again.update(pieces.difference(new))
        if len(known) + len(new) > CACHED_PIECES:
            kept = {piece: known[piece] for piece in met_again}
            known.clear()
            known.update(kept)
            met_again.clear()
        inner = [piece for piece in new if piece[:1] == " " and piece[1:2].strip()]
        first = [piece for piece in new if piece[:1] != " "]
        if len(inner) + len(first) < len(new):
            known.update(dict.fromkeys(new.difference(inner, first)))
        known.update(zip(first, (ids.tobytes() for ids in plain(first)), strict=True))
        if inner:
            runs = ["".join(inner[i : i + RUN_PIECES]) for i in range(0, len(inner), RUN_PIECES)]
            ids = np.concatenate(plain(runs))
            lengths = map(len, inner) if all(map(str.isascii, runs)) else (len(piece.encode()) for piece in inner)
            ends = np.cumsum(np.fromiter(lengths, np.int64, len(inner)))
            cuts = (np.searchsorted(np.cumsum(sizes[ids]), ends, "right") * ids.itemsize).tolist()
            known.update(zip(inner, map(ids.tobytes().__getitem__, map(slice, [0, *cuts[:-1]], cuts)), strict=True))

    def encode(texts: list[str]) -> list[bytes]:
        """All new pieces of the texts are learnt in one go: few long runs cost less than many short ones."""
        cut = [text.replace(" ", "\0 ").split("\0") for text in texts]
        learn(set(chain.from_iterable(cut)))
        out = []
        for text, pieces in zip(texts, cut, strict=True):
            ids = list(map(known.__getitem__, pieces))
            out.append(plain([text])[0].tobytes() if None in ids or "\0" in text else b"".join(ids))
        return out

    return encode, width


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None, id_column: str = "doc_id") -> str:
    """Encode all texts of ``docs`` into a new token set and return its folder."""
    spark = docs.sparkSession
    folder = f"{folder or output_root(spark) + '/tokens'}/{new_run_id()}"
    where, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    where.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = encoder(tokenizer_path)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        starts, ids, without_id, end = [0], [], 0, np.array([END_ID], width).tobytes()
        with where.open_output_stream(f"{path}/{name}.ids") as out:
            for batch, texts in chunks(batches, "text", SMALL_CHUNK_BYTES):
                for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), encode(texts), strict=True):
                    out.write(tokens + end)
                    starts.append(starts[-1] + len(tokens) // len(end) + 1)
                    without_id += doc_id is None
                    ids.append(doc_id or 0)
        for kind, values in (("offsets", np.array(starts, np.uint64)), ("docs", np.array(ids, np.int64))):
            with where.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.tobytes())
        row = [part, name, len(end), len(ids), without_id, starts[-1]]
        yield pa.RecordBatch.from_pylist([dict(zip(MANIFEST_TYPE.names, row, strict=True))], MANIFEST_TYPE)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(max(1, -(-total // PART_BYTES)), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return folder


MANIFEST_TYPE = pa.schema(
    [("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_without_id", pa.int64()), ("n_tokens", pa.int64())]
)


def manifest(spark, folder: str) -> DataFrame:
    """The parts of a token set with their base: the number of tokens in all parts before."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def opened(where: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """One file of a token set as an array: mapped into memory if it is on a mount, and read otherwise."""
    if isinstance(where, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
    with where.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    where, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                kinds = {"ids": f"<u{part['width']}", "offsets": "<u8", "docs": "<i8"}
                ids, offsets, docs = (opened(where, f"{path}/{part['name']}.{x}", kind) for x, kind in kinds.items())
                starts = offsets.astype(np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array(docs), mask=np.arange(len(docs)) < part["n_without_id"]),
                        pa.array(starts[:-1] + part["base"]), pa.array(np.diff(starts)), pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    parts = manifest(spark, folder)
    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
