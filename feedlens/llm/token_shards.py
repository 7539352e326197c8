"""Write documents as token ids into shard files that can be searched, and read them back.

A shard is one compressed file: a wavelet matrix of the ids of many whole documents, with
their doc_ids and the places where they begin. It is an ordinary `.npz` archive, so a
training loader reads it with numpy and needs no Spark. Documents lie in ascending order
of doc_id, within a shard and from shard to shard.

Below the given folder, `shards` holds the files and `files` a Parquet table that lists
them. A task writes each shard under a name of its own and moves it into place when it is
whole, so a task that runs again after a loss puts the same file there.
"""

from __future__ import annotations

import os
import posixpath
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.arrow_text import sliced
from feedlens.llm.wavelet_matrix import WaveletMatrix

# A shard is closed once it holds this many ids. A longer document has one to itself.
SHARD_TOKENS = 4_000_000

_FILES = "file string, n_documents long, n_tokens long"


@lru_cache(1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def _encoded(texts: list[str | None], definition: str, end_id: int) -> list[np.ndarray]:
    # One text at a time, as a task has one core. The fast form leaves out the tokens' offsets.
    encode = _tokenizer(definition).encode_batch_fast
    return [np.array([*(encode([t], add_special_tokens=False)[0].ids if t else ()), end_id], np.uint32) for t in texts]


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if local := re.match("file:(//)?(?=/)", folder):
        return fs.LocalFileSystem(), folder[local.end() :]
    # s3a is the name that Hadoop has for s3.
    return fs.FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/?&=@%"))


def _write(content: bytes, folder: str, name: str) -> None:
    files, path = _filesystem(folder)
    files.create_dir(path, recursive=True)
    partial = posixpath.join(path, f"_{name}.{uuid4().hex}")
    with files.open_output_stream(partial) as out:
        out.write(content)
    files.move(partial, posixpath.join(path, name))


def write_token_shards(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Encode every text of `docs` (doc_id, text) and write shards to the new folder `folder`.

    `tokenizer` is the JSON definition of a tokenizer, `folder` a place that all executors
    can write to. `end_id` follows the ids of each document; a null or empty text has only
    that. doc_id must be a whole number; rows without one come first, and rows that share one
    lie next to each other, in an order that follows from their texts. Other columns are not
    stored. Fails if `folder` already holds shards. Returns the list of files: file,
    n_documents, n_tokens; an empty table makes no file.
    """
    session = docs.sparkSession
    folder = folder if ":/" in folder else f"file://{os.path.abspath(folder)}"
    definition = session.sparkContext.broadcast(tokenizer)
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_text"), F.monotonically_increasing_id().alias("_row")
    )
    # The last two part rows that share an id, however many there are.
    order = ["doc_id", "_text", "_row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[np.ndarray] = []
        keys: list[int | None] = []
        size = number = 0

        def shard() -> pa.RecordBatch:
            name = f"{TaskContext.get().partitionId():06d}-{number:06d}.npz"
            matrix = WaveletMatrix.of(np.concatenate(ids))
            more = {
                "doc_id": np.array([key or 0 for key in keys], "<i8"),
                "has_id": np.array([key is not None for key in keys], bool),
                "start": np.cumsum([0, *map(len, ids)])[:-1].astype("<i8"),
            }
            _write(matrix.to_bytes(**more), f"{folder}/shards", name)
            return pa.RecordBatch.from_pylist([{"file": name, "n_documents": len(keys), "n_tokens": matrix.size}])

        for batch in batches:
            for piece in sliced(batch, "text"):
                made = _encoded(piece.column("text").to_pylist(), definition.value, end_id)
                for key, some in zip(piece.column("doc_id").to_pylist(), made):
                    if size and size + len(some) > shard_tokens:
                        yield shard()
                        ids, keys, size, number = [], [], 0, number + 1
                    ids.append(some)
                    keys.append(key)
                    size += len(some)
        if keys:
            yield shard()

    rows.mapInArrow(run, StructType.fromDDL(_FILES)).write.parquet(f"{folder}/files")
    return shard_files(session, folder)


def shard_files(spark: SparkSession, folder: str) -> DataFrame:
    """The shards in `folder`: file, n_documents, n_tokens, first_token (ids in all files before it)."""
    files = spark.read.schema(_FILES).parquet(f"{folder}/files")
    # One row for each shard of millions of ids, so one task can hold the list.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _from_shards(
    spark: SparkSession, folder: str, columns: str, read: Callable[[WaveletMatrix, dict[str, np.ndarray]], Iterator[dict]]
) -> DataFrame:
    """What `read` makes of each shard, with `file` and the number of ids before it."""
    listed = shard_files(spark, folder)
    schema = StructType.fromDDL(f"file string, {columns}")
    if listed.isEmpty():
        return spark.createDataFrame([], schema).withColumn("first_token", F.lit(0).cast("long"))
    contents = spark.read.format("binaryFile").option("pathGlobFilter", "[0-9]*.npz").load(f"{folder}/shards")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                matrix, more = WaveletMatrix.from_bytes(content.as_py())
                for made in read(matrix, more):
                    n = len(next(iter(made.values())))
                    names = pa.array([posixpath.basename(path.as_py())] * n, pa.string())
                    yield pa.RecordBatch.from_arrays([names, *made.values()], names=schema.names)

    found = contents.select("path", "content").mapInArrow(run, schema)
    return found.join(listed.select("file", "first_token"), "file")


def _doc_ids(more: dict[str, np.ndarray]) -> pa.Array:
    return pa.array(more["doc_id"], mask=~more["has_id"])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the shards: doc_id, start, tokens (its ids, the end id too), crc32.

    `start` is the number of ids in all documents before it, `crc32` the checksum of its ids
    as little-endian 32-bit integers, by which another reader can tell that it got the same.
    """

    def read(matrix: WaveletMatrix, more: dict[str, np.ndarray]) -> Iterator[dict]:
        ids, start, doc_ids = matrix.ids(), more["start"], _doc_ids(more)
        bounds = np.append(start, matrix.size)
        begin = 0
        while begin < len(start):
            # A batch of about a million ids.
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + (1 << 20), "right")) - 1)
            offsets = (bounds[begin : end + 1] - bounds[begin]).astype(np.int32)
            tokens = pa.array(ids[bounds[begin] : bounds[end]].astype(np.int32))
            crc32 = [zlib.crc32(ids[bounds[i] : bounds[i + 1]].astype("<u4")) for i in range(begin, end)]
            yield {
                "doc_id": doc_ids[begin:end],
                "start": pa.array(start[begin:end]),
                "tokens": pa.ListArray.from_arrays(pa.array(offsets), tokens),
                "crc32": pa.array(crc32, pa.int64()),
            }
            begin = end

    rows = _from_shards(spark, folder, "doc_id long, start long, tokens array<int>, crc32 long", read)
    return rows.select("doc_id", (F.col("start") + F.col("first_token")).alias("start"), "tokens", "crc32")


def find_tokens(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """Where the given ids occur: token, doc_id, place (in the document, from 0).

    The places are looked up in the shards' bit-planes; no document is decoded.
    """
    wanted = sorted(set(tokens))

    def read(matrix: WaveletMatrix, more: dict[str, np.ndarray]) -> Iterator[dict]:
        doc_ids = _doc_ids(more)
        for token in wanted:
            places = matrix.find(token)
            document = np.searchsorted(more["start"], places, "right") - 1
            yield {
                "token": pa.array(np.full(len(places), token, np.int32)),
                "doc_id": doc_ids.take(pa.array(document)),
                "place": pa.array(places - more["start"][document]),
            }

    return _from_shards(spark, folder, "token int, doc_id long, place long", read).drop("file", "first_token")


def count_tokens_in_shards(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """How often each of the given ids occurs in all shards: token, n (0 if nowhere)."""
    wanted = sorted(set(tokens))

    def read(matrix: WaveletMatrix, more: dict[str, np.ndarray]) -> Iterator[dict]:
        yield {"token": pa.array(wanted, pa.int32()), "n": pa.array([matrix.count(t) for t in wanted], pa.int64())}

    counted = _from_shards(spark, folder, "token int, n long", read).select("token", "n")
    none = spark.createDataFrame([(token, 0) for token in wanted], "token int, n long")
    return counted.unionAll(none).groupBy("token").agg(F.sum("n").alias("n"))
