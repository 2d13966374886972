"""Token ids on disk: small documents stay small, and each can be read alone.

A store is a folder with three Parquet tables:

* `dictionary`: one zstandard dictionary trained on serialized id arrays, with its SHA-256;
* `blocks`: runs of documents in ascending key order. Every document is compressed by itself
  with the dictionary; `ends` is the index of byte offsets into `data`, and `dictionary_hash`
  names the dictionary that reads it;
* `shards`: ids before the first document of each shard, so that positions run through the store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.subwords import WordEncoder, shared_encoder

BLOCKS = (
    "shard int, block int, first_key long, last_key long, start_in_shard long, ids_in_block long, keys array<bigint>,"
    " n_ids array<bigint>, ends array<bigint>, data binary, dictionary_hash string"
)
TOKENS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {
        "int": pa.int32(),
        "long": pa.int64(),
        "bigint": pa.int64(),
        "string": pa.string(),
        "binary": pa.binary(),
        "array<bigint>": pa.list_(pa.int64()),
    }
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(","))])


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    schema = _arrow_schema(ddl)
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def texts_in_parts(batches: Iterable[pa.RecordBatch], most_chars: int = 4_000_000) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts (null: empty) of (key, text) batches, in parts of about `most_chars` at most."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            keys.append(key)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= most_chars:
                yield keys, texts
                keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of at most `size` bytes; the samples themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary_samples(docs: DataFrame, key: str, text: str, pipeline: str, rows: int) -> list[bytes]:
    """Serialized ids of about `rows` documents, chosen by a hash of their keys."""
    step = max(1, docs.count() // rows)
    chosen = docs.where(F.pmod(F.xxhash64(key), F.lit(step)) == 0).select(text).limit(2 * rows)
    return WordEncoder(pipeline).encode([r[0] or "" for r in chosen.collect()])


def write_token_store(
    docs: DataFrame,
    path: str,
    pipeline: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
    dictionary_rows: int = 500,
    dictionary_bytes: int = 1 << 16,
    block_bytes: int = 1 << 20,
    level: int = 3,
) -> None:
    """Encode every whole text, append `end_id`, and write a new store at `path`.

    Documents are stored in ascending order of their whole-number key, equal keys in the order
    of their texts, null keys first. A null text counts as empty, so each document has at least
    its end id. `pipeline` is the content of a tokenizers JSON file. The dictionary is trained
    on about `dictionary_rows` documents; it affects the size of the files only.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    end = np.array([end_id], "<u4").tobytes()
    samples = [ids + end for ids in _dictionary_samples(rows, "doc_id", "text", pipeline, dictionary_rows)]
    dictionary = train_dictionary(samples, dictionary_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "hash string, data binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(pipeline)
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level)
        compressor = zstandard.ZstdCompressor(dict_data=shared, level=level)
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        for keys, texts in texts_in_parts(batches):
            encoded = [ids + end for ids in encoder.encode(texts)]
            frames = [compressor.compress(ids) for ids in encoded]
            first = 0
            while first < len(keys):
                last, size = first, 0
                while last < len(keys) and (size < block_bytes or last == first):
                    size += len(frames[last])
                    last += 1
                n_ids = [len(ids) // 4 for ids in encoded[first:last]]
                ends = np.cumsum([len(f) for f in frames[first:last]])
                known = [k for k in keys[first:last] if k is not None]
                bounds = (known[0], known[-1]) if known else (None, None)
                row = (shard, block, *bounds, start, sum(n_ids), keys[first:last], n_ids, ends, b"".join(frames[first:last]), digest)
                yield _batch([row], BLOCKS)
                first, block, start = last, block + 1, start + sum(n_ids)

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(compress, BLOCKS).write.parquet(f"{path}/blocks")
    totals = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("ids_in_block").alias("n"))
    # One row per shard: their number is that of the write's tasks.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    totals.select("shard", F.coalesce(before, F.lit(0)).alias("start")).coalesce(1).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """The stored documents: doc_id, start (ids before it), n_tokens, ids (little-endian unsigned 32-bit).

    With `only`, a short list of keys, just the blocks that may hold them are read, and just
    those documents are decompressed. Raises ValueError if a block names another dictionary.
    """
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").select("hash", "data").first()
    dictionary = bytes(dictionary)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    wanted = None if only is None else frozenset(only)
    if only is not None:
        held = F.lit(False)
        for key in wanted:
            held = held | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
        blocks = blocks.where(held)
    shards = spark.read.schema("shard int, start long").parquet(f"{path}/shards")
    placed = blocks.join(F.broadcast(shards), "shard").select(
        (F.col("start") + F.col("start_in_shard")).alias("start"), "keys", "n_ids", "ends", "data", "dictionary_hash"
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                start, keys, n_ids, ends, data, named = (column[row].as_py() for column in batch.columns)
                if named != digest:
                    raise ValueError(f"the block was written with dictionary {named}, not {digest}")
                starts = start + np.cumsum([0, *n_ids[:-1]])
                found = [
                    (key, int(at), n, reader.decompress(data[low:high]))
                    for key, at, n, low, high in zip(keys, starts, n_ids, [0, *ends[:-1]], ends, strict=True)
                    if wanted is None or key in wanted
                ]
                yield _batch(found, TOKENS)

    return placed.mapInArrow(decompress, TOKENS)
