"""Token ids in compact binary blocks: write documents in id order, read them back.

**Format.**  A folder of Parquet files with one row per *block* of whole documents:

* ``part``, ``offset`` -- the write task, and the ids that this task wrote before the block;
* ``doc_ids``, ``counts`` -- the block's documents in order, with the ids of each;
* ``ranked`` -- the distinct ids of the block, most frequent first (little-endian uint32);
* ``control``, ``data`` -- every id as its place in ``ranked``, in one to four bytes.  The
  bytes lie in ``data``; two bits of ``control`` for each id hold its byte count less one,
  four ids a control byte, lowest bits first.

Frequent ids therefore take one byte, and a reader finds all byte positions with one table
lookup per control byte.  Blocks carry their own ranking, so a file can be read alone and
new folders need no recount.

Documents are range-partitioned and sorted by id (rows that share an id are spread by a hash
of their text), and are encoded after that exchange, once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.lake import scratch_root
from finlake.llm.byte_pairs import BytePairs
from finlake.llm.word_cache import with_end_token

BLOCK_SCHEMA = ("part int, offset long, n_ids long, doc_ids array<bigint>, counts array<bigint>, "
                "ranked binary, control binary, data binary")
COUNTED_IDS = 1 << 20
#: For each control byte, the byte counts of its four ids.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.int64) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``ids`` as (ranked, control, data) of a block."""
    if ids.max(initial=0) < COUNTED_IDS:  # a count for every id costs less than sorting them
        counts, places = np.bincount(ids), ids
        values = at = np.flatnonzero(counts)
        counts = counts[values]
    else:
        values, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
        at = np.arange(len(values))
    order = np.argsort(-counts, kind="stable")
    rank_of = np.zeros(int(at.max(initial=0)) + 1, np.uint32)
    rank_of[at[order]] = np.arange(len(order), dtype=np.uint32)
    ranks = rank_of[places]
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    in_bytes = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = in_bytes[np.arange(4) < size[:, None]]
    return values[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(size) - size
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = raw[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        if not len(longer):
            break
        ranks[longer] |= raw[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[ranks]


def write_token_files(docs: DataFrame, path: str, pairs: BytePairs, *, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", block_ids: int = 500_000) -> None:
    """Encode every whole text and write it to ``path``, in ascending order of ``id_col``.

    Each document's ids end with ``end_id``; a null or empty text has only that one.  Null
    ids come first.  Rows that repeat are all written.  Other columns are ignored.  A block
    closes at ``block_ids`` ids and holds at least one document.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value  # a worker's later tasks find the words it has met
        part, offset, held, n_held = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            doc_ids, counts, ids = ([x[k] for x in held] for k in range(3))
            ids = np.concatenate(ids)
            ranked, control, data = pack_ids(ids)
            row = {"part": part, "offset": offset, "n_ids": len(ids), "doc_ids": [i for d in doc_ids for i in d],
                   "counts": np.concatenate(counts).tolist(), "ranked": ranked, "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("offset", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                            ("ranked", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                some = batch.slice(i, 256)
                ids, counts = with_end_token(*encoder.encode(some.column(1).to_pylist()), end_id)
                held.append((some.column(0).to_pylist(), counts, ids))
                n_held += len(ids)
                if n_held >= block_ids:
                    yield close()
                    offset, held, n_held = offset + n_held, [], 0
        if held:
            yield close()

    shared = docs.sparkSession.sparkContext.broadcast(pairs)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of ``path``: ``doc_id, start, n_tokens, ids`` (little-endian uint32).

    ``start`` counts the ids of all documents before this one, over the whole folder.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["ranked"], row["control"], row["data"], row["n_ids"]).astype("<u4").tobytes()
                counts = np.array(row["counts"], np.int64)
                ends = np.cumsum(counts)
                cuts = np.concatenate([[0], ends * 4]).tolist()
                for i in range(0, len(counts), 1000):
                    k = slice(i, i + 1000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][k], pa.int64()),
                        pa.array([row["part"]] * len(counts[k]), pa.int32()),
                        pa.array(row["offset"] + ends[k] - counts[k]), pa.array(counts[k]),
                        pa.array([ids[a:b] for a, b in zip(cuts[i:i + 1000], cuts[i + 1:i + 1001])], pa.binary()),
                    ], names=["doc_id", "part", "in_part", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    found = blocks.mapInArrow(documents, "doc_id long, part int, in_part long, n_tokens long, ids binary")
    # One row per write task, so this side stays within a few MB whatever the folder holds.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens", "ids")


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read the files back, and digest each document's ids."""
    pairs = BytePairs.from_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = scratch_root(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, pairs)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
