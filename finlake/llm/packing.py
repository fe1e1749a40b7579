"""Pack documents into training sequences of several context sizes.

Each task packs the documents it reads, so nothing is shuffled:

1. **Route.**  A document gives full windows of the largest size; what remains goes to the
   smallest tier (context size) that holds it.
2. **Pack a tier.**  A remainder opens a window of its tier, the largest tiers first.
3. **Fill gaps.**  The gap of an open window takes the longest pieces that fit from the
   shorter tiers, and at last a cut of the next longest piece, so the window is full.
4. **Balance.**  Windows are dealt to step groups in order of attention cost (the sum of
   squared piece lengths), forth and back, so that groups cost about the same.

A window is full at its own size, or at the largest one.  Only the last window of a task may
need padding, as it has nothing left to take from.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.batches import in_turn
from finlake.llm.word_cache import with_end_token, worker_encoder

TIERS = (512, 1024, 2048, 4096)
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
                "window int, step_group long")


def pack_lengths(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows ``(size, [(document, start, length), ...])`` that hold every id exactly once."""
    largest, windows = tiers[-1], []
    rest: list[tuple[int, int, int]] = []  # (length, document, start), ascending
    for doc, n in enumerate(lengths):
        full = n // largest * largest
        windows += [(largest, [(doc, s, largest)]) for s in range(0, full, largest)]
        if n > full:
            rest.append((n - full, doc, full))
    rest.sort()
    while rest:
        n, doc, start = rest.pop()
        size = next(t for t in tiers if t >= n)
        pieces, gap = [(doc, start, n)], size - n
        while gap and rest:
            i = bisect_right(rest, (gap, float("inf"), 0))
            if i:
                n, doc, start = rest.pop(i - 1)
                pieces.append((doc, start, n))
                gap -= n
            else:
                n, doc, start = rest.pop(0)
                pieces.append((doc, start, gap))
                insort(rest, (n - gap, doc, start + gap))
                gap = 0
        windows.append((largest if gap else size, pieces))
    return windows


def step_groups(windows: list[tuple[int, list[tuple[int, int, int]]]], per_group: int) -> list[int]:
    """A group for each window: about ``per_group`` windows each, with even attention cost."""
    groups = max(1, -(-len(windows) // per_group))
    order = sorted(range(len(windows)), key=lambda i: (-sum(p[2] ** 2 for p in windows[i][1]), i))
    out = [0] * len(windows)
    for place, i in enumerate(order):
        turn, at = divmod(place, groups)
        out[i] = groups - 1 - at if turn % 2 else at
    return out


def pack_documents(docs: DataFrame, tokenizer: str, *, end_id: int = 2,
                   tiers: tuple[int, ...] = TIERS, per_group: int = 64, pool_ids: int = 1_000_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in their sequences, one row each, as in ``PIECE_SCHEMA``.

    Every id of every whole text, with ``end_id`` after it, lies in exactly one piece; a null
    or empty text has only the end id.  Repeated rows and null ids are packed like any other.
    ``ids`` are the piece's ids (little-endian uint32), ``offset`` its place in the sequence,
    ``window`` the sequence's context size.  A task packs pools of ``pool_ids`` ids, which
    bounds its memory; the windows that a pool could not fill go on to the next pool.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        task = TaskContext.get().partitionId() << 33
        done = n_groups = n_pool = 0
        pool: list[tuple[int | None, int, int, np.ndarray]] = []  # doc id, start, all its ids' count, ids

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal done, n_groups, pool, n_pool
            windows = pack_lengths([len(x[3]) for x in pool], tiers)
            keep = [] if last else [w for w in windows if sum(p[2] for p in w[1]) < w[0]]
            if keep:
                windows = [w for w in windows if sum(p[2] for p in w[1]) == w[0]]
            groups = step_groups(windows, per_group)
            rows = []
            for k, (size, own) in enumerate(windows):
                at = 0
                for i, s, n in own:
                    doc, start, total, ids = pool[i]
                    rows.append((doc, start + s, n, ids[s:s + n].tobytes(), total, task + done + k, at, size,
                                 task + n_groups + groups[k]))
                    at += n
            done, n_groups = done + len(windows), n_groups + max(groups, default=-1) + 1
            pool = [(pool[i][0], pool[i][1] + s, pool[i][2], pool[i][3][s:s + n].copy()) for w in keep for i, s, n in w[1]]
            n_pool = sum(len(x[3]) for x in pool)
            for i in range(0, len(rows), 2000):
                columns = list(zip(*rows[i:i + 2000], strict=True))
                kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                                 names=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

        for batch in in_turn(batches):
            for i in range(0, batch.num_rows, 256):
                some = batch.slice(i, 256)
                ids, counts = with_end_token(*encoder.encode(some.column(1).to_pylist()), end_id)
                ids = np.split(ids.astype("<u4"), np.cumsum(counts)[:-1])
                pool += [(d, 0, len(x), x) for d, x in zip(some.column(0).to_pylist(), ids, strict=True)]
                n_pool += int(counts.sum())
                if n_pool >= pool_ids:
                    yield from flush(last=False)
        yield from flush(last=True)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pieces, PIECE_SCHEMA)


def packed_piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of up to 4096 ids, with a digest of each piece's ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "window", "step_group")
