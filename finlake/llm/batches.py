"""Arrow batches of documents inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at once.  Hashes and counts of single bytes take tens of times as much.
TEXT_BYTES = 1 << 18


def in_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches``, giving freed memory back to the system before the first and after each.

    Arrow keeps what is freed for later use.  Workers outlive their tasks, so each would go on holding
    the room that its largest batches of documents took, beside the needs of later tasks.
    """
    pool = pa.default_memory_pool()
    pool.release_unused()
    for batch in batches:
        yield batch
        del batch
        pool.release_unused()


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of up to ``TEXT_BYTES`` of text in ``column``, or of one row with a longer text."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, done + TEXT_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start, done = end, int(ends[end - 1])
