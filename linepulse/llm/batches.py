"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def split_by_cost(
    batch: pa.Array | pa.RecordBatch, costs: np.ndarray, budget: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split `batch` into consecutive slices, each costing at most `budget` plus the cost of its last row.

    Spark only limits a batch's input size. This also bounds the memory needed to process it.
    """
    starts = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // budget, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)
        # Arrow would otherwise retain this memory for the lifetime of the worker, which is reused across stages.
        pa.default_memory_pool().release_unused()
