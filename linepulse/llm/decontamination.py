"""Detect benchmark contamination in documents using word-level approximate matching.

An item matches a passage if they differ by at most k word insertions, deletions or substitutions. If the
item is split into k + 1 chunks, at least one must appear unchanged. Documents are therefore scanned for exact
chunk matches, and only the window around each hit is verified with Myers' bit-parallel edit distance
("A fast bit-vector algorithm for approximate string matching", 1999). There are no false negatives.

Case, punctuation and whitespace are ignored. Documents are never shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from math import ceil, floor
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from linepulse.llm.batches import list_lengths, split_by_cost
from linepulse.llm.columns import word_hashes
from linepulse.operators.frames import figures
from linepulse.session import materialize

ERROR_RATE = 0.2
WORDS_PER_BLOCK = 2_000_000

_MATCHES_SCHEMA = (
    "array<struct<item_id long, distance int, start_word int, end_word int>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "start_word": pa.int32(),
        "end_word": pa.int32(),
    }
)
_WORDS_PER_BATCH = 1_000_000
# Multiplier for the polynomial hash that combines a chunk's word hashes into one key. Any large odd number works.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Add `matches`: the `item_id`, edit `distance`, `start_word` and `end_word` of each item found in `text`.

    An item's maximum edit distance is `error_rate` times its word count, rounded down. The closest passage is
    reported, with ties broken by earliest end and then shortest length. Offsets are zero-based and end-exclusive.

    Documents and items with no words, including null text, never match. Items are deduplicated, duplicate
    documents each get their own matches, and an existing `matches` column is overwritten.

    Each task holds about `words_per_block` benchmark words. Larger benchmarks take one pass per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = benchmark.select(
        col("item_id").cast("long"), word_hashes("text").alias("words")
    )
    items = materialize(items.where("size(words) > 0").distinct())
    num_blocks = ceil(
        (figures(items, words="sum(size(words))").words or 0) / words_per_block
    )
    docs = docs.withColumn("matches", array().cast(_MATCHES_SCHEMA))
    for block in range(num_blocks):
        matcher = _BenchmarkMatcher(
            items.where(
                pmod(xxhash64("item_id", "words"), num_blocks) == block
            ).toArrow(),
            error_rate,
        )
        previous_df = materialize(docs) if block else docs
        docs = previous_df.withColumn(
            "matches", sort_array(concat("matches", matcher.matches("text")))
        )
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop rows in which `with_benchmark_matches` finds a benchmark item. Other rows are returned unchanged."""
    annotated_df = with_benchmark_matches(
        docs.select("text", struct("*").alias("doc")), benchmark, error_rate
    )
    return annotated_df.where(size("matches") == 0).select("doc.*")


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the first such match's end offset.

    Each column of the edit distance matrix is encoded as two bit vectors, marking the rows whose
    vertical delta from the row above is +1 and those where it is -1.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _BenchmarkMatcher:
    """Matches documents against one block of benchmark items, using an index of their chunks."""

    def __init__(self, items: pa.Table, error_rate: float):
        self._ids = items["item_id"].to_pylist()
        self._words = [
            words.values.to_numpy().view(np.uint64) for words in items["words"]
        ]
        self._budgets = [
            min(floor(round(error_rate * len(words), 9)), len(words) - 1)
            for words in self._words
        ]
        chunks = [
            chunk
            for item_idx in range(len(self._ids))
            for chunk in self._pieces_of(item_idx)
        ]
        chunks_pdf = pd.DataFrame(
            chunks, columns=["length", "key", "item", "before", "after"]
        ).astype({"key": np.uint64})
        self._pieces_by_length = dict(iter(chunks_pdf.groupby("length")))

    def matches(self, text: Column | str) -> Column:
        @arrow_udf(_MATCHES_SCHEMA)
        def benchmark_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(
                    self._search,
                    split_by_cost(batch, list_lengths(batch), _WORDS_PER_BATCH),
                )

        return benchmark_matches(word_hashes(text))

    def _pieces_of(self, item_idx: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield each chunk's length, hash key, item index and how far a match can extend before and after its start."""
        words = self._words[item_idx].tolist()
        max_edits = self._budgets[item_idx]
        for start, end in pairwise(
            len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
        ):
            key = 0
            for word in words[start:end]:
                key = (key * _HASH_MULTIPLIER + word) % 2**64
            yield end - start, key, item_idx, start + max_edits, len(
                words
            ) - start + max_edits

    def _search(self, docs: pa.ListArray) -> pa.ListArray:
        words = docs.flatten().to_numpy().view(np.uint64)
        offsets = np.concatenate([[0], np.cumsum(list_lengths(docs))])
        matches = [[] for _ in range(len(docs))]
        for (doc_idx, item_idx), windows in groupby(
            sorted(self._windows(words, offsets)), key=itemgetter(0, 1)
        ):
            pattern = self._words[item_idx].tolist()
            candidates = []
            for start, end in _merge_overlapping_windows(
                window[2:] for window in windows
            ):
                distance, length = find_best_match_end(
                    pattern, words[start:end].tolist()
                )
                candidates.append((distance, start + length, start))
            distance, end, start = min(candidates)
            if distance <= self._budgets[item_idx]:
                passage = words[max(start, end - len(pattern) - distance) : end]
                _, length = find_best_match_end(pattern[::-1], passage[::-1].tolist())
                matches[doc_idx].append(
                    (
                        self._ids[item_idx],
                        distance,
                        end - length - offsets[doc_idx],
                        end - offsets[doc_idx],
                    )
                )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int, int, int]]:
        """Return the candidate window (document index, item index, start, end) around each exact chunk match."""
        windows = set()
        keys = np.zeros(len(words) + 1, np.uint64)
        for length in range(1, max(self._pieces_by_length, default=0) + 1):
            keys = keys[:-1] * np.uint64(_HASH_MULTIPLIER) + words[length - 1 :]
            if (chunks := self._pieces_by_length.get(length)) is None:
                continue
            positions = np.flatnonzero(pd.Series(keys).isin(chunks["key"]))
            hits = pd.DataFrame({"position": positions, "key": keys[positions]}).merge(
                chunks
            )
            doc_indices = np.searchsorted(offsets, hits["position"], side="right") - 1
            starts = np.maximum(hits["position"] - hits["before"], offsets[doc_indices])
            ends = np.minimum(
                hits["position"] + hits["after"], offsets[doc_indices + 1]
            )
            windows.update(zip(doc_indices.tolist(), hits["item"], starts, ends))
        return windows


def _merge_overlapping_windows(
    windows: Iterator[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Merge overlapping windows so that no word is compared twice. The input must be sorted."""
    start, end = next(windows)
    for next_start, next_end in windows:
        if next_start > end:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end
