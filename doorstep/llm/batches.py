"""Executor-side text helpers: size-bounded Arrow batches, byte buffers and word splitting."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 * 2**20
WORD_CACHE_SIZE = 500_000


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return contiguous (start, stop) index ranges with a total size of about ``limit`` each.

    A range may exceed ``limit``, but by less than the size of its last element.
    """
    range_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def split_text_ranges(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    return split_ranges_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``limit`` bytes of ``column``."""
    for batch in batches:
        for start, stop in split_text_ranges(batch[column], limit):
            yield batch[start:stop]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`to_byte_buffer`; ``offsets`` are in elements of ``data``, not bytes."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_into_chunks(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into chunks of at most ``longest`` elements.

    Returns each chunk's segment index and its position within that segment.
    """
    n_chunks = -(-sizes // longest)
    segment_idx = np.repeat(np.arange(len(sizes)), n_chunks)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - sizes_to_offsets(n_chunks)[segment_idx],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes (0x20 and 0x09 to 0x0D)."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("A")) < 26


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return is_ascii_upper(data & np.uint8(0xDF))


def to_lowercase(data: np.ndarray, upper_mask: np.ndarray) -> np.ndarray:
    """Lowercase the bytes selected by ``upper_mask``."""
    return data | (upper_mask.view(np.uint8) * np.uint8(0x20))


def split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    split_mask: np.ndarray | None = None,
    longest: int | None = None,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and each text's offsets into them.

    A word is a run of bytes selected by ``word_mask``. Words are also split at text boundaries,
    before each byte selected by ``split_mask``, and every ``longest`` bytes.
    """
    is_start = np.ones(len(data) + 1, bool)
    np.logical_not(word_mask, out=is_start[1:])
    is_start[offsets] = True
    is_start = word_mask & (
        is_start[:-1] if split_mask is None else is_start[:-1] | split_mask
    )
    byte_idx = np.flatnonzero(word_mask)
    starts = np.flatnonzero(is_start.take(byte_idx))
    if longest:
        word_idx, chunk_idx = split_into_chunks(
            np.diff(starts, append=len(byte_idx)), longest
        )
        starts = starts[word_idx] + chunk_idx * longest
    words = to_binary_array(data.take(byte_idx), np.append(starts, len(byte_idx)))
    return words.dictionary_encode(), np.searchsorted(byte_idx.take(starts), offsets)


class WordCache:
    """Memoises an expensive per-word function for the first ``capacity`` words a task sees.

    Frequent words tend to appear early, so entries are never evicted.
    """

    def __init__(self, value_type: pa.DataType, capacity: int = WORD_CACHE_SIZE):
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._values = pa.array([], value_type)

    def lookup(
        self, distinct_words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        # Build the hash table on the smaller side so that it fits in the CPU cache.
        query_idx = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_idx >= 0)
        value_idx = np.full(len(distinct_words), -1)
        value_idx[query_idx[hits]] = hits
        misses = np.flatnonzero(value_idx < 0)
        value_idx[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        values = pa.concat_arrays([self._values, compute(new_words)])
        if len(self._words) < self._capacity:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(value_idx)
