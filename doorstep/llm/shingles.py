"""Word n-gram shingling of text into sets of 64-bit hashes."""

import numpy as np
import pyarrow as pa
import xxhash

from doorstep.llm.batches import (
    is_ascii_upper,
    is_space,
    to_lowercase,
    split_words,
    to_byte_buffer,
)

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's ``n_words``-word shingles.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``n_words``
    words yields a single shingle of all its words; a text with no words yields none.
    """
    data, offsets = to_byte_buffer(texts)
    words, offsets = split_words(
        to_lowercase(data, is_ascii_upper(data)), offsets, ~is_space(data)
    )
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes.take(words.indices.to_numpy())

    word_counts = np.diff(offsets)
    words_remaining = np.repeat(offsets[1:], word_counts) - np.arange(len(hashes))
    shingles = hashes.copy()
    for shift in range(1, n_words):
        extended_shingles = _mix_hashes(shingles[:-shift]) + hashes[shift:]
        np.copyto(
            shingles[:-shift], extended_shingles, where=words_remaining[:-shift] > shift
        )

    stops = offsets[:-1] + np.maximum(
        word_counts - n_words + 1, np.minimum(word_counts, 1)
    )
    shingles = shingles.view(np.int64)
    return [
        _sorted_unique(shingles[start:stop])
        for start, stop in zip(offsets.tolist(), stops.tolist())
    ]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    multiplied = hashes * np.uint64(_HASH_MULTIPLIER)
    return multiplied ^ (multiplied >> np.uint64(32))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
