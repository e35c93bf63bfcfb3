"""Subword lattice that sums over all segmentations of a word using the forward algorithm."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from doorstep.llm.batches import is_ascii_letter, split_words, to_byte_buffer

# Longer runs of letters are split into consecutive words.
MAX_WORD_BYTES = 63

# Per-byte scale factor for piece probabilities. It scales all segmentations of a word equally and
# keeps the sums within float64 range.
_BYTE_WEIGHT = 1000.0
_CELLS_PER_BLOCK = 2**15
_WORD_START = "▁"
_WORD_PIECE_PATTERN = re.compile(r" ?[a-z\x80-\U0010ffff]*")


def extract_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return lowercased words, split on non-letter ASCII characters, and per-text word offsets."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    return split_words(
        data, offsets, is_ascii_letter(data) | (data >= 0x80), longest=MAX_WORD_BYTES
    )


@dataclass(frozen=True)
class Lattice:
    """A vocabulary of subword pieces, in which a leading space marks the start of a word.

    Every non-zero byte is a piece, so any word can be segmented. Pieces are stored in a trie, where
    node ``n`` is the child of ``parents[n]`` along the edge labelled with byte ``labels[n]``.
    """

    pieces: list[bytes]
    parents: np.ndarray
    labels: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "Lattice":
        pieces = sorted({*pieces, *(bytes([byte]) for byte in range(1, 256))})
        prefixes = sorted(
            {piece[:stop] for piece in pieces for stop in range(len(piece) + 1)}
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        piece_at = np.full(len(prefixes), -1)
        piece_at[[node_by_prefix[piece] for piece in pieces]] = np.arange(len(pieces))
        parents = np.array([node_by_prefix[prefix[:-1]] for prefix in prefixes])
        return cls(
            pieces,
            parents,
            np.array([0, *(prefix[-1] for prefix in prefixes[1:])]),
            piece_at,
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Lattice":
        """Load a SentencePiece model, keeping only pieces :func:`extract_words` can produce."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (
            model.id_to_piece(piece_id).replace(_WORD_START, " ")
            for piece_id in range(len(model))
        )
        return cls.of(
            p.encode()
            for p in pieces
            if p == p.lower() and _WORD_PIECE_PATTERN.fullmatch(p)
        )

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of piece probabilities."""
        weights = self._weighted(probabilities)
        n_columns = probabilities.shape[1]
        result = np.empty((len(words), n_columns))
        for block_idx, word_bytes, lengths in _iter_word_blocks(
            words, max(_CELLS_PER_BLOCK // n_columns, 1)
        ):
            forward = _forward_pass(self._edges(word_bytes), weights, word_bytes)
            totals = forward[lengths, np.arange(len(block_idx))]
            result[block_idx] = np.log(totals) - lengths[:, None] * np.log(_BYTE_WEIGHT)
        return result

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighting words by ``counts``."""
        weights = self._weighted(probabilities[:, None])[:, 0]
        expected_counts = np.zeros(len(self.pieces))
        for block_idx, word_bytes, lengths in _iter_word_blocks(
            words, _CELLS_PER_BLOCK
        ):
            edges = list(self._edges(word_bytes))
            end_idx = (lengths, np.arange(len(block_idx)))
            forward = _forward_pass(edges, weights, word_bytes)
            backward = np.zeros_like(forward)
            backward[end_idx] = counts[block_idx] / forward[end_idx]
            for start, stop, word_idx, piece_ids in reversed(edges):
                suffix_weights = weights[piece_ids] * backward[stop][word_idx]
                backward[start][word_idx] += suffix_weights
                np.add.at(
                    expected_counts,
                    piece_ids,
                    forward[start][word_idx] * suffix_weights,
                )
        return expected_counts

    @cached_property
    def _children(self) -> np.ndarray:
        """Trie transition table: the child node at ``256 * node + byte``, or 0 if there is none."""
        table = np.zeros(256 * len(self.parents), np.min_scalar_type(len(self.parents)))
        table[256 * self.parents + self.labels] = np.arange(len(self.parents))
        return table

    def _weighted(self, probabilities: np.ndarray) -> np.ndarray:
        return (
            probabilities
            * _BYTE_WEIGHT ** np.fromiter(map(len, self.pieces), int)[:, None]
        )

    def _edges(
        self, word_bytes: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield ``(start, stop, word indices, piece ids)`` for piece matches, ordered by start."""
        for start in range(len(word_bytes)):
            word_idx = np.flatnonzero(word_bytes[start])
            nodes = np.zeros(len(word_idx), np.int64)
            for stop in range(start + 1, len(word_bytes) + 1):
                children = self._children.take(
                    256 * nodes + word_bytes[stop - 1].take(word_idx)
                )
                active_idx = np.flatnonzero(children > 0)
                if not len(active_idx):
                    break
                word_idx = word_idx.take(active_idx)
                nodes = children.take(active_idx).astype(np.int64)
                piece_ids = self.piece_at.take(nodes)
                match_idx = np.flatnonzero(piece_ids >= 0)
                yield start, stop, word_idx.take(match_idx), piece_ids.take(match_idx)


def _iter_word_blocks(
    words: pa.Array, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of similar-length words as ``(indices, bytes by position, lengths)``.

    Each word is prefixed with a space, which is included in its length.
    """
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    for start in range(0, len(order), block_size):
        block_idx = order[start : start + block_size]
        positions = np.arange(-1, lengths[block_idx[-1]])[:, None]
        word_bytes = data.take(offsets[block_idx] + positions, mode="clip") * (
            positions < lengths[block_idx]
        )
        word_bytes[0] = ord(" ")
        yield block_idx, word_bytes, lengths[block_idx] + 1


def _forward_pass(
    edges: Iterable[tuple], weights: np.ndarray, word_bytes: np.ndarray
) -> np.ndarray:
    """Return the total weight of all segmentations of each prefix, indexed by position and word."""
    forward = np.zeros((len(word_bytes) + 1, word_bytes.shape[1], *weights.shape[1:]))
    forward[0] = 1
    for start, stop, word_idx, piece_ids in edges:
        path_weights = forward[start].take(word_idx, axis=0) * weights.take(
            piece_ids, axis=0
        )
        forward[stop][word_idx] = forward[stop].take(word_idx, axis=0) + path_weights
    return forward
