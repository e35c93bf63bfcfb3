"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from doorstep.llm.batches import (
    WordCache,
    is_ascii_letter,
    is_ascii_upper,
    is_space,
    to_lowercase,
    split_words,
    to_byte_buffer,
)

WORD_BPE = "word_bpe_49k.json"
END_ID = 1

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 200

# Config of a tokenizer that lowercases, drops whitespace and adds an end-of-word suffix.
_WORD_END = "</w>"
_SPECIAL_TOKEN_PREFIX = "<|"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# With that config, a run of these letters is neither normalised nor split in pre-tokenisation.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# UTF-8 lead byte of the two-byte characters À to ÿ. All but × and ÷ are letters.
_LATIN_1_LEAD = 0xC3
# Characters with a lower UTF-8 lead byte never combine with the preceding letter.
_FIRST_COMBINING_BYTE = 0xCC


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise the path of ``default_name`` in ``TOKENIZER_DIR``."""
    return (
        str(path) if path else os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so executors do not need a local copy of the file."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None, end_id: int = END_ID):
        with open(resolve_vocabulary_path(path, WORD_BPE), encoding="utf-8") as file:
            return cls(spark.sparkContext.broadcast(file.read()), end_id)

    def encoder(self) -> "Encoder":
        return Encoder(self.definition.value, self.end_id)


class Encoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends the end id.

    If the tokenizer config guarantees that words are encoded independently, each task encodes every
    distinct word once and caches it. This gives identical ids at about a tenth of the cost.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._wordwise = _is_wordwise_tokenizer(config)
        if self._wordwise:
            self._merger = Tokenizer(self._tokenizer.model)
            self._merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            to_byte_level = normalizers.ByteLevel().normalize_str
            self._byte_spelling = {
                ord(letter): to_byte_level(letter) for letter in _PLAIN_LETTERS
            }
            vocab = config["model"]["vocab"]
            self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(_WORD_END)
                ]
            ] = True
            self._memo = WordCache(_TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if self._wordwise:
            has_special_prefix = pc.match_substring_regex(
                texts, re.escape(_SPECIAL_TOKEN_PREFIX)
            )
            id_lists = _apply_by_mask(
                texts, has_special_prefix, self._encode_whole, self._encode_by_words
            )
        else:
            id_lists = self._encode_whole(texts)
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            _encode_texts(self._tokenizer, texts.to_pylist()), _TOKEN_IDS_TYPE
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        upper_mask, boundary_mask = _find_capitals_and_boundaries(data)
        words, offsets = split_words(
            to_lowercase(data, upper_mask), offsets, ~is_space(data), boundary_mask
        )
        ids = self._memo.lookup(words.dictionary, self._encode_words).take(
            words.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$")
        return _apply_by_mask(
            words, is_plain, self._encode_plain_words, self._encode_whole
        )

    def _encode_plain_words(self, words: pa.Array) -> pa.ListArray:
        line_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_CALL), len(words)
        ).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(line_offsets, words), " ")
        byte_level_lines = [
            line.translate(self._byte_spelling) for line in lines.to_pylist()
        ]
        ids = pa.array(
            _encode_texts(self._merger, byte_level_lines), _TOKEN_IDS_TYPE
        ).flatten()
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return pa.ListArray.from_arrays(np.append(0, word_ends).astype(np.int32), ids)


def _find_capitals_and_boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the bytes where the tokenizer is guaranteed to lowercase and to split."""
    upper_mask = is_ascii_upper(data)
    letter_mask = is_ascii_letter(data)
    boundary_mask = (data < 0x80) & ~letter_mask
    latin1_indices = np.flatnonzero(data == _LATIN_1_LEAD) + 1
    latin1_indices = latin1_indices[~np.isin(data[latin1_indices], list("×÷".encode()))]
    letter_mask[latin1_indices] = True
    upper_mask[latin1_indices] = data[latin1_indices] < "ß".encode()[1]
    upper_mask[:-1] &= data[1:] < _FIRST_COMBINING_BYTE
    boundary_mask[1:] &= letter_mask[:-1]
    return upper_mask, boundary_mask


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    """Encode texts one at a time, to use a single core and hold only one ``Encoding`` in memory."""
    encode = tokenizer.encode_batch_fast
    return [
        np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
        for text in texts
    ]


def _apply_by_mask(values: pa.Array, mask: pa.Array, true_fn, false_fn) -> pa.Array:
    """Apply ``true_fn`` where ``mask`` is true and ``false_fn`` elsewhere, preserving order."""
    if not mask.true_count:
        return false_fn(values)
    results = [false_fn(values.filter(pc.invert(mask))), true_fn(values.filter(mask))]
    order = np.argsort(mask.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays(results).take(np.argsort(order, kind="stable"))


def _is_wordwise_tokenizer(config: dict) -> bool:
    model = config["model"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and model.get("end_of_word_suffix") == _WORD_END
        and not model.get("dropout")
        and all(
            token["content"].startswith(_SPECIAL_TOKEN_PREFIX)
            and not token["normalized"]
            for token in config["added_tokens"]
        )
    )
