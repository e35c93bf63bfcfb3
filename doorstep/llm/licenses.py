"""License notice detection using conditional compression.

The text around each cue word is a candidate block. It is compressed without a dictionary, then with
each template as a raw Zstandard dictionary: the bytes saved measure how much of the template the
block contains. Templates are ranked by bytes saved, and the top candidates are verified with a
word-level diff, since compression cannot distinguish version 2 from 3 or detect an added "not".
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, make_valid_utf8, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from doorstep.llm.license_templates import CUE_PATTERN, TEMPLATES, Template

TOLERANCE = 0.1

# A candidate must save at least this fraction of the bytes its template saves on its own text.
_MIN_SAVINGS_RATIO = 0.25
# A template with fewer words has to match exactly.
_SHORT_TEMPLATE_WORDS = 20
_MIN_RUN_LENGTH = 3
_WORD = re.compile(r"[al]?gpl|[^\W\d_]+|\d+(?:\.\d+)*", re.IGNORECASE)
_STOP_WORDS = frozenset(["the", "a", "version", "v"])
_NEGATIONS = frozenset(["not", "no", "never", "non", "neither", "nor"])
_SENTENCE_END = re.compile(r"[.!?]|\n\s*\n|\n\W*[A-Z][a-z]")
_SIGNIFICANT_WORDS = _NEGATIONS | {
    "lesser",
    "library",
    "affero",
    "noncommercial",
    "only",
    "except",
}
# Compressible padding keeps short blocks from being stored raw, which would hide the savings.
_PADDING = bytes(128)


class Finding(NamedTuple):
    """A notice at character offsets ``[start, stop)``, with its word diff against the template."""

    license: str
    start: int
    stop: int
    passage: str
    bytes_saved: int
    missing_words: list[str]
    added_words: list[str]


_FINDINGS_TYPE = pa.list_(
    pa.struct(
        zip(
            Finding._fields,
            [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
            + [pa.list_(pa.string())] * 2,
        )
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: str = CUE_PATTERN,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``findings`` (in text order) and ``licenses`` (sorted and distinct) to every row.

    Both are empty if the text is null or has no notice. Matching ignores case, punctuation, line
    breaks and articles. A long notice may differ from its template by a ``tolerance`` fraction of
    its words, but not in version numbers or words that change its meaning. A notice that follows a
    negation in the same sentence is skipped. Overlapping matches resolve to the template that saves
    the most bytes. Every template must match ``cues``.
    """
    if not all(
        re.search(cues, template.wording, re.IGNORECASE) for template in templates
    ):
        raise ValueError("a template without a cue would never be found")

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, cues, tolerance)
        for texts in batches:
            findings = [[]] * len(texts)
            has_cue = pc.match_substring_regex(texts, cues, ignore_case=True).fill_null(
                False
            )
            for row_idx in np.flatnonzero(has_cue.to_numpy(zero_copy_only=False)):
                findings[row_idx] = scanner.scan(texts[row_idx].as_py())
            yield pa.array(findings, _FINDINGS_TYPE)

    scanned_df = docs.withColumn("findings", find_notices(make_valid_utf8("text")))
    return scanned_df.withColumn(
        "licenses", sort_array(array_distinct("findings.license"))
    )


class LicenseScanner:
    """Matches text against license templates, using one dictionary compressor per template."""

    def __init__(self, templates: Sequence[Template], cues: str, tolerance: float):
        self._cues = re.compile(cues, re.IGNORECASE)
        self._tolerance = tolerance
        self._licenses = [template.license for template in templates]
        self._wordings = [[word for word, _ in _words(t.wording)] for t in templates]
        self._longest = max(map(len, self._wordings))
        self._reach = 2 * max(self._furthest_from_a_cue(t.wording) for t in templates)
        self._plain = _build_compressor(None)
        self._primed = [
            _build_compressor(_encode_words(wording)) for wording in self._wordings
        ]
        self._least_saved = [
            _MIN_SAVINGS_RATIO
            * (
                _compressed_size(self._plain, encoded)
                - _compressed_size(compressor, encoded)
            )
            for compressor, encoded in zip(
                self._primed, map(_encode_words, self._wordings)
            )
        ]

    def scan(self, text: str) -> list[Finding]:
        findings = []
        for region in self._regions(text):
            words, spans = zip(*_words(text, *region))
            matched_mask = np.zeros(len(words), bool)
            for bytes_saved, template_idx, block_start in sorted(
                self._winners(words), key=lambda candidate: -candidate[0]
            ):
                for start, stop, missing, added in self._confirmed(
                    template_idx, words, matched_mask, block_start
                ):
                    if _is_negated(text, words, spans, start):
                        continue
                    span = spans[start][0], spans[stop - 1][1]
                    passage = text[slice(*span)]
                    license_name = self._licenses[template_idx]
                    findings.append(
                        Finding(
                            license_name, *span, passage, bytes_saved, missing, added
                        )
                    )
        return sorted(findings, key=lambda finding: finding.start)

    def _furthest_from_a_cue(self, template_text: str) -> int:
        offsets = [cue.start() for cue in self._cues.finditer(template_text)]
        return max(
            offsets[0],
            len(template_text) - offsets[-1],
            *((b - a) // 2 for a, b in pairwise(offsets)),
        )

    def _regions(self, text: str) -> list[list[int]]:
        """Return the character ranges around cue matches, merging any that overlap."""
        regions = []
        for cue in self._cues.finditer(text):
            start = max(cue.start() - self._reach, 0)
            stop = cue.end() + self._reach
            if regions and start <= regions[-1][1]:
                regions[-1][1] = stop
            else:
                regions.append([start, stop])
        return regions

    def _block(self, block_start: int) -> slice:
        return slice(block_start, block_start + 3 * self._longest)

    def _winners(self, words: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(bytes_saved, template_idx, block_start)`` for each candidate match.

        Consecutive blocks overlap by more than the length of a notice.
        """
        for block_start in range(
            0, max(len(words) - 2 * self._longest, 1), self._longest
        ):
            block = _encode_words(words[self._block(block_start)])
            baseline_size = _compressed_size(self._plain, block)
            for template_idx, compressor in enumerate(self._primed):
                if (
                    bytes_saved := baseline_size - _compressed_size(compressor, block)
                ) >= self._least_saved[template_idx]:
                    yield bytes_saved, template_idx, block_start

    def _confirmed(
        self,
        template_idx: int,
        words: Sequence[str],
        matched_mask: np.ndarray,
        block_start: int,
    ) -> Iterator[tuple[int, int, list[str], list[str]]]:
        """Yield template matches among a block's unmatched words, updating ``matched_mask``."""
        template_words = self._wordings[template_idx]
        block = self._block(block_start)
        max_edits = (
            self._tolerance * len(template_words)
            if len(template_words) >= _SHORT_TEMPLATE_WORDS
            else 0
        )
        while True:
            unmatched_words = [
                "" if is_matched else word
                for word, is_matched in zip(words[block], matched_mask[block])
            ]
            if len(set(template_words).difference(unmatched_words)) > max_edits:
                return
            start, stop, missing, added = _diff_words(template_words, unmatched_words)
            changes_meaning = _SIGNIFICANT_WORDS.intersection(missing + added) or any(
                word[0].isdigit() for word in missing
            )
            if (
                changes_meaning
                or start == stop
                or len(missing) + len(added) > max_edits
                or "" in added
            ):
                return
            start = block_start + start
            stop = block_start + stop
            matched_mask[start:stop] = True
            yield start, stop, missing, added


def _is_negated(
    text: str, words: Sequence[str], spans: Sequence[tuple], start: int
) -> bool:
    """Check whether either of the two words before a notice is a negation in the same sentence."""
    return any(
        words[i] in _NEGATIONS
        and not _SENTENCE_END.search(text, spans[i][1], spans[start][1])
        for i in range(max(start - 2, 0), start)
    )


def _diff_words(
    template_words: list[str], block: list[str]
) -> tuple[int, int, list[str], list[str]]:
    """Align a template with a block and return ``(start, stop, missing_words, added_words)``."""
    runs = SequenceMatcher(
        None, template_words, block, autojunk=False
    ).get_matching_blocks()
    anchor_indices = [
        i
        for i, run in enumerate(runs)
        if run.size >= min(_MIN_RUN_LENGTH, len(template_words))
    ]
    if not anchor_indices:
        return 0, 0, template_words, []
    runs = runs[anchor_indices[0] : anchor_indices[-1] + 1]
    missing, added = template_words[: runs[0].a], []
    for run, next_run in pairwise(runs):
        missing += template_words[run.a + run.size : next_run.a]
        added += block[run.b + run.size : next_run.b]
    last_run = runs[-1]
    return (
        runs[0].b,
        last_run.b + last_run.size,
        missing + template_words[last_run.a + last_run.size :],
        added,
    )


def _words(
    text: str, start: int = 0, stop: int | None = None
) -> list[tuple[str, tuple[int, int]]]:
    """Tokenise text into normalised words with their character spans, dropping stop words."""
    matches = _WORD.finditer(text, start, len(text) if stop is None else stop)
    words = (
        (match[0].lower().replace("licence", "license"), match.span())
        for match in matches
    )
    return [
        (word.removesuffix(".0"), span)
        for word, span in words
        if word not in _STOP_WORDS
    ]


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words as bytes, following each with its hash instead of a space.

    The size of an entropy-coded block varies by a few bytes, which would otherwise mask the savings
    from a few short words.
    """
    return b"".join(
        word + xxhash.xxh3_64_digest(word) for word in map(str.encode, words)
    )


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    """Build a compressor that searches every position but skips short, coincidental matches."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=4,
        window_log=14,
        hash_log=11,
        chain_log=10,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _compressed_size(compressor: zstandard.ZstdCompressor, block: bytes) -> int:
    return len(compressor.compress(block + _PADDING))
