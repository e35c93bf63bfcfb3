"""Language identification using unigram models over a shared, fixed vocabulary.

Each language has its own distribution over the same subword pieces. A text's likelihood is summed
over all its segmentations, so no single tokenisation favours a language. Pieces never span words,
so the likelihood factorises over words and a task only needs to score each distinct word once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from doorstep.llm.batches import (
    SLICE_BYTES,
    WordCache,
    slice_batches,
    split_text_ranges,
)
from doorstep.llm.lattice import Lattice, extract_words
from doorstep.llm.steps import checkpoint_and_clean_shuffle
from doorstep.llm.tokenizing import resolve_vocabulary_path
from doorstep.operators.frames import collect_at_most, create_local_df

PIECE_MODEL = "piece_bpe_32k.model"
UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 500
EM_STEPS = 3
MIN_SCORE = 0.5

# Fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 0.01
_MAX_SCORES_IN_MEMORY = 2**21


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. ``probabilities`` has a row per lattice piece and a column per language."""

    lattice: Lattice
    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray

    def posteriors(self, texts: pa.Array, cache: WordCache) -> np.ndarray:
        """Return the posterior probability of each language for each text."""
        words, offsets = extract_words(texts)
        scores = cache.lookup(words.dictionary, self._word_scores).flatten().to_numpy()
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        word_idx = words.indices.to_numpy()
        scores_by_language = scores.reshape(-1, len(self.languages)).T
        log_probs = np.stack(
            [
                np.bincount(text_idx, s.take(word_idx), len(texts))
                for s in scores_by_language
            ],
            1,
        )
        log_probs = log_probs + self.log_priors
        unnormalised = np.exp(log_probs - log_probs.max(1, keepdims=True))
        return unnormalised / unnormalised.sum(1, keepdims=True)

    def new_memo(self) -> WordCache:
        n_languages = len(self.languages)
        return WordCache(
            pa.list_(pa.float64(), n_languages), _MAX_SCORES_IN_MEMORY // n_languages
        )

    def _word_scores(self, words: pa.Array) -> pa.Array:
        scores = self.lattice.log_likelihoods(words, self.probabilities)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))


def fit_language_model(
    docs: DataFrame,
    vocabulary: str | None = None,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    steps: int = EM_STEPS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` using expectation-maximisation (EM).

    Rows that are unlabelled, labelled ``und`` or contain no letters are ignored. A language with
    more than ``docs_per_language`` rows is downsampled by row hash to about that many whole texts.
    Raises an error if there are more than ``max_languages`` distinct labels. ``vocabulary`` is a
    SentencePiece model file.
    """
    spark = docs.sparkSession
    lattice = Lattice.from_sentencepiece(
        resolve_vocabulary_path(vocabulary, PIECE_MODEL)
    )
    labelled = docs.select("doc_id", "text", "lang").filter(col("lang") != UNDETERMINED)
    labelled = labelled.filter(_has_letter())
    count_rows = collect_at_most(
        labelled.groupBy("lang").count(), max_languages, "languages"
    )
    doc_counts = dict(sorted(count_rows))
    probabilities = np.full(
        (len(lattice.pieces), len(doc_counts)), 1 / len(lattice.pieces)
    )
    if doc_counts:
        sample_rates = [
            (lang, i, docs_per_language / doc_counts[lang])
            for i, lang in enumerate(doc_counts)
        ]
        sample_rates = create_local_df(
            spark, sample_rates, {"lang": "string", "language": "int", "rate": "double"}
        )
        sample = labelled.join(broadcast(sample_rates), "lang").filter(
            xxhash64("doc_id", "text") / 2.0**64 + 0.5 <= col("rate")
        )
        word_counts = checkpoint_and_clean_shuffle(_count_words(sample))
        broadcast_lattice = spark.sparkContext.broadcast(lattice)
        for _ in range(steps):
            probabilities = _run_em_step(probabilities, word_counts, broadcast_lattice)
    return LanguageModel(
        lattice, list(doc_counts), np.log(list(doc_counts.values())), probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score`` to every row, using only ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the first language in sorted order.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = min(SLICE_BYTES, 8 * _MAX_SCORES_IN_MEMORY // len(model.languages))

    @arrow_udf("lang string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = broadcast_model.value.new_memo()
        languages = pa.array(broadcast_model.value.languages)
        for texts in batches:
            for start, stop in split_text_ranges(texts, slice_bytes):
                posteriors = broadcast_model.value.posteriors(texts[start:stop], cache)
                fields = [
                    languages.take(posteriors.argmax(1)),
                    pa.array(posteriors.max(1)),
                ]
                yield pa.StructArray.from_arrays(fields, ["lang", "score"])

    prediction = predict_language(make_valid_utf8("text"))
    return docs.withColumns(
        {
            "lang_pred": when(_has_letter(), prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": when(_has_letter(), prediction["score"]).otherwise(0.0),
        }
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    scored = identify_languages(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(_has_letter() & (col("score") >= min_score)).select("row.*")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _count_words(sample: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(slice_batches(batches, "text")):
            words, _ = extract_words(batch["text"])
            counts = np.bincount(words.indices.to_numpy())
            columns = [np.full(len(counts), language), words.dictionary, counts]
            yield pa.record_batch(columns, ["language", "word", "n"])

    texts = sample.select("language", make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_batch_words, "language int, word binary, n long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _run_em_step(
    probabilities: np.ndarray, word_counts: DataFrame, broadcast_lattice: Broadcast
) -> np.ndarray:
    """Run one EM step: compute expected piece counts per partition, then sum and normalise them."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros_like(probabilities)
        for language, batch in _split_by_language(batches):
            piece_probs = probabilities[:, language]
            expected_counts[:, language] += broadcast_lattice.value.expected_uses(
                batch["word"], batch["n"].to_numpy(), piece_probs
            )
        nonzero_idx = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "uses": expected_counts.flat[nonzero_idx]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    expected_counts = np.zeros_like(probabilities)
    expected_counts.flat[total_counts["cell"].to_numpy()] = total_counts[
        "uses"
    ].to_numpy()
    return (1 - _SMOOTHING) * expected_counts / np.maximum(
        expected_counts.sum(0), 1
    ) + _SMOOTHING / len(expected_counts)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.int32, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            yield language, batch.filter(languages == language)
