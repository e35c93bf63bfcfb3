import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from doorstep.llm import queries
from doorstep.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_identified,
)
from doorstep.llm.lattice import Lattice
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples, write_tables


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for piece_id, piece in enumerate(pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(text[len(piece) :], pieces)
            )


def test_forward_backward_matches_brute_force_enumeration():
    lattice = Lattice.of([b" a", b" ab", b"ab", b"ba", b"aba", b"abab", "é".encode()])
    probabilities = (
        np.random.default_rng(0).dirichlet(np.ones(len(lattice.pieces)), 2).T
    )
    words = [b"ababab", b"a", "béab".encode(), b"xyz"]
    counts = np.array([3, 1, 2, 5])

    log_likelihoods = []
    expected_counts = np.zeros(len(lattice.pieces))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(b" " + word, lattice.pieces))
        path_probs = np.array([probabilities[path].prod(0) for path in paths])
        log_likelihoods.append(np.log(path_probs.sum(0)))
        for path, path_prob in zip(paths, path_probs[:, 0]):
            np.add.at(expected_counts, path, count * path_prob / path_probs[:, 0].sum())
    assert np.allclose(
        lattice.log_likelihoods(pa.array(words), probabilities), log_likelihoods
    )
    assert np.allclose(
        lattice.expected_uses(pa.array(words), counts, probabilities[:, 0]),
        expected_counts,
    )


def test_held_out_accuracy_without_label_leakage(spark, small_dir, tmp_path):
    docs = queries.read_corpus_table(spark, small_dir)
    labels = dict(collect_tuples(docs, "doc_id", "lang"))
    predictions = queries.document_languages(spark, small_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.95
    )

    masked_docs = docs.withColumn(
        "lang", when(queries.is_held_out(), "xx").otherwise(col("lang"))
    )
    rerun_df = queries.document_languages(
        spark, write_tables(tmp_path, documents=masked_docs)
    )
    assert_same_rows(rerun_df.collect(), predictions)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(60, n, lang), lang)
        for n, lang in enumerate(["en", "de", "fr"] * 40)
    ]
    return fit_language_model(create_documents_df(spark, rows), docs_per_language=20)


def test_prediction_uses_full_text_and_scores_are_finite(spark, model):
    texts = [
        generate_text(2_000, 1) + " " + generate_text(20_000, 1, "fr"),
        "schungß" * 5_000,
        "中文" * 5_000,
        "É",
    ]
    docs = create_documents_df(spark, enumerate(texts))
    predictions = collect_tuples(identify_languages(docs, model), "lang_pred", "score")
    assert [predictions[n][0] for n in (0, 1, 3)] == ["fr", "de", "fr"]
    assert all(math.isfinite(score) and 1 / 3 <= score <= 1 for _, score in predictions)


def test_edge_case_documents(spark, model):
    docs = create_edge_case_documents(spark)
    predictions = collect_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert len(predictions) == 9
    assert {row for row in predictions if row[2] < 0.9} == {
        (n, "und", 0) for n in (1, 2, 3, 2**62)
    }
    filtered_df = filter_identified(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 5


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = create_documents_df(spark, [(1, "some words"), (2, "123", "en")])
    model = fit_language_model(docs)
    assert (
        collect_tuples(identify_languages(docs, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_tuples(filter_identified(docs, model), "doc_id") == [(1,)]
