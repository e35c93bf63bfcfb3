import math

import numpy as np
import pytest

from doorstep.llm import queries
from doorstep.llm.definitions import EMBEDDING_DUPLICATES_SQL
from doorstep.llm.embedding_dedup import find_embedding_duplicates, measure_recall
from doorstep.llm.quantizer import Quantizer, l2_normalise
from doorstep.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_matches_reference_sql,
    reference_degrees_and_components,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_tuples

COLUMNS = {"vec_id": "long", "embedding": "array<double>"}


@pytest.fixture(scope="module")
def vectors():
    """Singletons, pairs on both sides of the threshold, and near- and exact-duplicate clusters."""
    rng = np.random.default_rng(0)
    base_vectors = l2_normalise(rng.normal(size=(700, 30)))
    neighbours = base_vectors[:300] + rng.normal(0, 0.06, (300, 30))
    cluster = base_vectors[-1] + rng.normal(0, 0.04, (400, 30))
    return rng.permutation(
        np.vstack([base_vectors, 7 * neighbours, cluster, base_vectors[[-2] * 200]])
    )


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.embedding_dedup(spark, small_dir)
    assert_matches_reference_sql(result_df, small_dir, EMBEDDING_DUPLICATES_SQL)


def test_approximate_distances_are_within_quantization_error(vectors):
    unit_vectors = l2_normalise(vectors)
    quantizer = Quantizer.fit(unit_vectors[:800], 20, threshold=0.95, recall=0.99)
    probes, codes, errors = quantizer.encode(unit_vectors)
    in_list = probes[:, 0] == probes[0, 0]
    approx_distances = (
        quantizer.squared_distances(probes[0, 0], codes[in_list], unit_vectors).clip(0)
        ** 0.5
    )
    exact_distances = np.linalg.norm(unit_vectors[in_list, None] - unit_vectors, axis=2)
    assert np.all(
        abs(approx_distances - exact_distances) <= errors[in_list, None] + 1e-3
    )
    assert quantizer.n_probes < len(quantizer.centroids) and errors.mean() < 0.5


@pytest.mark.parametrize("rows_per_list", [8, 100])
def test_probe_count_meets_recall_for_unseen_pairs_at_threshold(rows_per_list):
    rng, n_lists = np.random.default_rng(1), 200
    sample = l2_normalise(rng.normal(size=(rows_per_list * n_lists, 64)))
    quantizer = Quantizer.fit(sample, n_lists, threshold=0.95, recall=0.999)

    left, direction = (l2_normalise(rng.normal(size=(20_000, 64))) for _ in range(2))
    orthogonal = l2_normalise(
        direction - left * (left * direction).sum(1, keepdims=True)
    )
    right = 0.95 * left + math.sqrt(1 - 0.95**2) * orthogonal
    left_probes, right_probes = (quantizer.encode(side)[0] for side in (left, right))
    is_candidate = (left_probes == right_probes[:, :1]).any(1) | (
        right_probes == left_probes[:, :1]
    ).any(1)
    assert is_candidate.mean() >= 0.998

    probe_orders = [
        np.argsort(-side @ quantizer.directions.T) for side in (left, right)
    ]
    hits = (probe_orders[0] == probe_orders[1][:, :1]) | (
        probe_orders[1] == probe_orders[0][:, :1]
    )
    min_probes = np.quantile(hits.argmax(1) + 1, 0.999, method="higher")
    assert abs(quantizer.n_probes - min_probes) <= 1


def test_recall_against_brute_force(spark, vectors):
    is_similar = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95
    expected = reference_degrees_and_components(
        range(len(vectors)), lambda a, b: is_similar[a, b]
    )
    embeddings_df = create_local_df(spark, enumerate(vectors.tolist()), COLUMNS)
    result_df = find_embedding_duplicates(
        embeddings_df, sample_values=20_000, block_rows=64
    )
    actual = collect_by_key(result_df, "vec_id")

    assert len(actual) == len(vectors)
    for vec_id, (n_links, component) in expected.items():
        row = actual[vec_id]
        assert row.n_links <= n_links and expected[row.component_id][1] == component
        assert row.kept == (row.component_id == vec_id)
    paired_ids = [vec_id for vec_id, (n_links, _) in expected.items() if n_links == 1]
    assert (
        len(paired_ids) > 200
        and np.mean([actual[vec_id].n_links for vec_id in paired_ids]) >= 0.98
    )
    assert sum(row.n_links for row in actual.values()) >= 0.99 * (
        is_similar.sum() - len(vectors)
    )

    ((n_true, _, recall),) = collect_tuples(
        measure_recall(embeddings_df, result_df, block_rows=300)
    )
    assert n_true == sum(expected[vec_id][0] for vec_id in range(0, len(vectors), 50))
    assert 0.99 <= recall <= 1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (0, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows.append((99, [2.0, 2.0, 0.1]))
    actual = find_embedding_duplicates(
        add_conflicting_columns(create_local_df(spark, rows, COLUMNS))
    ).collect()
    assert len(actual) == 18
    duplicates = {
        row.vec_id: (row.n_links, row.component_id) for row in actual if row.n_links
    }
    assert duplicates == {0: (2, 0), 1: (2, 0), 2: (2, 0), 4: (1, 4), 99: (1, 4)}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 2.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    result_df = find_embedding_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert collect_tuples(result_df) == [(1, 0, 1, True)] * len(rows)
