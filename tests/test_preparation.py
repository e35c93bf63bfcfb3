import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from doorstep.operators import splitting
from doorstep.operators.cleaning import clean_orders
from doorstep.operators.encoding import (
    Encoding,
    fit_encoding,
    fit_levels,
    get_stored_levels,
)
from doorstep.operators.frames import SizeLimitError
from doorstep.plans import get_sql_definition
from doorstep.plans.preparation import queries
from doorstep.plans.preparation.inputs import read_clean_orders
from doorstep.plans.training.queries import validate_eta_requests
from doorstep.settings import ORDER_FEATURE_SPEC, FeatureSpec
from tests.support import assert_same_rows, table, collect_tuples, write_tables


def test_cleaning_keeps_only_valid_orders_and_is_idempotent(spark):
    cases = [(0, 1.0), (1, 1.0), (300, 1.0), (301, 1.0), (None, 1.0)]
    cases += [(9, 0.0), (9, math.nan), (9, None), (9, -1.0)]
    rows = [
        {"delivery_time_min": time, "distance_km": distance} for time, distance in cases
    ]
    cleaned_df = clean_orders(table(spark, "delivery_times", rows, time_of_day=""))
    valid_rows = collect_tuples(
        cleaned_df,
        "delivery_time_min",
        "weather",
        "time_of_day",
        "preparation_time_min",
    )
    assert valid_rows == [(1, "Unknown", "", None), (300, "Unknown", "", None)]
    assert collect_tuples(clean_orders(cleaned_df)) == collect_tuples(cleaned_df)


def reference_train_test_split(df, n_test):
    """Compute the expected split by sorting ids by hash and slicing them into a test set and folds."""
    ids = [key for (key,) in df.orderBy(expr("xxhash64(507L, id)")).collect()]
    folds = np.array_split(ids[n_test:], 5)
    train_rows = [
        (int(key), "Train", fold) for fold, keys in enumerate(folds) for key in keys
    ]
    return [(key, "Test", None) for key in ids[:n_test]] + train_rows


@pytest.mark.parametrize("count", [0, 1, 2, 7, 15, 5003])
def test_split_and_folds_have_exact_sizes(spark, count):
    df = spark.range(-3, count - 3)
    expected = reference_train_test_split(df, -(-count // 5))
    assert_same_rows(splitting.assign_folds(df, "id").collect(), expected)


def test_split_matches_reference_with_multi_step_hash_search(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_BITS_PER_STEP", 3)
    monkeypatch.setattr(splitting, "_LISTABLE_HASHES", 4)
    df = spark.range(2001)
    assert_same_rows(
        splitting.assign_folds(df, "id").collect(), reference_train_test_split(df, 401)
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500, numPartitions=1).selectExpr("concat('order ', id) AS id")
    split_rows = set(splitting.split_train_test(df, "id").collect())
    assert (
        set(splitting.split_train_test(df.repartition(7), "id").collect()) == split_rows
    )
    assert set(splitting.split_train_test(df, "id", seed=508).collect()) != split_rows


def test_written_split_matches_folds_and_is_uniform_across_ids(
    spark, small_dir, tmp_path
):
    fold_rows = sorted(collect_tuples(queries.kfold_assign(spark, small_dir)))
    split_df = queries.split_train_test(spark, small_dir, str(tmp_path))
    assert sorted(collect_tuples(split_df)) == [row[:2] for row in fold_rows]
    test_df = spark.read.parquet(str(tmp_path / "split" / "dataset=Test"))
    assert len(test_df.columns) == 9 and test_df.count() == math.ceil(
        len(fold_rows) / 5
    )
    for decile in np.array_split([str(fold) for _, _, fold in fold_rows], 10):
        for fold, count in Counter(decile).items():
            share = 0.2 if fold == "None" else 0.16
            assert abs(count / len(decile) - share) < 5 * math.sqrt(
                share * (1 - share) / len(decile)
            )


@pytest.mark.parametrize(
    "levels, hot",
    [
        (["B", "A", None], [["kind_A"], ["kind_B"], [], []]),
        (["B", "A"], [[], ["kind_B"], [], []]),
        (["A"], [[], [], [], []]),
        ([], [[], [], [], []]),
    ],
)
def test_baseline_and_unseen_levels_encode_as_zeros(spark, levels, hot):
    train_df = spark.createDataFrame(zip(levels), "kind string")
    encoding = Encoding({}, fit_levels(train_df, ["kind"]))
    encoded_df = encoding.with_dummies(
        spark.createDataFrame(zip(["A", "B", "C", None]), "kind string")
    )
    assert [row.hot_columns for row in encoded_df.collect()] == hot
    expected_dummies = [
        [float(name in names) for name in encoding.dummy_names()] for names in hot
    ]
    assert [row.dummies for row in encoded_df.collect()] == expected_dummies


def test_levels_are_preserved_verbatim_and_sorted_by_code_point(spark):
    levels = [
        "",
        " a",
        "${x}",
        "B",
        "a",
        "a'b\\",
        "e\u0301",
        "\u00e9",
        "\uffee",
        "\U0001f6b2",
    ]
    df = spark.createDataFrame(zip(reversed(levels)), "kind string")
    encoded_df = Encoding({}, fit_levels(df, ["kind"])).with_codes(df)
    assert sorted(collect_tuples(encoded_df, "kind_code", "kind")) == list(
        enumerate(levels)
    )


def test_numeric_features_are_imputed_and_scaled_without_clipping(spark):
    schema = "varied int, constant double, absent double"
    train_df = spark.createDataFrame(
        [(2, 5.0, None), (None, 5.0, None), (6, math.nan, None)], schema
    )
    encoding = fit_encoding(
        train_df, FeatureSpec(numeric=tuple(train_df.columns), categorical=())
    )
    new_df = spark.createDataFrame([(0, 7.0, 1.0), (None, None, None)], schema)
    restored = Encoding.from_dict(encoding.to_dict())
    assert collect_tuples(restored.with_encoded(new_df), "encoded") == [
        ([-0.5, 2, None],),
        ([0.5, 0, None],),
    ]


def test_native_input_persists_category_levels(spark, tiny_dir, tmp_path):
    queries.native_model_input(spark, tiny_dir, str(tmp_path))
    levels = fit_levels(
        read_clean_orders(spark, tiny_dir), ORDER_FEATURE_SPEC.categorical
    )
    assert get_stored_levels(spark.read.parquet(str(tmp_path / "native"))) == levels


def test_fit_levels_rejects_high_cardinality_column(spark):
    with pytest.raises(SizeLimitError):
        fit_levels(spark.range(200_000).selectExpr("string(id) AS id"), ["id"])


def test_encoding_and_validation_support_50k_levels(spark, tmp_path):
    defaults = {"distance_km": 1.0, "vehicle_type": "Bike"}
    order_rows = [{"order_id": n, "weather": f"w{n:05d}"} for n in range(50_000)]
    request_rows = [
        {"request_id": 0, "weather": "w49999"},
        {"request_id": 1, "weather": "new"},
    ]
    data_dir = write_tables(
        tmp_path,
        delivery_times=table(
            spark, "delivery_times", order_rows, delivery_time_min=30, **defaults
        ),
        eta_requests=table(spark, "eta_requests", request_rows, **defaults),
    )
    encoded_df = queries.native_model_input(spark, data_dir, data_dir).filter(
        "weather_code != row_id"
    )
    assert sorted(collect_tuples(encoded_df, "source", "weather_code")) == [
        ("new", 49_999),
        ("new", 50_000),
    ]
    assert spark.read.parquet(f"{data_dir}/levels").count() == 50_003
    assert queries.index_categories(spark, data_dir).count() == 50_004
    validation_results = collect_tuples(validate_eta_requests(spark, data_dir))
    assert sorted(validation_results) == [(0, True, []), (1, False, ["weather"])]
