import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from doorstep.operators import association, profiling
from doorstep.operators.ranking import (
    compute_range_boundaries,
    running_totals,
    with_range_ids,
)
from doorstep.plans import get_sql_definition
from doorstep.plans.exploration import jobs, queries
from doorstep.plans.preparation.inputs import read_clean_orders
from doorstep.settings import ORDER_FEATURE_SPEC, FeatureSpec
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    table,
    collect_tuples,
    write_tables,
)


def test_approximate_summary_is_exact_except_for_median(spark, small_dir):
    orders_pdf = read_clean_orders(spark, small_dir).toPandas()
    for row in queries.numeric_summary_approx(spark, small_dir).collect():
        values = orders_pdf[row.feature].dropna()
        expected = len(values), values.min(), values.max(), values.mean(), values.std()
        assert row[1:6] == pytest.approx(expected)
        assert (
            max((values < row.median).sum(), (values > row.median).sum())
            <= 0.501 * row.n + 1
        )


def test_numeric_summary_handles_even_odd_single_and_zero_value_counts(spark):
    rows = [(1.0, 1.0, 7.0, None), (2.0, 1.0, None, None), (4.0, 9.0, None, None)]
    rows.append((9.0, None, None, None))
    df = spark.createDataFrame(
        rows, "even double, odd double, single double, empty double"
    )
    assert_same_rows(
        profiling.numeric_summary(df, df.columns).collect(),
        [
            ("even", 4, 4.0, 3.0, 3.56, -6.68, 14.68),
            ("odd", 3, 3.67, 1.0, 4.62, -10.19, 17.52),
            ("single", 1, 7.0, 7.0, None, None, None),
            ("empty", 0, None, None, None, None, None),
        ],
    )


def test_running_totals_match_window_function_and_split_skewed_group(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 10 < 8, NULL, id % 10) AS kind",
        "1e9d + pow(id - 3000, 3) AS value",
        "id % 7 AS w",
    )
    window = Window.partitionBy("kind")
    expected_df = df.select(
        "*", F.sum("w").over(window.orderBy("value")), F.sum("w").over(window)
    )
    for boundaries in (None, compute_range_boundaries(df, "value")):
        totals_df = running_totals(df, ["kind"], "value", ["w"], boundaries)
        assert_same_rows(totals_df.collect(), expected_df.collect())
    bucketed_df = with_range_ids(
        df, {"part": ("value", compute_range_boundaries(df, "value"))}
    )
    assert (
        max(count for _, count in bucketed_df.groupBy("part").count().collect()) < 400
    )


@pytest.mark.parametrize(
    "counts, chi2, strength",
    [
        ([[10, 0], [0, 10]], 16.2, 0.9),
        ([[5, 5], [5, 6]], 0.0, 0.0),
        ([[5, 5], [5, 5]], 0.0, 0.0),
        ([[4, 0, 0], [0, 4, 0], [0, 0, 4]], 24.0, 1.0),
        ([[3, 4, 5]], 0.0, None),
    ],
)
def test_cramers_v_for_known_contingency_tables(spark, counts, chi2, strength):
    rows = [(str(a), str(b)) for (a, b), n in np.ndenumerate(counts) for _ in range(n)]
    result_df = association.cramers_v(
        spark.createDataFrame(rows, "a string, b string"), ["a", "b"]
    )
    assert_same_rows(result_df.collect(), [("a", "b", len(rows), chi2, strength)])


def test_statistics_are_numerically_stable_for_constant_and_large_offset_columns(spark):
    df = spark.range(147, numPartitions=3).selectExpr(
        "id",
        "string(id % 2) AS kind",
        "0.1d + 0.2d AS flat",
        "id % 2 AS x",
        "1e12d - id % 2 AS far",
    )
    numeric_cols = ["flat", "x", "far"]
    correlations = collect_tuples(
        association.pearson_correlation(df, numeric_cols), "correlation"
    )
    assert_same_rows(
        correlations, [(None,), (None,), (-1.0,)], ordered=True, tolerance=1e-4
    )
    ratios = association.correlation_ratio(df, ["kind"], numeric_cols)
    ratios = collect_tuples(ratios, "numeric_feature", "ratio")
    assert_same_rows(ratios, [("flat", 0.0), ("x", 1.0), ("far", 1.0)])
    assert profiling.three_sigma_outliers(df, "id", numeric_cols).isEmpty()
    spec = FeatureSpec("id", "x", ("flat",), ())
    cells = collect_tuples(
        profiling.pairwise_density(df, spec), "cell_a", "cell_b", "n"
    )
    assert sorted(cells) == [("1", "1", 74), ("1", "20", 73)]


def test_association_matrix_uses_pairwise_complete_rows(spark):
    df = spark.range(300, numPartitions=3).selectExpr(
        "id",
        "string(id % 4) AS kind",
        "if(id % 3 = 0, NULL, sin(id) + id % 4) AS a",
        "if(id % 5 = 0, double('NaN'), sin(id) + cos(id * 7)) AS b",
        "if(id % 7 < 2, NULL, id % 8) AS c",
    )
    spec = FeatureSpec("id", "label", ("a", "b", "c"), ("kind",))
    pdf = df.toPandas()
    actual = collect_by_key(
        association.association_matrix(df, spec), "feature_a", "feature_b"
    )
    for col_a, col_b in ["ab", "ac", "bc"]:
        assert actual[col_a, col_b].association == pytest.approx(
            pdf[col_a].corr(pdf[col_b])
        )
    for name in spec.numeric:
        non_null_pdf = pdf.dropna(subset=name)
        ratio = (
            non_null_pdf.groupby("kind")[name].transform("mean").std()
            / non_null_pdf[name].std()
        )
        assert actual["kind", name].association == pytest.approx(ratio)


def test_eda_report_writes_reports_and_returns_their_statistics(
    spark, tiny_dir, tmp_path
):
    jobs.eda_report(
        spark, tiny_dir, str(tmp_path), FeatureSpec(categorical=("weather",))
    )
    assert spark.read.parquet(str(tmp_path / "association_matrix")).count() == 16

    report_df = jobs.eda_report(spark, tiny_dir, str(tmp_path))
    stats = collect_by_key(report_df, "feature_a", "feature_b", "statistic")
    assert len(stats) == 20 + 49 + 3 * 28
    for name in ("numeric_summary", "pairwise_density"):
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)), tiny_dir, get_sql_definition(name)
        )
    orders_pdf = read_clean_orders(spark, tiny_dir).toPandas()
    assert (
        stats[ORDER_FEATURE_SPEC.label, None, "median"].amount
        == orders_pdf[ORDER_FEATURE_SPEC.label].median()
    )
    cell_counts = orders_pdf.value_counts(["weather", "vehicle_type"])
    stat_names = "cells", "largest_cell", "rows"
    density_stats = [
        stats["weather", "vehicle_type", name].amount for name in stat_names
    ]
    assert density_stats == [len(cell_counts), cell_counts.max(), len(orders_pdf)]


def test_eda_report_returns_fixed_rows_when_no_orders_are_valid(spark, tmp_path):
    unlabeled_df = table(spark, "delivery_times", [{"order_id": 1}])
    data_dir = write_tables(tmp_path, delivery_times=unlabeled_df)
    counts_df = jobs.eda_report(spark, data_dir).groupBy("report").count()
    assert dict(counts_df.collect()) == {
        "numeric_summary": 20,
        "association_matrix": 49,
    }
