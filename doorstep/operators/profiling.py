"""Column profiling, and pairwise binned counts as a scalable alternative to scatter plots."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit, try_divide

from doorstep.functions.names import as_number, quoted
from doorstep.functions.numbers import equal_width_bin, round_half_even
from doorstep.operators.encoding import fit_numeric
from doorstep.operators.frames import (
    explode_records,
    create_local_df,
    spread,
    union_all,
)
from doorstep.operators.ranking import running_totals
from doorstep.settings import FeatureSpec
from doorstep.sources.workspace import checkpointed

OUTLIER_SIGMAS = 3

# The quantile sketch's relative rank error is 1 / accuracy, half of the profile's 0.001 tolerance.
_MEDIAN_ACCURACY = 2000
_SKETCHES_PER_CORE, _MIN_SKETCHES = 4, 1000


def unpivot_numeric(columns: Sequence[str]) -> Column:
    """Return a generator expression that unpivots numeric columns to ``feature`` and ``value``."""
    return explode_records(
        {"feature": lit(name), "value": expr(as_number(name))} for name in columns
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the checkpointed count ``n`` and sum ``mass`` per feature and non-null value."""
    return checkpointed(
        rows.select(unpivot_numeric(columns))
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(expr("count(*) AS n"), expr("count(*) * value AS mass"))
    )


def numeric_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mean, exact median, sample standard deviation and three-sigma bounds.

    The table is scanned once to count distinct values. All statistics are derived from those counts
    and rounded to two decimal places.
    """
    cumulative_counts = running_totals(
        value_counts(rows, columns), ["feature"], "value", ["n", "mass"]
    )
    all_features = create_local_df(
        rows.sparkSession, zip(columns), {"feature": "string"}
    )
    stat_exprs = {
        "mean": "mean",
        "median": "(low_middle + high_middle) / 2",
        "std_dev": "std_dev",
        "lower_bound": f"mean - {OUTLIER_SIGMAS} * std_dev",
        "upper_bound": f"mean + {OUTLIER_SIGMAS} * std_dev",
    }
    return (
        union_all([cumulative_counts, all_features])
        .withColumn("centre", expr("mass_total / n_total"))
        .groupBy("feature")
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr("max(centre) AS mean"),
            expr("min(value) FILTER (WHERE 2 * n_running >= n_total) AS low_middle"),
            expr("min(value) FILTER (WHERE 2 * n_running > n_total) AS high_middle"),
            expr(
                "sqrt(try_divide(sum(n * pow(value - centre, 2)), sum(n) - 1)) AS std_dev"
            ),
        )
        .select(
            "feature",
            "n",
            *(round_half_even(expr(v), 2).alias(k) for k, v in stat_exprs.items()),
        )
    )


def numeric_summary_approx(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, min, max, mean, standard deviation and approximate median in a single pass."""

    def build_stat_exprs(name: str) -> dict[str, Column]:
        value = as_number(name)
        return {
            "feature": lit(name),
            "n": expr(f"count({value})"),
            "min_value": expr(f"min({value})"),
            "max_value": expr(f"max({value})"),
            "mean": expr(f"avg({value})"),
            "std_dev": expr(f"stddev_samp({value})"),
            "median": expr(f"percentile_approx({value}, 0.5, {_MEDIAN_ACCURACY})"),
        }

    # A single task merges all sketches, so scale their number with cores rather than input files.
    n_sketches = _SKETCHES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(n_sketches, _MIN_SKETCHES)).select(
        explode_records(map(build_stat_exprs, columns))
    )


def three_sigma_outliers(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the values more than three sample standard deviations from their column's mean."""
    moment_exprs = [
        f"struct(avg({value}), if(min({value}) < max({value}), stddev_samp({value}), NULL))"
        for value in map(as_number, columns)
    ]
    (column_stats,) = rows.selectExpr(*moment_exprs).collect()
    z_scores = explode_records(
        {
            "feature": lit(name),
            "observed": expr(as_number(name)),
            "z_score": try_divide(expr(as_number(name)) - lit(mean), lit(std_dev)),
        }
        for name, (mean, std_dev) in zip(columns, column_stats)
    )
    return rows.select(key, z_scores).filter(f"abs(z_score) > {OUTLIER_SIGMAS}")


def missing_value_effect(
    rows: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compare the mean label between the null and non-null rows of each column."""

    def build_group_stats(name: str) -> dict[str, Column]:
        stat_exprs = {"feature": lit(name)}
        for group, predicate in [("missing", "IS NULL"), ("present", "IS NOT NULL")]:
            value = f"if({quoted(name)} {predicate}, {as_number(label)}, NULL)"
            stat_exprs[f"n_{group}"] = expr(f"count({value})")
            stat_exprs[f"avg_time_{group}"] = expr(f"avg({value})")
            stat_exprs[f"variance_{group}"] = expr(f"var_samp({value})")
        return stat_exprs

    return rows.select(explode_records(map(build_group_stats, columns))).selectExpr(
        "feature",
        "n_missing",
        "n_present",
        "avg_time_missing",
        "avg_time_present",
        "avg_time_missing - avg_time_present AS extra_minutes",
        "sqrt(try_divide(variance_missing, n_missing) + try_divide(variance_present, n_present))"
        " AS std_error",
    )


def pairwise_density(rows: DataFrame, spec: FeatureSpec, bins: int = 20) -> DataFrame:
    """Compute a 2D histogram for every pair of columns among the features and the label.

    Numeric columns use equal-width bins; categorical columns keep their levels. A missing value
    excludes the row only from pairs involving that column. Rows are pre-aggregated on all binned
    columns, so the pair expansion is bounded by the number of bin combinations, not the table size.
    """
    columns = [*spec.features, spec.label]
    bin_exprs = {name: expr(quoted(name)) for name in spec.categorical}
    for name, stats in fit_numeric(rows, spec.numeric_and_label).items():
        value = expr(as_number(name))
        bin_exprs[name] = equal_width_bin(value, lit(stats.lo), lit(stats.hi), bins)
    indices = range(len(columns))
    pairs = [f"{a}, {b}, cell_{a}, cell_{b}" for a, b in combinations(indices, 2)]
    return (
        rows.groupBy(
            *(bin_exprs[name].alias(f"cell_{i}") for i, name in enumerate(columns))
        )
        .count()
        .selectExpr("count", *(f"string(cell_{i}) AS cell_{i}" for i in indices))
        .transform(spread)
        .selectExpr(
            "count",
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (a, b, cell_a, cell_b)",
        )
        .dropna()
        .groupBy("a", "b", "cell_a", "cell_b")
        .agg(expr("sum(count) AS n"))
        .select(
            get(lit(columns), "a").alias("feature_a"),
            get(lit(columns), "b").alias("feature_b"),
            "cell_a",
            "cell_b",
            "n",
        )
    )
