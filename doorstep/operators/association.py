"""Association measures for numeric, categorical and mixed pairs of columns.

Each measure scans the table once for all of its pairs. Window functions run over per-level
aggregates, never over raw rows.
"""

from collections.abc import Sequence
from itertools import chain, combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, lit

from doorstep.functions.moments import correlation
from doorstep.functions.names import as_number, quoted
from doorstep.operators.encoding import level_of
from doorstep.operators.frames import (
    explode_records,
    create_local_df,
    union_with_label,
    union_all,
)
from doorstep.settings import FeatureSpec
from doorstep.sources.workspace import checkpointed

_PAIR_COLUMNS = {"feature_a": "string", "feature_b": "string"}
_MIXED_PAIR_COLUMNS = {"categorical_feature": "string", "numeric_feature": "string"}


def pearson_correlation(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each pair of numeric columns over rows where both are non-null."""
    return rows.select(
        explode_records(
            {
                "feature_a": lit(first),
                "feature_b": lit(second),
                "n": expr(f"count({quoted(first)}, {quoted(second)})"),
                "correlation": correlation(first, second),
            }
            for first, second in combinations(columns, 2)
        )
    )


def contingency_table(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per level combination for each pair of categorical columns, including zeros."""
    cells = checkpointed(
        _count_observed_pairs(_cell_moments(rows, columns, []), columns)
    )
    levels_a, levels_b = (
        cells.select(*_PAIR_COLUMNS, side).distinct() for side in ("level_a", "level_b")
    )
    return (
        levels_a.join(levels_b, list(_PAIR_COLUMNS))
        .join(cells, [*_PAIR_COLUMNS, "level_a", "level_b"], "left")
        .fillna(0, "n")
    )


def cramers_v(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of categorical columns.

    Empty cells are never materialised: each contributes its expected count to chi-square, and those
    counts sum to the total minus the expected counts of the non-empty cells. In a 2x2 table all
    four cells deviate equally from their expected counts, so Yates' correction scales the whole sum.
    """
    return _cramers_v(_cell_moments(rows, columns, []), columns)


def _cramers_v(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)
    expected = (
        F.sum("n").over(Window.partitionBy(*_PAIR_COLUMNS, "level_a"))
        / F.sum("n").over(pair_window)
        * F.sum("n").over(Window.partitionBy(*_PAIR_COLUMNS, "level_b"))
    )
    cells = (
        _count_observed_pairs(counts_df, columns)
        .repartition(*_PAIR_COLUMNS)
        .withColumn("expected", expected)
    )
    all_pairs_df = create_local_df(
        counts_df.sparkSession, combinations(columns, 2), _PAIR_COLUMNS
    )
    chi2 = """CASE WHEN least(height, width) < 2 OR gap = 0 THEN 0d
                   WHEN height = 2 AND width = 2 THEN plain * pow(greatest(1 - 0.5 / gap, 0), 2)
                   ELSE plain END"""
    return (
        union_all([cells, all_pairs_df])
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr("count(DISTINCT level_a) AS height"),
            expr("count(DISTINCT level_b) AS width"),
            expr("count(expected) AS occupied"),
            expr("max(abs(n - expected)) AS gap"),
            expr("sum(pow(n - expected, 2) / expected) AS from_occupied"),
            expr("greatest(sum(n - expected), 0) AS from_empty"),
        )
        .withColumn(
            "plain",
            expr("from_occupied + if(occupied < height * width, from_empty, 0)"),
        )
        .withColumn("chi2", expr(chi2))
        .selectExpr(
            *_PAIR_COLUMNS,
            "n",
            "chi2",
            "sqrt(try_divide(chi2, n * (least(height, width) - 1))) AS cramers_v",
        )
    )


def correlation_ratio(
    rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Compute sqrt(between-level variance / total variance) for each categorical-numeric pair."""
    cells = checkpointed(_cell_moments(rows, categorical, list(zip(numeric, numeric))))
    return _correlation_ratio(_center_moments(cells), categorical, numeric)


def _correlation_ratio(
    sums_df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Compute correlation ratios from the output of :func:`_center_moments`.

    The first pairs in ``sums_df`` must be each numeric column paired with itself.
    """
    levels = explode_records(
        {"categorical_feature": lit(n), "level": level_of(n)} for n in categorical
    )
    pair_window = Window.partitionBy(*_MIXED_PAIR_COLUMNS)
    level_stats_df = (
        sums_df.filter(col("pair") < len(numeric))
        .select(
            get(lit(list(numeric)), "pair").alias("numeric_feature"), "sums.*", levels
        )
        .groupBy(*_MIXED_PAIR_COLUMNS, "level")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(x) / sum(n) AS mean"),
            expr("greatest(sum(xx) / sum(n) - pow(sum(x) / sum(n), 2), 0) AS variance"),
            expr("min(x_lo) AS lo"),
            expr("max(x_hi) AS hi"),
        )
        .withColumn(
            "centre",
            expr("sum(n * mean)").over(pair_window) / F.sum("n").over(pair_window),
        )
    )
    all_pairs_df = create_local_df(
        sums_df.sparkSession, product(categorical, numeric), _MIXED_PAIR_COLUMNS
    )
    return (
        union_all([level_stats_df, all_pairs_df])
        .groupBy(*_MIXED_PAIR_COLUMNS)
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr("min(lo) < max(hi) AS varies"),
            expr("sum(n * pow(mean - centre, 2)) AS across"),
            expr("sum(n * variance) AS inside"),
        )
        .selectExpr(
            *_MIXED_PAIR_COLUMNS,
            "n",
            "if(varies AND across > 0, sqrt(across / (across + inside)), 0d) AS ratio",
        )
    )


def association_matrix(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute the association of every ordered feature pair, choosing the measure by feature type.

    All three measures come from one scan that groups numeric moments by all categorical columns.
    """
    pairs = [*zip(spec.numeric, spec.numeric), *combinations(spec.numeric, 2)]
    cells = checkpointed(_cell_moments(rows, spec.categorical, pairs))
    sums_df = _center_moments(cells) if pairs else None
    diagonal_df = create_local_df(
        rows.sparkSession, zip(spec.features, spec.features), _PAIR_COLUMNS
    )
    measures = {"identity": diagonal_df.withColumn("association", lit(1.0))}
    if len(spec.numeric) > 1:
        measures["pearson"] = _pearson_from_sums(sums_df, pairs).filter(
            "feature_a != feature_b"
        )
    if len(spec.categorical) > 1:
        measures["cramers_v"] = _cramers_v(cells, spec.categorical).drop("n", "chi2")
    if spec.numeric and spec.categorical:
        ratios_df = _correlation_ratio(sums_df, spec.categorical, spec.numeric)
        measures["correlation_ratio"] = ratios_df.drop("n")
    renamed_measures = {
        method: df.toDF("a", "b", "association") for method, df in measures.items()
    }
    symmetric_pairs = """inline(array_distinct(array(named_struct('feature_a', a, 'feature_b', b),
                                              named_struct('feature_a', b, 'feature_b', a))))"""
    return union_with_label(renamed_measures, "method").selectExpr(
        symmetric_pairs, "method", "association"
    )


def _cell_moments(
    rows: DataFrame, categorical: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the row ``count`` and the ``moments`` of numeric pairs per combination of levels.

    Rows with different null patterns go to different cells. A column's moments can then be reused
    for all of its pairs, which keeps the aggregate narrow enough for Spark's code generation.
    """

    def build_moments_expr(x: str, y: str) -> str:
        covariance = f"var_pop({x})" if x == y else f"covar_pop({x}, {y})"
        return f"""struct(least(count({x}), count({y})) AS n, avg({x}) AS x, avg({y}) AS y,
            var_pop({x}) AS xx, var_pop({y}) AS yy, {covariance} AS xy,
            min({x}) AS x_lo, max({x}) AS x_hi, min({y}) AS y_lo, max({y}) AS y_hi)"""

    level_columns = list(map(quoted, categorical))
    null_flags = [
        expr(f"{as_number(name)} IS NULL") for name in dict.fromkeys(chain(*pairs))
    ]
    moment_structs = ", ".join(
        build_moments_expr(as_number(x), as_number(y)) for x, y in pairs
    )
    agg_exprs = expr("count(*) AS count"), expr(f"array({moment_structs}) AS moments")
    return (
        rows.groupBy(*level_columns, *null_flags)
        .agg(*agg_exprs)
        .select(*level_columns, "count", "moments")
    )


def _center_moments(cells: DataFrame) -> DataFrame:
    """Return one row per cell and ``pair``, with ``sums`` that are additive across cells.

    The sums are centred on the pair's overall means to avoid catastrophic cancellation when values
    are far from zero.
    """
    exploded_df = cells.selectExpr(
        "* EXCEPT (moments)", "posexplode(moments) AS (pair, m)"
    )
    exploded_df = exploded_df.filter("m.n > 0")
    means_df = exploded_df.groupBy("pair").agg(
        *(expr(f"sum(m.n * m.{axis}) / sum(m.n) AS {axis}_origin") for axis in "xy")
    )
    x, y = "(m.x - x_origin)", "(m.y - y_origin)"
    sums_expr = f"""struct(m.n, m.n * {x} AS x, m.n * {y} AS y, m.n * (m.xx + {x} * {x}) AS xx,
        m.n * (m.yy + {y} * {y}) AS yy, m.n * (m.xy + {x} * {y}) AS xy,
        m.x_lo, m.x_hi, m.y_lo, m.y_hi)"""
    return exploded_df.join(broadcast(means_df), "pair").withColumn(
        "sums", expr(sums_expr)
    )


def _pearson_from_sums(
    sums_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    def build_comoment_expr(a: str, b: str) -> str:
        return f"(sum({a}{b}) - sum({a}) * sum({b}) / sum(n))"

    denominator = (
        f"sqrt({build_comoment_expr('x', 'x')}) * sqrt({build_comoment_expr('y', 'y')})"
    )
    is_defined = (
        f"min(x_lo) < max(x_hi) AND min(y_lo) < max(y_hi) AND {denominator} > 0"
    )
    coefficient = f"if({is_defined}, greatest(-1d, least(1d, {build_comoment_expr('x', 'y')} / ({denominator}))), NULL)"
    indexed_pairs = [(index, *names) for index, names in enumerate(pairs)]
    coefficients_df = (
        sums_df.select("pair", "sums.*").groupBy("pair").agg(expr(coefficient))
    )
    all_pairs_df = create_local_df(
        sums_df.sparkSession, indexed_pairs, {"pair": "int"} | _PAIR_COLUMNS
    )
    return all_pairs_df.join(coefficients_df, "pair", "left").drop("pair")


def _count_observed_pairs(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Roll up counts grouped by all columns into counts per column pair and observed levels."""
    pairs = explode_records(
        {
            "feature_a": lit(first),
            "feature_b": lit(second),
            "level_a": level_of(first),
            "level_b": level_of(second),
        }
        for first, second in combinations(columns, 2)
    )
    return (
        counts_df.select("count", pairs)
        .groupBy(*_PAIR_COLUMNS, "level_a", "level_b")
        .agg(F.sum("count").alias("n"))
    )
