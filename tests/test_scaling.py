"""Scalability checks that small tables would not reveal: scans, shuffles, broadcasts and persistence."""

import re
import subprocess
import sys
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from doorstep.models import boosting, forest
from doorstep.models.ensemble import to_ensembles
from doorstep.models.fitted import fit_models
from doorstep.models.growth import Splitter
from doorstep.models.shapley import Explainer
from doorstep.operators import association, splitting
from doorstep.operators.cleaning import clean_orders
from doorstep.operators.frames import broadcast_if_small
from doorstep.plans import get_sql_definition
from doorstep.plans.business import queries as business
from doorstep.plans.evaluation import queries as evaluation
from doorstep.plans.exploration import queries as exploration
from doorstep.settings import Fit, ForestSettings, GradientBoostingSettings
from doorstep.sources.tables import read_table
from doorstep.sources.workspace import (
    checkpointed,
    resolve_output_dir,
    get_checkpoint_dir,
)
from tests.support import generate_orders, table, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@contextmanager
def configured(spark, settings):
    original_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def test_lookback_filter_is_pushed_down_and_columns_are_pruned(
    spark, tiny_dir, plan_of
):
    plan = plan_of(business.slowest_customer_areas(spark, tiny_dir))
    assert "GreaterThanOrEqual(order_placed_at,2025-05-26" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == 3 and "TakeOrderedAndProject" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(business.top_customers_by_area_cuisine(spark, tiny_dir))
    assert "row_number(), 21, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        business.courier_dashboard,
        business.courier_time_trend,
        evaluation.eta_range_by_weather,
        evaluation.feature_drift,
        evaluation.predicted_vs_actual,
        exploration.contingency_table,
        exploration.numeric_summary,
        exploration.three_sigma_outliers,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, tiny_dir, plan_of, query
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(query(spark, tiny_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython|InArrow", plan
    )


def test_fold_assignment_does_not_shuffle(spark, plan_of):
    assert "Exchange" not in plan_of(splitting.assign_folds(spark.range(1000), "id"))


def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of):
    df = spark.range(100)
    lookup_df = spark.range(50).distinct()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        broadcast_df, shuffled_df = (
            df.join(broadcast_if_small(lookup_df, limit), "id") for limit in (50, 49)
        )
        assert "Broadcast" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
            shuffled_df
        )
        assert broadcast_df.count() == shuffled_df.count() == 50


@pytest.mark.parametrize(
    "query",
    [
        business.time_by_area_cuisine_traffic,
        business.top_revenue_areas,
        business.courier_dashboard,
        business.weekday_weekend_by_area,
        business.traffic_weather_summary,
    ],
)
def test_deliveries_and_orders_are_each_shuffled_once_on_delivery_id(
    spark, tiny_dir, plan_of, query
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            plan_of(query(spark, tiny_dir)).count("hashpartitioning(delivery_id") == 2
        )


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir, tmp_path_factory):
    """Write skewed tables: a third of the deliveries share an id, and a third of the orders a restaurant."""
    tables = {
        name: read_table(spark, small_dir, name) for name in business.ORDER_TABLES
    }
    hot_keys = (
        tables["food_orders"]
        .join(tables["restaurants"], "restaurant_id")
        .dropna()
        .first()
    )
    for name, key in [("deliveries", "delivery_id"), ("food_orders", "restaurant_id")]:
        skewed_key = when(F.hash("delivery_id") % 3 == 0, hot_keys[key]).otherwise(
            col(key)
        )
        tables[name] = tables[name].withColumn(key, skewed_key)
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables)


def test_association_matrix_scans_table_once(spark, tiny_dir, plan_of, monkeypatch):
    plans = []

    def spy_checkpointed(df):
        plans.append(plan_of(df))
        return checkpointed(df)

    monkeypatch.setattr(association, "checkpointed", spy_checkpointed)
    plans.append(plan_of(exploration.association_matrix(spark, tiny_dir)))
    assert "".join(plans).count("ReadSchema") == 1


def test_training_recovers_from_cache_eviction(spark, monkeypatch):
    train = clean_orders(table(spark, "delivery_times", generate_orders(200)))
    fits = [
        Fit("forest", ForestSettings(3, 3, 2)),
        Fit("boosted", GradientBoostingSettings(2)),
    ]
    expected = sorted(fit_models(train, fits).trees.collect())
    monkeypatch.setattr(boosting, "BLOCK_CELLS", 0)
    for module, func_name in [(forest, "_split_open_nodes"), (boosting, "_add_level")]:

        def unpersist_and_call(cells, state, original=getattr(module, func_name)):
            cells.table.unpersist(blocking=True)
            return original(cells, state)

        monkeypatch.setattr(module, func_name, unpersist_and_call)
    assert sorted(fit_models(train, fits).trees.collect()) == expected


def test_output_dir_is_outside_checkpoint_dir(spark):
    assert not resolve_output_dir(spark, None, "job").startswith(
        get_checkpoint_dir(spark)
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['doorstep'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([Explainer, to_ensembles, Splitter])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


@pytest.mark.parametrize("setting", ["hdfs:///shared", None])
def test_cluster_requires_configured_checkpoint_dir(setting):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    fake_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": setting}
    )
    if setting:
        assert [get_checkpoint_dir(fake_spark)] == checkpoint_dirs == [setting]
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(fake_spark)
