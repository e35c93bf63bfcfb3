"""Tests for optimisations that avoid per-order work in a modelling run."""

import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from doorstep import session
from doorstep.models import cells, lookup
from doorstep.models.growth import walk_small_tree
from doorstep.operators.frames import spread
from doorstep.sources.csv_files import write_csv


def test_merge_lookups_combines_small_trees_and_preserves_predictions():
    rng = np.random.default_rng(0)
    codes = list(rng.integers(0, 9, (3, 500), np.uint8))

    def build_tree(n_splits):
        node_ids = np.arange(2 * n_splits + 1)
        thresholds = enumerate(rng.integers(1, 9, n_splits).tolist())
        splits = {
            node: (node % 3, bytes(threshold).ljust(9, b"\1"))
            for node, threshold in thresholds
        }
        values = rng.integers(-99, 99, len(node_ids)).astype(float)
        return lookup.Lookup(
            np.where(node_ids < n_splits, 2 * node_ids + 1, node_ids), splits, values
        )

    trees = [*map(build_tree, [0, 3, 3, 3, 3, 0, 63, 7, 3])]
    outcome = lookup.outcomes(codes)
    merged = lookup.merge_lookups(trees)
    assert len(merged) == 3
    actual, expected = (
        sum(tree(codes, outcome) for tree in ensemble) for ensemble in (merged, trees)
    )
    assert actual.tolist() == expected.tolist()


def test_tree_traversal_skips_empty_branches():
    directions = {0: [1, 1], 1: [0, 1], 2: [0, 0]}
    visited = []

    def goes_right(node):
        visited.append(node)
        return np.array(directions[node], np.uint8)

    assert walk_small_tree({0: (1, 2), 1: (3, 4), 2: (5, 6)}, goes_right).tolist() == [
        5,
        5,
    ]
    assert visited == [0, 2]


def test_bins_packed_into_multiple_words_round_trip(spark):
    bin_counts = {f"bin_{feature}": 1000 for feature in range(8)}
    bin_exprs = [
        f"int((id % 50 * 131 + {i} * 999) % 1000) AS {name}"
        for i, name in enumerate(bin_counts)
    ]
    df = spark.range(100).selectExpr(*bin_exprs, "-1 AS fold", "1 AS label")
    expected_df = df.selectExpr(
        *bin_counts, f"xxhash64({', '.join(bin_counts)}, fold)"
    ).distinct()
    with cells.cached_cells(df, bin_counts, "label") as cached:
        block = cells.Block.unpack(
            (row.cells for row in cached.table.collect()), cached.record
        )
    assert sorted(zip(*block.bins.tolist(), block.hash.tolist())) == sorted(
        expected_df.collect()
    )
    assert block.n.tolist() == [2] * 50


def test_input_with_one_file_per_core_is_not_repartitioned(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(n_cores * 150_000, numPartitions=n_cores).selectExpr(
        "xxhash64(id) AS x"
    )
    df.write.parquet(str(tmp_path / "rows"))
    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    assert spread(stored_df) is stored_df


def test_unsorted_writes_skips_sort_for_few_partitions(spark, tmp_path):
    df = spark.range(10).selectExpr("id", "id % 2 AS side")
    explain_sql = "EXPLAIN INSERT INTO sides SELECT id, id % 2 FROM range(10)"
    with session.unsorted_writes(spark):
        write_csv(df, str(tmp_path / "sides"), ["side"])
        spark.sql(
            "CREATE OR REPLACE TEMPORARY VIEW sides (id bigint, side bigint) USING csv"
            f" OPTIONS (path '{tmp_path / 'sides'}', header true)"
        )
        assert sorted(spark.table("sides").collect()) == df.collect()
        assert "Sort [" not in spark.sql(explain_sql).first().plan
    assert "Sort [" in spark.sql(explain_sql).first().plan
    spark.catalog.dropTempView("sides")


def test_lookups_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['doorstep'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps([lookup.Lookup, lookup.outcomes])
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
