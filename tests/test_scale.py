import subprocess
import sys
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    spark_partition_id,
    when,
)

from reachpoint.kernels.cover import smallest_distance
from reachpoint.scale.bounded import collect_if_small, bloom_filter_by_keys
from reachpoint.scale.graph import connected_component_labels
from reachpoint.scale.limits import BROADCAST_VALUES, TASK_VALUES, TOP_ROWS
from reachpoint.scale.lineage import (
    RESULT_SETTING,
    new_result_path,
    materialize,
    get_shared_folder,
)
from reachpoint.scale.ranking import top_rows, with_position
from reachpoint.scale.selection import DescendingValues
from reachpoint.scale.skew import lookup_join, salt_hot_keys
from tests.support import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: a third with a null key, the rest spread over 100 distinct keys."""
    key = when(col("id") % 3 > 0, col("id") % 100)
    return spark.range(3000, numPartitions=7).select(key.alias("key"), "id")


def test_positions_are_consecutive_across_partitions(configure, skewed):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranked_df = with_position(skewed, [desc("id")], "place", by=["key"])
    hot_key_rows = collect_sorted_rows(
        ranked_df.where("key IS NULL").select("place", "id")
    )
    assert hot_key_rows == list(enumerate(range(2997, -1, -3), start=1))
    assert ranked_df.where("place = 1").count() == 101


@pytest.mark.parametrize("by", [[], ["key"]])
def test_top_rows_match_above_and_below_size_threshold(configure, skewed, by):
    expected = collect_sorted_rows(top_rows(skewed, [desc("id")], 25, "place", by))
    configure(TOP_ROWS.setting, 2)
    assert (
        collect_sorted_rows(top_rows(skewed, [desc("id")], 25, "place", by)) == expected
    )


@pytest.mark.parametrize("broadcast_values", [2**18, 1])
def test_salting_bounds_group_size_and_preserves_join_pairs(
    configure, skewed, broadcast_values
):
    configure(BROADCAST_VALUES.setting, broadcast_values)
    df = skewed.select(coalesce("key", -1 - col("id") % 2).alias("key"), "id")
    left_df, right_df, join_keys = salt_hot_keys(
        df, df.toDF("key", "other"), ["key"], limit=100
    )
    for salted_df in (left_df, right_df):
        assert (
            salted_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 150
        )
    pair_counts = (
        left_df.join(right_df, join_keys)
        .agg(count("*"), count_distinct("id", "other"))
        .first()
    )
    assert tuple(pair_counts) == (2 * 500**2 + 100 * 20**2,) * 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_distributes_hot_key_and_preserves_rows(
    spark, configure, skewed, how
):
    configure(BROADCAST_VALUES.setting, 10)
    configure(TASK_VALUES.setting, 3200)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = skewed.fillna({"key": 4 if how != "left_anti" else 5})
    lookup_df = spark.range(0, 100, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 700
    )


def test_left_lookup_join_distributes_null_keys(spark, configure, skewed):
    configure(BROADCAST_VALUES.setting, 10)
    configure(TASK_VALUES.setting, 3200)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lookup_df = skewed.groupBy("key").agg(F.min("id").alias("value"))
    joined_df = lookup_join(skewed, lookup_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left")
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 700
    )


def test_collect_if_small_returns_all_rows_or_none(spark, configure):
    configure(BROADCAST_VALUES.setting, 10)
    assert collect_if_small(spark.range(5), values_per_row=2).num_rows == 5
    assert collect_if_small(spark.range(6), values_per_row=2) is None


def test_selection_is_exact_for_ties_zeros_and_adjacent_doubles(spark):
    adjacent_doubles = 1 + np.arange(300) * np.finfo(float).eps
    samples = np.random.default_rng(0).lognormal(0, 4, 5000)
    values = np.concatenate(
        [samples, adjacent_doubles, [1.01] * 2000, [0.0] * 5, [1e300, 5e-324, np.inf]]
    )
    ordered = DescendingValues(spark.createDataFrame(pa.table({"x": values})), "x")
    positions = [1, 2, *range(3, len(values), 211), len(values) - 5, len(values)]
    assert len(ordered) == len(values)
    assert ordered.at(positions) == {
        position: np.sort(values)[-position] for position in positions
    }


def test_grouped_selection_avoids_single_task_histogram_merge(spark, monkeypatch):
    grouping_keys = []
    group_by = type(spark.range(0)).groupBy
    monkeypatch.setattr(
        type(spark.range(0)),
        "groupBy",
        lambda df, *cols: grouping_keys.append(cols) or group_by(df, *cols),
    )
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'a', 'b') AS name", "double(id) AS x"
    )
    estimates = DescendingValues(df, "x", by="name").near(
        [("a", 101), ("b", 1)], error=0.0005
    )
    assert (
        abs(estimates["a", 101] - 29_697) <= 3 * 5 and estimates["b", 1] >= 29_999 - 15
    )
    assert set(grouping_keys) == {("group", "bucket")}


def test_bloom_filter_prunes_history_without_shuffling_it(spark, capsys):
    history_df = spark.range(100_000).withColumn("payload", col("id") + 1)
    filtered_df = bloom_filter_by_keys(history_df, spark.range(0, 200_000, 100), ["id"])
    filtered_df.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    assert len(shuffles) == 1 and "(id#" not in shuffles[0]
    assert (
        filtered_df.where("id % 100 = 0").count() == 1000 and filtered_df.count() < 1100
    )


def test_connected_components_use_min_node_label_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    edges_df = (
        spark.range(200)
        .where("id != 120")
        .selectExpr("id AS a", "id + 1 AS b")
        .repartition(8)
    )
    assert collect_sorted_rows(connected_component_labels(edges_df)) == [
        (n, 121 * (n > 120)) for n in range(201)
    ]


def test_size_estimates_stay_bounded_across_iterations(spark):
    df = spark.range(1000).withMetadata("id", {"kept": True})
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**1024
    assert df.count() == 1000 and df.schema["id"].metadata == {"kept": True}


def test_result_path_is_outside_checkpoint_dir(spark, configure):
    assert not new_result_path(spark, "job").startswith(
        get_shared_folder(spark).removeprefix("file:")
    )
    configure(RESULT_SETTING, "hdfs:///results")
    assert new_result_path(spark, "job").startswith("hdfs:///results/job-")


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        partial(smallest_distance, np.array([[0.0], [3.0]]))
    )
    script = "import pickle, sys; sys.modules['reachpoint'] = None; "
    script += "print(pickle.load(sys.stdin.buffer)())"
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path
    )
    assert float(output) == 3.0


class FakeClusterContext:
    """Stub for a cluster SparkContext, since tests cannot start a real cluster."""

    master, folder = "yarn", None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_cluster_requires_checkpoint_dir():
    settings = {"spark.checkpoint.dir": "hdfs:///shared"}
    configured_session = SimpleNamespace(
        sparkContext=FakeClusterContext(), conf=settings
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=FakeClusterContext(), conf={}))
