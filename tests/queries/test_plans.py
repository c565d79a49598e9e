"""Verify that query execution plans have the properties required to scale."""

import pytest
from pyspark.sql import GroupedData

from reachpoint.queries import clustering, layouts, popularity, proximity
from reachpoint.scale.groups import GLOBAL_GROUP_KEY
from reachpoint.sources.text import read_points


@pytest.fixture
def plan_of(spark, made_up_tables, capsys):
    def explain(query) -> str:
        query(spark, made_up_tables.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return plan.count(f") {node_name}\n")


def test_popularity_prunes_columns_and_pushes_down_filter(plan_of):
    plan = plan_of(popularity.product_popularity)
    assert (
        "ReadSchema: struct<product_id:string,quantity:int,customer_id:bigint>" in plan
    )
    assert "GreaterThan(quantity,0)" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "query", [popularity.popularity_report, layouts.farthest_points]
)
def test_top_n_queries_avoid_python_udfs_and_global_sort(plan_of, query):
    plan = plan_of(query)
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("query", [layouts.assign_nearest, layouts.uncovered_points])
def test_nearest_center_lookup_avoids_shuffle_for_small_center_sets(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_coreset_shuffles_once_and_prunes_unused_columns(plan_of):
    plan = plan_of(clustering.weighted_coreset)
    assert count_nodes(plan, "Exchange") == 1
    assert "logged_at" not in plan


def test_layout_scoring_uses_single_pass_and_limits_before_shuffle(plan_of):
    plan = plan_of(layouts.kcenter_objective)
    assert count_nodes(plan, "ArrowEvalPython") == 1
    assert "row_number(), 101, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [proximity.radius_join, proximity.ball_weights, proximity.pairwise_distances],
)
def test_distance_queries_use_equi_join(plan_of, query):
    plan = plan_of(query)
    assert "SortMergeJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.fixture
def checkpoints(spark, monkeypatch) -> list:
    """Record the DataFrames checkpointed during a test."""
    recorded, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: recorded.append(checkpoint(df)) or recorded[-1],
    )
    return recorded


def test_read_points_assigns_ids_from_one_checkpoint_without_shuffle(
    spark, tmp_path, checkpoints, capsys
):
    (tmp_path / "points.txt").write_text("1,2\n" * 500)
    read_points(spark, str(tmp_path), dimension=2).explain("formatted")
    plan = capsys.readouterr().out
    assert [df.count() for df in checkpoints if df.count() > 1] == [500]
    assert "rangepartitioning" not in plan and "hashpartitioning" not in plan


def test_popularity_checkpoints_only_pairs_and_rejected_lines(
    spark, made_up_tables, checkpoints
):
    report = popularity.popularity_top_report(spark, made_up_tables.folder).first()
    assert [df.count() for df in checkpoints] == [
        report.n_pairs + report.n_rejected + 1
    ]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (clustering.greedy_cover, "site_points"),
        (clustering.kcenter_outliers_direct, "site_points"),
        (clustering.global_farthest_first, "signal_points"),
    ],
)
def test_full_table_is_not_processed_as_single_group(
    spark, made_up_tables, monkeypatch, query, table
):
    group_sizes = [0]
    original_apply = GroupedData.applyInArrow

    def record_group_size(grouped, *args):
        arrow_table = grouped._df.toArrow()
        group_sizes.append(arrow_table["group"].to_pylist().count(GLOBAL_GROUP_KEY))
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_group_size)
    query(spark, made_up_tables.folder)
    assert max(group_sizes) < len(made_up_tables.points(table).ids) / 2
