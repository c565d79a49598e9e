"""Verify that results are unchanged when tasks fail mid-execution and are retried."""

import pyarrow as pa
from pyspark import TaskContext

from reachpoint.operators.kcenter import kcenter_outliers
from reachpoint.plans.ingest import load_points
from reachpoint.scale.limits import TASK_VALUES
from tests.support import (
    clumps,
    create_raw_lines_df,
    make_point_table,
    collect_sorted_rows,
)


def inject_task_failures(df):
    """Pass rows through, failing every fourth task's first attempt after it emits its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 4 == 0
        ):
            raise pa.ArrowIOError("this task is lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_load_points_assigns_ids_exactly_once_with_task_retries(spark, tmp_path):
    lines_df = create_raw_lines_df(
        spark, a=[f"{n},0" for n in range(200)], b=["x", "200,0"]
    )
    points_df = load_points(inject_task_failures(lines_df), str(tmp_path), dimension=2)
    assert collect_sorted_rows(points_df.select("point_id", "features")) == [
        (n, [n, 0]) for n in range(201)
    ]


def test_iterative_solver_returns_same_centers_with_task_retries(spark, configure):
    points_df = make_point_table(spark, clumps(7, 900))
    expected = collect_sorted_rows(kcenter_outliers(points_df, k=2, z=3, num_shards=2))
    configure(TASK_VALUES.setting, 400)
    assert (
        collect_sorted_rows(
            kcenter_outliers(inject_task_failures(points_df), k=2, z=3, num_shards=2)
        )
        == expected
    )
