from datetime import date, datetime, timedelta

import pytest

from reachpoint.plans.clustering import run_cluster_labels
from reachpoint.plans.incremental import (
    DailyCoresets,
    LocationWeights,
    SketchArchive,
    IncrementalPopularity,
    iter_calendar_batches,
)
from reachpoint.plans.model import KCenterModel
from reachpoint.plans.popularity import run_popularity_requests
from reachpoint.plans.resumable import ResumableSearch
from reachpoint.plans.tuning import run_clustering_requests, run_k_sweep
from reachpoint.scale.bounded import create_local_dataframe
from reachpoint.sources.stored import load
from tests import brute_force
from tests.support import (
    TRANSACTION_COLUMNS,
    clumps,
    make_point_table,
    collect_sorted_rows,
)

JANUARY, APRIL, JULY = (date(2024, month, 1) for month in (1, 4, 7))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path)


@pytest.fixture
def sales(spark):
    purchases = [("a", 1, JANUARY), ("b", 1, JANUARY), ("a", 1, APRIL), ("a", 2, APRIL)]
    purchases += [("b", 1, JULY), ("c", 3, JULY)]
    rows = [
        (
            "1",
            product,
            None,
            1,
            datetime(day.year, day.month, 1),
            1.0,
            customer,
            "North",
            day,
        )
        for product, customer, day in purchases
    ]
    return create_local_dataframe(spark, rows, TRANSACTION_COLUMNS)


@pytest.mark.parametrize("table", ["pairs", "popularity"])
def test_popularity_merge_resumes_after_failure(
    spark, sales, output, stopped_at, table
):
    def merge():
        batches = iter_calendar_batches(sales, "loaded_on", "quarter")
        return collect_sorted_rows(
            IncrementalPopularity(spark, output).merge_all(batches)
        )

    with stopped_at(table, write=1):
        merge()
    expected = [
        ("a", 2, JANUARY, APRIL),
        ("b", 1, JANUARY, JANUARY),
        ("c", 1, JULY, JULY),
    ]
    assert merge() == merge() == expected
    replayed = IncrementalPopularity(spark, output).merge_all(
        [("delivered once more", sales)]
    )
    assert collect_sorted_rows(replayed) == expected


def test_location_merge_is_order_independent_and_idempotent(spark, output, stopped_at):
    timestamps = [
        datetime(2024, 2, 1),
        datetime(2024, 1, 31, 23, 59),
        None,
        datetime(2024, 1, 1),
    ]
    points = make_point_table(spark, [0.0, -0.0, 0.0, 5.0], logged_at=timestamps)
    batches = list(iter_calendar_batches(points, "logged_at", "month"))
    with stopped_at("locations", write=2):
        LocationWeights(spark, output, dimension=1).merge_all(reversed(batches))
    merged = LocationWeights(spark, output, dimension=1).merge_all(batches * 2)
    assert [name for name, _ in batches][1:] == ["month of 2024-02-01", "undated"]
    assert collect_sorted_rows(merged) == [([0.0], 0, 3), ([5.0], 3, 1)]


def test_late_rows_for_merged_period_are_not_silently_dropped(spark, output):
    points = make_point_table(spark, [1, 2, 1], logged_at=[datetime(2024, 1, 5)] * 3)

    def merge_months(df):
        monthly_batches = iter_calendar_batches(df, "logged_at", "month")
        return LocationWeights(spark, output, dimension=1).merge_all(monthly_batches)

    merge_months(points.where("point_id < 2"))
    with pytest.raises(ValueError, match="with 2 rows.*now has 3 rows"):
        merge_months(points)
    late_batches = [("late rows", points.where("point_id = 2"))]
    merged = LocationWeights(spark, output, dimension=1).merge_all(late_batches)
    assert collect_sorted_rows(merged) == [([1.0], 0, 2), ([2.0], 1, 1)]


def test_partially_merged_batch_rejects_different_rows(
    spark, sales, output, stopped_at
):
    with stopped_at("popularity", write=0):
        IncrementalPopularity(spark, output).merge(
            sales.where("product_id = 'a'"), "monday"
        )
    with pytest.raises(ValueError, match="new name"):
        IncrementalPopularity(spark, output).merge(sales, "monday")


def test_daily_rerun_overwrites_only_its_partition(spark, output, tmp_path):
    timestamps = [datetime(2024, 1, 1) + timedelta(days=i // 3) for i in range(6)]
    points = make_point_table(spark, range(6), logged_at=timestamps)
    DailyCoresets(spark, output, size=2).update(points)
    daily = DailyCoresets(spark, output, size=2)
    daily.update(points.where("point_id = 4"))
    assert collect_sorted_rows(daily.table.read().select("point_id", "weight")) == [
        (0, 2),
        (2, 1),
        (4, 1),
    ]
    assert collect_sorted_rows(daily.merged("month").select("point_id", "weight")) == [
        (0, 3),
        (4, 1),
    ]
    assert len(list(tmp_path.glob("daily/_writes/*/day=2024-01-01"))) == 1


def test_monthly_sketch_merge_is_idempotent(spark, sales, output):
    for batch_name in ("first", "again"):
        SketchArchive(spark, output).merge(sales, batch_name)
    archive = SketchArchive(spark, output)
    yearly = archive.popularity(["year"])
    assert archive.read().count() == 5
    assert collect_sorted_rows(yearly.select("product_id", "estimate")) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]


def test_incomplete_popularity_requests_are_reported(spark, sales, output, tmp_path):
    rows = [(1, 1, "all"), (2, None, "all"), (3, None, None), (4, -1, "all")]
    requests = create_local_dataframe(
        spark, rows, "request_id bigint, h int, country string"
    )
    assert collect_sorted_rows(run_popularity_requests(sales, requests, output)) == [
        (1, 1, "a", 2)
    ]
    incomplete = load(spark, f"{output}/incomplete_requests").select(
        "request_id", "missing"
    )
    assert collect_sorted_rows(incomplete) == [(2, "h"), (3, "h, country")]
    assert list(tmp_path.glob("answers/_writes/*/request_id=1"))


def test_clustering_stores_centers_only_for_valid_requests(spark, output):
    rows = [(1, 1, 0, 2), (2, 0, 0, 2), (3, 1, 0, 2)]
    requests = create_local_dataframe(
        spark, rows, "request_id bigint, k int, z int, num_shards int"
    )
    points = make_point_table(spark, [0, 1, 2])
    run_clustering_requests(points, requests, output)
    centers = load(spark, f"{output}/centers").select("request_id", "point_id")
    assert collect_sorted_rows(centers) == [(1, 0), (3, 0)]
    invalid_report = run_clustering_requests(points, requests.where("k = 0"), output)
    assert collect_sorted_rows(invalid_report) == [(2, "invalid", *[None] * 6)]
    with pytest.raises(ValueError, match="no points"):
        run_clustering_requests(points.limit(0), requests, output)


def test_sweep_rebuilds_reuses_and_validates_coreset(
    spark, output, tmp_path, stopped_at
):
    points = make_point_table(spark, clumps(1, 200))
    with stopped_at("coreset", write=0):
        run_k_sweep(points, 3, 4, 2, output)
    first, second = (
        collect_sorted_rows(run_k_sweep(points, 3, 4, 2, output)) for _ in range(2)
    )
    assert first == second and len(first) == 3
    assert len(list(tmp_path.glob("coreset/_writes/*"))) == 2
    with pytest.raises(ValueError, match="was built for"):
        run_k_sweep(points, 3, 5, 2, output)
    with pytest.raises(ValueError, match="was built for"):
        run_k_sweep(make_point_table(spark, clumps(2, 200)), 3, 4, 2, output)


def test_search_resumes_without_repeating_radius_guesses(
    spark, output, tmp_path, stopped_at
):
    vectors = clumps(2, 200)
    points = make_point_table(spark, vectors)
    expected = brute_force.radius_search(vectors, 2, 20)
    for table, write_id in (("guesses", 1), ("centers", 0)):
        with stopped_at(table, write_id):
            ResumableSearch(points, 2, 20, output).run(guesses_at_once=1)
    search = ResumableSearch(points, 2, 20, output)
    assert collect_sorted_rows(search.guesses.read()) == expected.history[:-1] != []
    n_writes_before = len(list(tmp_path.glob("guesses/_writes/*")))
    assert (
        collect_sorted_rows(search.run())
        == collect_sorted_rows(search.run())
        == expected.history
    )
    assert collect_sorted_rows(search.centers.read().drop("features")) == list(
        enumerate(expected.rows)
    )
    assert len(list(tmp_path.glob("guesses/_writes/*"))) == n_writes_before + 1
    with pytest.raises(ValueError, match="was built for"):
        ResumableSearch(points, 3, 20, output)
    with pytest.raises(ValueError, match="was built for"):
        ResumableSearch(make_point_table(spark, vectors[::-1]), 2, 20, output)


def test_search_handles_single_distinct_vector(spark, output):
    history = ResumableSearch(make_point_table(spark, [3, 3]), 2, 0, output).run()
    assert collect_sorted_rows(history) == [(1, 0.0, 1, 0, True)]


def test_labels_are_partitioned_by_outlier_flag_and_center(spark, output, tmp_path):
    run_cluster_labels(make_point_table(spark, [0, 1, 500, 501, 9000]), 2, 1, 1, output)
    partitions = {
        (path.parent.name, path.name) for path in tmp_path.rglob("center_rank=*")
    }
    assert partitions == {
        ("is_outlier=false", "center_rank=0"),
        ("is_outlier=false", "center_rank=1"),
        ("is_outlier=true", "center_rank=1"),
    }
    assert load(spark, f"{output}/centers").count() == 2


def test_reloaded_model_flags_only_points_beyond_threshold(spark, output):
    KCenterModel.fit(
        make_point_table(spark, [0, 1, 2, 900]), k=1, z=1, num_shards=2
    ).save(output)
    model = KCenterModel.load(spark, output)
    scored = model.score(make_point_table(spark, [2, -2.5])).select(
        "point_id", "is_outlier"
    )
    assert (model.k, model.z, model.num_shards, model.threshold) == (1, 1, 2, 2.0)
    assert collect_sorted_rows(scored) == [(0, False), (1, True)]
    with pytest.raises(ValueError, match="no training points"):
        KCenterModel.fit(make_point_table(spark, []), 1, 0, 1)
