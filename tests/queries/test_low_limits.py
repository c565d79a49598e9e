"""Check that the execution plans for large and small inputs return the same rows."""

import pytest

from reachpoint.queries import clustering, layouts, proximity, streams
from reachpoint.scale import limits
from tests.support import collect_sorted_rows

LOW_LIMITS = {
    limits.BROADCAST_VALUES: 2048,
    limits.TASK_VALUES: 400,
    limits.COVER_POINTS: 150,
    limits.JOIN_KEY_ROWS: 64,
    limits.TOP_ROWS: 90,
}
QUERIES = [
    clustering.center_local_search,
    clustering.sampled_kcenter_outliers,
    clustering.kmeans_baseline,
    clustering.cluster_labels,
    clustering.direct_clustering_report,
    clustering.weighted_kcenter_outliers,
    layouts.kcenter_objective,
    proximity.ball_weights,
    proximity.radius_join,
    proximity.radius_net,
    streams.stream_coreset,
    streams.stream_kcenter_outliers,
]


@pytest.fixture(scope="module")
def both_results(side_by_side, made_up_tables):
    overrides = {limit.setting: value for limit, value in LOW_LIMITS.items()}
    return [
        side_by_side(QUERIES, made_up_tables.folder, settings)
        for settings in ({}, overrides)
    ]


@pytest.mark.parametrize("query", QUERIES)
def test_low_limits_do_not_change_results(both_results, query):
    # Exclude squared_error: floating-point rounding depends on the summation order across tasks.
    expected, actual = (
        collect_sorted_rows(result(query).drop("squared_error"))
        for result in both_results
    )
    assert actual == expected
