"""Check that every query expressible in SQL exactly matches its reference SQL result."""

import pytest

from reachpoint.queries import (
    clustering,
    clustering_sql,
    layouts,
    layouts_sql,
    loading,
    loading_sql,
    popularity,
    popularity_sql,
    proximity,
    proximity_sql,
    streams,
    streams_sql,
)
from tests.support import collect_sorted_rows

QUERIES_AND_SQL = [
    (loading.read_transactions, loading_sql.READ_TRANSACTIONS),
    (loading.read_points, loading_sql.READ_POINTS),
    (loading.parse_vector, loading_sql.PARSE_VECTOR),
    (loading.rejected_input_lines, loading_sql.REJECTED_INPUT_LINES),
    (loading.point_validation_report, loading_sql.POINT_VALIDATION_REPORT),
    (popularity.popularity_top_report, popularity_sql.POPULARITY_TOP_REPORT),
    (popularity.popularity_country_listing, popularity_sql.POPULARITY_COUNTRY_LISTING),
    (popularity.popularity_request_batch, popularity_sql.POPULARITY_REQUEST_BATCH),
    (popularity.row_count, popularity_sql.ROW_COUNT),
    (popularity.filter_purchases, popularity_sql.FILTER_PURCHASES),
    (popularity.filter_country, popularity_sql.FILTER_COUNTRY),
    (popularity.product_customer_pairs, popularity_sql.PRODUCT_CUSTOMER_PAIRS),
    (popularity.pair_count, popularity_sql.PAIR_COUNT),
    (popularity.product_popularity, popularity_sql.PRODUCT_POPULARITY),
    (popularity.sorted_popularity, popularity_sql.SORTED_POPULARITY),
    (popularity.popularity_report, popularity_sql.POPULARITY_REPORT),
    (popularity.top_products, popularity_sql.TOP_PRODUCTS),
    (popularity.popularity_by_country, popularity_sql.POPULARITY_BY_COUNTRY),
    (popularity.country_input_summary, popularity_sql.COUNTRY_INPUT_SUMMARY),
    (popularity.popularity_net_of_returns, popularity_sql.POPULARITY_NET_OF_RETURNS),
    (popularity.monthly_top_products, popularity_sql.MONTHLY_TOP_PRODUCTS),
    (popularity.rolling_popularity, popularity_sql.ROLLING_POPULARITY),
    (popularity.cumulative_popularity, popularity_sql.CUMULATIVE_POPULARITY),
    (popularity.leader_shared_buyers, popularity_sql.LEADER_SHARED_BUYERS),
    (popularity.warehouse_top_products, popularity_sql.WAREHOUSE_TOP_PRODUCTS),
    (
        popularity.popularity_incremental_merge,
        popularity_sql.POPULARITY_INCREMENTAL_MERGE,
    ),
    (proximity.euclidean, proximity_sql.DISTANCE_FROM_FIRST_READING),
    (proximity.pairwise_distances, proximity_sql.PAIRWISE_DISTANCES),
    (proximity.radius_join, proximity_sql.RADIUS_JOIN),
    (proximity.ball_weights, proximity_sql.BALL_WEIGHTS),
    (proximity.heaviest_ball, proximity_sql.HEAVIEST_BALL),
    (proximity.uncovered_weight, proximity_sql.UNCOVERED_WEIGHT),
    (proximity.nearest_site, proximity_sql.NEAREST_SITE),
    (proximity.isolated_points, proximity_sql.ISOLATED_POINTS),
    (layouts.assign_nearest, layouts_sql.ASSIGN_NEAREST),
    (layouts.uncovered_points, layouts_sql.UNCOVERED_POINTS),
    (layouts.farthest_points, layouts_sql.FARTHEST_POINTS),
    (layouts.center_weights, layouts_sql.CENTER_WEIGHTS),
    (layouts.kcenter_objective, layouts_sql.KCENTER_OBJECTIVE),
    (layouts.outlier_budget_curve, layouts_sql.OUTLIER_BUDGET_CURVE),
    (layouts.layout_reassignment, layouts_sql.LAYOUT_REASSIGNMENT),
    (layouts.center_removal_impact, layouts_sql.CENTER_REMOVAL_IMPACT),
    (clustering.initial_radius, clustering_sql.INITIAL_RADIUS),
    (clustering.location_weights_merge, clustering_sql.LOCATION_WEIGHTS),
    (streams.stream_ingest_transactions, streams_sql.LINES_PER_FILE),
    (streams.stream_product_popularity, streams_sql.ALL_TIME_POPULARITY),
    (streams.stream_daily_popularity, streams_sql.DAILY_POPULARITY),
    (streams.stream_country_leaders, streams_sql.COUNTRY_LEADERS),
    (streams.stream_center_load, streams_sql.CENTER_LOAD),
    (streams.stream_outlier_alerts, streams_sql.OUTLIER_ALERTS),
    (streams.stream_kcenter_objective, streams_sql.WEEKLY_OBJECTIVE),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[query.__name__ for query, _ in QUERIES_AND_SQL],
)
def test_query_matches_reference_sql(result, tables, query, sql):
    actual = result(query).toArrow()
    expected = tables.sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
