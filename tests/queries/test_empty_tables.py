"""Check that iterative and streaming queries handle empty input or raise a descriptive error."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reachpoint.queries import clustering, loading, popularity, proximity, streams

SETTINGS_TABLES = ("center_layouts", "popularity_requests", "clustering_requests")


@pytest.fixture(scope="module")
def empty(made_up_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(made_up_tables.folder).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem in SETTINGS_TABLES else table[:0], data_dir / path.name
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        loading.read_points,
        popularity.popularity_top_report,
        popularity.greedy_product_reach,
        popularity.popularity_incremental_merge,
        proximity.approx_radius_join,
        proximity.radius_components,
        proximity.radius_net,
        clustering.direct_clustering_report,
        clustering.resumable_radius_search,
        clustering.solver_comparison,
        clustering.demand_centers,
        clustering.stored_coreset_k_sweep,
        clustering.cluster_labels,
        clustering.location_weights_merge,
        clustering.merged_daily_coresets,
        clustering.sampled_kcenter_outliers,
        clustering.center_local_search,
        clustering.kmeans_baseline,
        streams.stream_kcenter_outliers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        proximity.nearest_site,
        clustering.coreset_clustering_report,
        clustering.clustering_request_batch,
        clustering.kcenter_holdout_scoring,
    ],
)
def test_empty_input_raises_when_result_is_undefined(spark, empty, query):
    with pytest.raises(ValueError, match=r"\bno (points|training points|centers)"):
        query(spark, empty)


def test_country_summary_includes_total_row_for_empty_input(spark, empty):
    assert tuple(popularity.country_input_summary(spark, empty).first()) == (
        "all",
        "all",
        *[0] * 5,
    )
