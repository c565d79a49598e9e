import math

import numpy as np
import pyarrow as pa
import pytest

from reachpoint.llm import (
    VectorIndex,
    approximate_top_k,
    exact_top_k,
    measured_recall,
    quantize,
    queries,
    vector_scan,
)
from reachpoint.llm.exact_search import _branch_and_bound
from reachpoint.llm.queries_sql import TOP_QUANTIZED_INNER_PRODUCTS
from reachpoint.scale.lineage import materialize
from tests.llm.support import top_k, make_vector_tables
from tests.support import collect_sorted_rows

INVALID_VECTOR_ROWS = [
    (900, None),
    (903, [1, None]),
    (906, [math.nan]),
    (909, [1, -math.inf]),
    (None, [9, 9]),
]


def make_skewed_vectors(n, dimension):
    """Generate clustered vectors with varying norms, about a third of them identical."""
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(12, dimension))[rng.integers(12, size=n)]
    vectors = (vectors + rng.normal(0, 0.6, (n, dimension))) * rng.uniform(
        0.5, 2, (n, 1)
    )
    vectors[rng.random(n) < 1 / 3] = vectors[0]
    return list(enumerate(vectors.astype(np.float32).tolist()))


def test_exact_query_matches_reference_sql(spark, corpus):
    expected = sorted(corpus.sql(TOP_QUANTIZED_INNER_PRODUCTS).fetchall())
    assert collect_sorted_rows(queries.exact_search(spark, corpus.folder)) == expected


def test_exact_search_across_tiles_handles_ties_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_scan, "_TILE_VALUES", 64 * 50)
    rows = [
        *make_skewed_vectors(600, 19),
        (602, [0.0] * 19),
        (609, []),
        (616, [3.0]),
        (623, [1.0] * 30),
    ]
    result_df = exact_top_k(
        *make_vector_tables(spark, rows + rows[:9] + INVALID_VECTOR_ROWS, every=7), k=4
    )
    assert collect_sorted_rows(result_df) == top_k(rows, 7, 4)


def test_integer_scores_are_exact_beyond_double_precision_and_saturate(spark):
    rows = [
        (0, [2**30, 1]),
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**40, 0]),
        (4, [-(2**40), 0]),
    ]
    result_df = exact_top_k(
        *make_vector_tables(spark, rows, every=9, element="bigint"), k=9
    )
    expected_scores = [(3, 2**63 - 1), (2, 2**60 + 2), (1, 2**60 + 1), (4, 1 - 2**63)]
    assert [row[2:] for row in collect_sorted_rows(result_df)] == expected_scores


def test_quantize_floors_values_and_maps_invalid_components_to_null(spark):
    rows = [(1, [0.5, -0.001, 3e38, None, math.nan, math.inf]), (2, None)]
    vectors_df = make_vector_tables(spark, rows, every=1)[1]
    assert collect_sorted_rows(
        quantize(vectors_df, 256).select("vec_id", "embedding")
    ) == [
        (1, [128, -1, 2**63 - 1, None, None, None]),
        (2, None),
    ]


def test_bounds_prune_most_pairs_before_exact_scoring(monkeypatch):
    scored_counts = []
    original_admit = vector_scan.TileSearch._admit
    monkeypatch.setattr(
        vector_scan.TileSearch,
        "_admit",
        lambda *args: (scored_counts.append(len(args[1])), original_admit(*args)),
    )
    vectors = np.random.default_rng(0).normal(size=(5000, 64))
    rows = pa.table({"id": np.arange(5000), "embedding": vectors.tolist()})
    actual = _branch_and_bound(rows[:50], rows, dimension=64, k=5)
    expected = np.argsort(np.eye(50, 5000) * 1e9 - vectors[:50] @ vectors.T)[:, :5]
    assert actual["vec_id"].tolist() == expected.ravel().tolist()
    assert sum(scored_counts) < 0.03 * 50 * 5000


def test_approximate_query_meets_recall_target_with_exact_scores(spark, corpus):
    rows = corpus.sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    ranking = top_k(rows, 20, len(rows))
    actual = collect_sorted_rows(queries.approximate_search(spark, corpus.folder))
    true_rank = {(query, id_, score): rank for query, rank, id_, score in ranking}
    ranks = np.array([true_rank[query, id_, score] for query, _, id_, score in actual])
    assert [row[:2] for row in actual] == [row[:2] for row in ranking if row[1] <= 20]
    assert (np.diff(ranks.reshape(-1, 20)) > 0).all()
    assert (ranks <= 20).mean() >= 0.93


def test_recall_drops_with_fewer_probes_or_lower_caution(spark):
    queries_df, vectors_df = make_vector_tables(
        spark, make_skewed_vectors(3000, 48), every=11
    )
    index = VectorIndex(vectors_df, sample_values=48 * 500)
    exact_df = materialize(exact_top_k(queries_df, vectors_df, 10))
    probes = index.probes_for(0.97, k=10)
    recall = measured_recall(index.search(queries_df, 10, probes), exact_df)
    assert probes < 27 and recall >= 0.93
    assert measured_recall(index.search(queries_df, 10, probes=1), exact_df) < recall
    assert (
        measured_recall(index.search(queries_df, 10, probes, caution=0.01), exact_df)
        < recall
    )


def test_approximate_search_on_small_input_returns_all_valid_candidates(spark):
    rows = [*make_skewed_vectors(20, 5), (21, [2.0**100]), (22, [1.0] * 7)]
    ignored_rows = [*rows[:2], *INVALID_VECTOR_ROWS, (30, [0.0] * 5), (33, [])]
    result_df = approximate_top_k(
        *make_vector_tables(spark, rows + ignored_rows, 3), k=30
    )
    assert collect_sorted_rows(result_df) == top_k(rows, 3, 30)


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, search, rows):
    result_df = search(*make_vector_tables(spark, rows, 1), k=3)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )
