import numpy as np
import pytest

from reachpoint.llm import drop_near_duplicates, queries, simhash_groups
from reachpoint.llm.simhash import _build_grid_masks, group_fingerprints
from reachpoint.scale.limits import BROADCAST_VALUES, JOIN_KEY_ROWS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    generate_words,
    simhash,
    table,
)
from tests.support import collect_sorted_rows


def test_query_matches_brute_force_on_corpus(spark, corpus):
    ids, texts = zip(
        *corpus.sql("SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    )
    fingerprints = list(map(simhash, texts))
    expected = list(
        zip(
            ids,
            (f"{bits:016x}" for bits in fingerprints),
            connected_components(ids, fingerprints, 4),
        )
    )
    assert collect_sorted_rows(queries.simhash_dedup(spark, corpus.folder)) == expected
    assert len({row[2] for row in expected}) < len(set(fingerprints)) < len(ids)


def test_edge_case_texts_and_duplicate_rows(spark):
    long_doc = generate_words(1, 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c",
        "a  b\nc d",
        "x " * 9,
        " ".join(long_doc),
        " ".join(long_doc[9:]),
    ]
    rows = [*enumerate(texts), (3, "one")]
    ids = [id_ for id_, _ in rows]
    fingerprints = [simhash(text) for _, text in rows]
    actual = collect_sorted_rows(
        simhash_groups(documents(spark, [(None, "one"), *rows]))
    )
    unsigned = [(id_, bits % 2**64, group_id) for id_, bits, group_id in actual]
    assert unsigned == [
        (None, fingerprints[3], 3),
        *sorted(zip(ids, fingerprints, connected_components(ids, fingerprints, 4))),
    ]
    assert [group_id for *_, group_id in actual[1:4] + actual[-2:]] == [0, 0, 0, 10, 10]


@pytest.mark.parametrize("distance", [1, 4])
def test_transitive_matches_and_skewed_cells_match_brute_force(
    spark, configure, distance
):
    configure(JOIN_KEY_ROWS.setting, 20)
    configure(BROADCAST_VALUES.setting, 10)
    rng = np.random.default_rng(distance)

    def make_random_mask(n_bits, top_bits=64):
        return sum(
            1 << int(bit) for bit in 63 - rng.choice(top_bits, n_bits, replace=False)
        )

    chain = np.bitwise_xor.accumulate(
        np.array(
            [make_random_mask(distance + (n % 40 == 0)) for n in range(300)], np.uint64
        )
    )
    dense_cluster = np.array(
        [make_random_mask(rng.integers(9), top_bits=24) for _ in range(500)], np.uint64
    )
    fingerprints = np.append(chain, dense_cluster)
    ids = rng.permutation(800).tolist()
    signed = fingerprints.view(np.int64).tolist()
    input_df = table(spark, zip(ids, signed), "doc_id long, fingerprint long")
    result_df = group_fingerprints(input_df, distance)
    assert collect_sorted_rows(result_df) == sorted(
        zip(ids, signed, connected_components(ids, fingerprints, distance))
    )


@pytest.mark.parametrize("n_points", [0, 10**8, 10**11])
@pytest.mark.parametrize("distance", [0, 3, 4, 31])
def test_close_points_share_a_cell_at_any_corpus_size(n_points, distance):
    grid_masks = _build_grid_masks(n_points, distance)
    rng = np.random.default_rng(0)
    for _ in range(300):
        diff_bits = sum(
            3 << 2 * int(axis) for axis in rng.choice(32, distance, replace=False)
        )
        assert any(mask & diff_bits == 0 for mask in grid_masks)


def test_keeps_one_document_per_group(spark):
    text = " ".join(generate_words(2, 3000))
    other_text = " ".join(generate_words(3, 3000))
    rows = [
        (5, text),
        (2, f"{text} more"),
        *[(7, other_text)] * 2,
        (8, None),
        (9, ""),
        (None, text),
    ]
    docs = documents(spark, rows).select("text", "first", "doc_id", "node")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "node")) == [
        (id_, "extra") for id_ in (None, 2, 7, 8)
    ]


def test_texts_sharing_an_id_are_kept_or_dropped_together(spark):
    first, second, third = (" ".join(generate_words(seed, 50)) for seed in range(3))
    rows = [(1, first), (2, second), (3, first), (3, second), (4, first), (4, third)]
    deduped_df = drop_near_duplicates(documents(spark, rows)).select("doc_id", "text")
    assert collect_sorted_rows(deduped_df) == sorted(row for row in rows if row[0] != 3)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
