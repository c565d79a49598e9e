import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, repeat, when

from reachpoint.llm import SourceMix, queries
from reachpoint.scale.limits import BROADCAST_VALUES
from tests.llm.support import EDGE_CASE_TEXTS, table, split_words
from tests.support import collect_sorted_rows

COLUMNS = "doc_id bigint, text string, source string"


def reference_targets(sizes, weight_cycle=(5, 2, 1), max_copies=3):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {
        name: weight_cycle[n % len(weight_cycle)] for n, name in enumerate(names)
    }
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            name
            for name, weight in weights.items()
            if scale * weight > max_copies * sizes[name]
        ]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = max_copies * sizes[name]
            del weights[name]


def assert_allocation_matches_targets(allocation_df, rows):
    sizes = Counter()
    allocated = Counter()
    max_doc_size = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    actual = allocation_df.collect()
    assert Counter((row.doc_id, row.size, row.source) for row in actual) == Counter(
        (id_, len(split_words(text)), source) for id_, text, source in rows
    )
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        allocated[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    assert all(
        abs(allocated[name] - target) <= max_doc_size[name] / 2
        for name, target in targets.items()
    )


def test_query_meets_every_target_within_half_a_document(spark, corpus):
    rows = corpus.sql("SELECT doc_id, text, source FROM documents").fetchall()
    assert_allocation_matches_targets(queries.source_mix(spark, corpus.folder), rows)


def test_capped_skewed_empty_and_null_sources_across_query_plans(spark, configure):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "é", "￿", "🦉", None], [60, 1, 9, 9, 3, 9], k=6000
    )
    rows = [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]
    rows += [(-n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    rows += [
        (-9, None, "no words"),
        (None, "w", ""),
        (-10, "w", "hot"),
        (-10, "w", "hot"),
    ]
    docs = table(spark, rows, COLUMNS)
    allocation_df = queries.build_weighted_mix(docs).allocation()
    assert_allocation_matches_targets(allocation_df, rows)

    configure(BROADCAST_VALUES.setting, 1)
    mixed_df = queries.build_weighted_mix(docs.repartition(5)).documents()
    expected_counts_df = (
        allocation_df.groupBy("doc_id").agg(F.sum("copies").alias("n")).where("n > 0")
    )
    assert mixed_df.columns == docs.columns
    actual_counts_df = mixed_df.where("size = 'extra'").groupBy("doc_id").count()
    assert collect_sorted_rows(actual_counts_df) == collect_sorted_rows(
        expected_counts_df
    )


def test_sampling_probability_depends_on_document_length(spark):
    docs = spark.range(40_000).select(
        col("id").alias("doc_id"),
        repeat(lit("w "), lit([1, 4, 16, 16])[col("id") % 4]).alias("text"),
        when(col("id") % 4 < 3, "wanted").otherwise("unweighted").alias("source"),
    )
    weights = table(
        spark, [("wanted", 1.0), ("unweighted", None)], "source string, weight double"
    )
    mix = SourceMix(docs, weights, budget=0.8 * (1 + 2 + 4) / 37, long_words=1)
    rates_df = mix.allocation().groupBy("source", "size").agg(avg("copies"))
    assert [row[2] for row in collect_sorted_rows(rates_df)] == pytest.approx(
        [0, 0.8, 0.4, 0.2], abs=0.02
    )


def test_plan_has_no_python_udfs_and_handles_empty_input(spark, capsys):
    mixed_df = queries.build_weighted_mix(table(spark, [], COLUMNS)).documents()
    mixed_df.explain(extended=True)
    plan = capsys.readouterr().out
    assert mixed_df.isEmpty() and "Python" not in plan and "Arrow" not in plan
