import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from reachpoint.llm import fit_toxicity, queries
from reachpoint.llm.label_model import LabelModel
from reachpoint.llm.voters import Terms, Voter
from reachpoint.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, table
from tests.support import collect_sorted_rows

# Synthetic toxic words from a fictional language.
FAKE_TOXIC_WORDS = [f"zorb{suffix}" for suffix in ("a", "ik", "ulo", "ensk")] + [
    "quux",
    "blörg",
]


def make_synthetic_corpus(toxic_words):
    """Generate (id, text) rows, inserting a few toxic words into every eighth document."""
    rng, rows = random.Random(0), []
    for id_ in range(1200):
        words = generate_words(id_, rng.randint(5, 200))
        for _ in range(rng.randint(1, 4) if id_ % 8 == 0 else 0):
            words.insert(
                rng.randrange(len(words)), f"“{rng.choice(toxic_words).title()}!”"
            )
        rows.append((id_, " ".join(words)))
    return rows


def make_label_table(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


def test_label_model_learns_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.6, 0.7, 0.5, 0.5], [0.02, 0.05, 0.01, 0.03, 0.3]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.full(6, 0.7)
    )

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05


def test_word_matching_multiple_stems_counts_once():
    stems = ("zorb*", "zorbu*", "zorbul*", "zorbulo")
    voters = [
        Voter("any", stems),
        Voter("many", stems, dense=True),
        Voter("other", ("quux",)),
    ]
    texts = pa.array(
        ["a zorbulo", "Zorba, zorbulo!", "zorba zorba" + " a" * 999, "quux", None]
    )
    votes = Terms(texts).votes(voters)
    assert votes.T.tolist() == [[1, 1, 1, 0, 0], [0, 1, 0, 0, 0], [0, 0, 0, 1, 0]]


def test_distinct_words_sharing_a_stem_outweigh_repeated_word():
    texts = pa.array(
        ["zorba " * 9, "zorba zorbik", " ".join(FAKE_TOXIC_WORDS), "zorba", None]
    )
    rows = pa.Table.from_batches(
        Terms(texts).tally(np.array([0, 1, 1, 0, 0.0]))
    ).to_pylist()
    stem_stats = [tuple(row.values())[1:] for row in rows if row["term"] == "zorb*"]
    assert stem_stats == [(False, 4, 4, 2), (True, 3, 1 + 2 + 3, 2 + 3)]
    assert not any(map(len, Terms(pa.array([None, " "])).tally(np.ones(2))))


def test_query_is_accurate_on_held_out_labels(spark, corpus):
    labels = dict(corpus.sql("SELECT doc_id, toxic FROM labels").fetchall())
    actual = collect_sorted_rows(queries.toxicity_scores(spark, corpus.folder))
    ids = corpus.sql("SELECT doc_id FROM documents ORDER BY 1").fetchall()
    assert [row[:1] for row in actual] == ids
    for id_, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(id_).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    y_true, y_pred = np.array(
        [(labels[r[0]], r[3]) for r in actual if r[1] and r[0] in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.75


def test_more_labels_cover_languages_without_a_builtin_lexicon(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    y_true, y_pred = np.array(labeled_df.select("toxic", "predicted").collect()).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.92


def test_unknown_slang_is_learned_from_training_labels_only(spark):
    docs = documents(spark, make_synthetic_corpus(FAKE_TOXIC_WORDS))
    labels = make_label_table(spark, [(id_, int(id_ % 8 == 0)) for id_ in range(800)])
    model = queries.fit_holdout_toxicity_model(docs, labels)
    flagged_df = (
        model.score(docs).where("score >= 0.3 AND doc_id >= 800").select("doc_id")
    )
    assert collect_sorted_rows(flagged_df) == [(id_,) for id_ in range(800, 1200, 8)]

    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_labels = labels.withColumn(
        "toxic", when(held_out, 1 - labels.toxic).otherwise(labels.toxic)
    )
    assert queries.fit_holdout_toxicity_model(
        docs.repartition(5), flipped_labels
    ).weights == pytest.approx(model.weights)


def test_voters_alone_filter_toxic_documents_and_keep_edge_cases(spark):
    rows = make_synthetic_corpus(["idiot", "moron", "scum", "loser", "bullshit"])
    edge_case_rows = [
        (None, "no id"),
        (-1, " ".join(generate_words(0, 300_000))),
        *enumerate(EDGE_CASE_TEXTS, 2001),
    ] * 2
    long_toxic_row = (-8, " ".join([*generate_words(0, 300_000), "idiot", "scum"]))
    docs = documents(spark, [*rows, *edge_case_rows, long_toxic_row])
    unusable_labels = make_label_table(spark, [(None, 1), (1, None), (9999, 1)])
    model = fit_toxicity(docs, unusable_labels, sample_size=500)
    filtered_df = model.keep_clean(docs, 0.3)
    assert filtered_df.columns == docs.columns
    expected_df = docs.where("doc_id IS NULL OR doc_id % 8 != 0")
    assert collect_sorted_rows(filtered_df.drop("text")) == collect_sorted_rows(
        expected_df.drop("text")
    )


def test_model_fit_on_empty_table_gives_low_scores(spark):
    model = fit_toxicity(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "hello")])).first().score < 0.1
