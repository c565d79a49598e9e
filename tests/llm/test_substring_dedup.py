import random

import pytest

from reachpoint.llm import queries, remove_repeated_passages
from reachpoint.llm.queries_sql import WORDS_IN_EARLIER_WINDOWS
from reachpoint.scale.limits import JOIN_KEY_ROWS
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, split_words
from tests.support import collect_sorted_rows


def assert_matches_brute_force(spark, rows, width):
    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_id_by_ngram = {}
    for id_, text in sorted(rows, key=lambda row: -row[0]):
        min_id_by_ngram |= dict.fromkeys(get_ngrams(text), id_)
    expected = []
    for id_, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if min_id_by_ngram[ngram] < id_
        ]
        removed_indices = {i + offset for i in starts for offset in range(width)}
        kept_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]
        span_bounds = sorted(removed_indices ^ {i + 1 for i in removed_indices})
        expected.append(
            (
                id_,
                len(kept_words) + len(removed_indices),
                len(removed_indices),
                span_bounds,
                kept_words,
            )
        )

    actual = [
        (
            *row[:3],
            [bound for span in row.spans for bound in span],
            split_words(row.text),
        )
        for row in remove_repeated_passages(documents(spark, rows), width).collect()
    ]
    assert sorted(actual) == sorted(expected)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, *_ in expected)


def test_query_matches_reference_sql_on_corpus(spark, corpus):
    expected = sorted(corpus.sql(WORDS_IN_EARLIER_WINDOWS).fetchall())
    assert (
        collect_sorted_rows(queries.substring_dedup(spark, corpus.folder)) == expected
    )


@pytest.mark.parametrize(("width", "words"), [(1, generate_words(0, 999)), (11, "ab")])
def test_small_vocabulary_with_many_near_matches(spark, width, words):
    rng = random.Random(width)
    rows = [(rng.randrange(70), " ".join(rng.choices(words, k=n))) for n in range(90)]
    assert_matches_brute_force(spark, rows + rows[-5:], width)


@pytest.mark.parametrize("join_key_rows", [4096, 192])
def test_common_passages_near_duplicates_and_edge_case_texts(
    spark, configure, join_key_rows
):
    configure(JOIN_KEY_ROWS.setting, join_key_rows)
    rng = random.Random(1)
    passage = generate_words("passage", 130)
    long_doc = generate_words("long", 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 300,
        "x " * 50,
        "x " * 49,
        " ".join(long_doc),
        " ".join(long_doc[70_000:]),
    ]
    for n in range(150):
        excerpt = passage[rng.randrange(45) : rng.randrange(85, 131)]
        if n % 3 == 0:
            excerpt[rng.randrange(len(excerpt))] = rng.choice(["edit", "EDIT"])
        texts.append(
            rng.choice(" \n\t").join(
                generate_words(n, n % 70) + excerpt + generate_words(-n, n % 11)
            )
        )
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(-99, 999), len(texts)), texts)), 50
    )


def test_preserves_remaining_whitespace_and_skips_null_ids(spark):
    rows = [
        (None, "p q r"),
        (1, "a b c"),
        (2, " p\tq\na  b\nc  r\n"),
        (3, "p q r"),
        (4, None),
    ]
    deduped_df = remove_repeated_passages(documents(spark, [*rows, (None, "a b c")]), 3)
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (None, "a b c"),
        *rows[:2],
        (2, " p\tq\nr\n"),
        *rows[3:],
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
