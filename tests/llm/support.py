"""Small test corpora and reference implementations of the operators."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql.functions import col, lit

from reachpoint.scale.bounded import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor at block cell copies count digest end entry fingerprint first group id label
    list node part position rank row score shard size spans start target variant weight""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a b c\x1fd\x00e",
    "ÄÖ İ 🦉 東京",
]


def table(spark, rows, schema):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_local_dataframe(spark, rows, schema)
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def documents(spark, rows):
    return table(spark, rows, "doc_id bigint, text string")


def make_vector_tables(spark, rows, every, element="float"):
    """Create the query and vector DataFrames from (id, embedding) rows."""
    vectors = table(spark, rows, f"vec_id bigint, embedding array<{element}>")
    queries = vectors.where(col("vec_id") % every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return queries, vectors


def generate_words(seed, n_words, vocab_size=5000) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, width=4) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, count in enumerate(bits.sum(axis=0))
        if 2 * count > len(hashes)
    )


def connected_components(ids, fingerprints, distance) -> list[int]:
    """Return the minimum id in each document's component, linking by Hamming distance."""
    hashes = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= distance
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def top_k(rows, every, k) -> list[tuple]:
    """Return each query's top k other rows by brute force, summing dot products sequentially."""

    def dot_product(a, b):
        total = 0
        for x, y in zip(a, b):
            total += x * y
        return total

    results = []
    for query_id, query in (row for row in rows if row[0] % every == 0):
        ranked = sorted(
            (-dot_product(query, vector), id_)
            for id_, vector in rows
            if id_ != query_id
        )
        results += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)
