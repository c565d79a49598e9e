"""Corpus queries with production parameters. Each takes `(spark, folder)`. Input tables:

documents      doc_id, text, lang, source, n_chars
labels         doc_id, toxic
embeddings     vec_id, embedding
conversations  conv_id, turn, role, text
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from reachpoint.llm.approximate_search import approximate_top_k
from reachpoint.llm.chat import format_chats
from reachpoint.llm.exact_search import exact_top_k, quantize
from reachpoint.llm.mixing import SourceMix, cycled_weights
from reachpoint.llm.piece_codec import encode_pieces
from reachpoint.llm.simhash import simhash_groups
from reachpoint.llm.substring_dedup import remove_repeated_passages
from reachpoint.llm.toxicity import ToxicityModel, fit_toxicity
from reachpoint.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHT_CYCLE = (5, 2, 1)


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = simhash_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's piece ids, with `sentencepiece` parity and round-trip checks."""
    return encode_pieces(read_table(spark, folder, "documents"), piece_model_path())


def exact_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, quantized to steps of 1/256."""
    vectors = quantize(read_table(spark, folder, "embeddings"), scale=256)
    return exact_top_k(_sample_queries(50, vectors), vectors, k=5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    scored = fit_holdout_toxicity_model(
        docs, read_table(spark, folder, "labels")
    ).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return build_weighted_mix(read_table(spark, folder, "documents")).allocation()


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicate passages of 50+ words, and hash the remainder."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=50
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that prefix another."""
    return format_chats(read_table(spark, folder, "conversations"))


def approximate_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return 20 approximate nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return approximate_top_k(_sample_queries(20, vectors), vectors, k=20)


def fit_holdout_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, holding out the labels of a deterministic 25% of ids."""
    return fit_toxicity(docs, labels.where(~_is_held_out()))


def build_weighted_mix(docs: DataFrame) -> SourceMix:
    """Build a mix the size of the corpus, with at most three copies of each document."""
    return SourceMix(
        docs, cycled_weights(docs, SOURCE_WEIGHT_CYCLE), budget=1.0, max_copies=3
    )


def piece_model_path(folder: str | None = None) -> str:
    """Return the path of the 32,000-piece model in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _sample_queries(stride: int, vectors: DataFrame) -> DataFrame:
    sampled = vectors.where(col("vec_id") % stride == 0)
    return sampled.select(col("vec_id").alias("query_id"), "embedding")
