"""From raw documents to the token ids of a clean, deduplicated and weighted training corpus.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `labels`
tables. All but the last stage preserve the `documents` schema. Stages that process text in Python
configure small Arrow batches; that setting must still be active when their output is written.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reachpoint.llm import drop_near_duplicates, encode_pieces, queries, redact_secrets
from reachpoint.scale.lineage import new_result_path
from reachpoint.session import get_session, use_small_arrow_batches
from reachpoint.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on this corpus. Null texts are kept."""
    use_small_arrow_batches(spark)
    model = queries.fit_holdout_toxicity_model(
        docs, read_table(spark, sf_dir, "labels")
    )
    return model.keep_clean(docs, queries.TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group. Null and blank texts form one group."""
    use_small_arrow_batches(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document and recompute `n_chars` (null for null text)."""
    use_small_arrow_batches(spark)
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by mix weight. Each appears up to three times with its original id."""
    return queries.build_weighted_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with a round-trip check. Null text yields null ids."""
    use_small_arrow_batches(spark)
    return encode_pieces(docs, queries.piece_model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage's result is written as Parquet to `<output>/<stage>`, which must not exist yet, and
    read back for the next stage. `output` defaults to a new directory shared by all executors.
    """
    output = output or new_result_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    options = parser.parse_args(argv)
    spark = get_session("reachpoint corpus")
    run(spark, options.tables, options.output)
    for name, _ in STAGES:
        stage_path = f"{options.output}/{name}"
        print(f"{name}: {spark.read.parquet(stage_path).count()} rows in {stage_path}")


if __name__ == "__main__":
    main()
