"""Readers for Parquet tables stored as `<name>.parquet` files or directories under a base path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# A backlog is processed in separately committed micro-batches of this many bytes per core.
_BATCH_BYTES_PER_CORE = 2**27


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def stream_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the table as a file stream; files added to its directory become new micro-batches."""
    schema = read_table(spark, base_path, name).schema
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return (
        file_stream_reader(spark)
        .schema(schema)
        .parquet(f"{base_path}/{name}[.]parquet")
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader whose micro-batch size limit scales with the cluster's parallelism."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)
