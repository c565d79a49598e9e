"""Streaming jobs that ingest transactions and maintain product popularity metrics."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    when,
)

from reachpoint.arguments import require_integer
from reachpoint.functions.periods import day_of
from reachpoint.operators.popularity import (
    count_buyers,
    filter_purchases,
    is_purchase,
    top_products,
)
from reachpoint.sources.stored import AppendTable, KeyedTable, SnapshotTable
from reachpoint.sources.text import (
    accepted_lines,
    number_lines,
    parse_transaction_lines,
    rejected_lines,
)
from reachpoint.streaming.job import StreamJob

_PAIR_KEYS = ["product_id", "customer_id"]


class TransactionIngest(StreamJob):
    """Parse raw lines into a typed table, quarantine invalid lines and report counts per file."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.transactions = AppendTable(spark, f"{output}/transactions")
        self.rejected = AppendTable(spark, f"{output}/rejected")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_transaction_lines(number_lines(batch))
        self.transactions.append(accepted_lines(parsed), batch_id)
        self.rejected.append(rejected_lines(parsed), batch_id)

    def result(self) -> DataFrame:
        lines = self.transactions.read().unionByName(
            self.rejected.read(), allowMissingColumns=True
        )
        return lines.groupBy("file_name").agg(
            count_if(isnull("reason")).alias("n_accepted"),
            count("reason").alias("n_rejected"),
            count_if(is_purchase()).alias("n_purchases"),
        )


class LivePopularity(StreamJob):
    """Maintain each product's exact all-time `popularity` and `last_purchase_ts`.

    Late rows are never dropped, so the state store keeps one entry per product-customer pair.
    """

    aggregates = True

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.popularity = KeyedTable(spark, f"{output}/popularity", ["product_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        purchases = filter_purchases(stream)
        purchase_times = purchases.select("product_id", "invoice_ts")
        return (
            _deduplicate_stream(purchases, _PAIR_KEYS)
            .unionByName(purchase_times, allowMissingColumns=True)
            .groupBy("product_id")
            .agg(
                count("customer_id").alias("popularity"),
                F.max("invoice_ts").alias("last_purchase_ts"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.popularity.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.popularity.read()


class CountryTopProducts(StreamJob):
    """Maintain the `h` most popular products per country over the whole stream."""

    aggregates = True

    def __init__(self, spark: SparkSession, output: str, h: int):
        require_integer(1, h=h)
        super().__init__(spark, output)
        self.h = h
        self.leaders = SnapshotTable(spark, f"{output}/leaders")
        self.leaders.require_properties({"h": h})

    def prepare(self, stream: DataFrame) -> DataFrame:
        purchases = filter_purchases(stream).where(col("country").isNotNull())
        return count_buyers(
            _deduplicate_stream(purchases, ["country", *_PAIR_KEYS]), by=["country"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so only the previous top products and updated rows need ranking.
        if self.leaders.exists:
            candidates = batch.unionByName(self.leaders.read().drop("product_rank"))
            latest_popularity = F.max("popularity").alias("popularity")
            batch = candidates.groupBy("country", "product_id").agg(latest_popularity)
        self.leaders.replace(
            top_products(batch, self.h, by=["country"]), batch_id, {"h": self.h}
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class DailyPopularity(StreamJob):
    """Maintain daily popularity from purchases loaded at most `max_delay` days late.

    Lateness is derived from the row itself, not from processing time. A watermark would drop rows
    depending on batch boundaries, so each day's product-customer pairs are stored in a table
    instead. A batch reads only the parts of that table that overlap its date range.
    """

    def __init__(self, spark: SparkSession, output: str, max_delay: int):
        require_integer(0, max_delay=max_delay)
        super().__init__(spark, output)
        self.max_delay = max_delay
        self.set_aside = AppendTable(spark, f"{output}/set_aside")
        self.pairs = AppendTable(spark, f"{output}/pairs")
        self.popularity = KeyedTable(
            spark, f"{output}/popularity", ["purchase_day", "product_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = datediff("loaded_on", day_of("invoice_ts"))
        reason = when(isnull("invoice_ts"), "undated").when(
            delay > self.max_delay, "too_late"
        )
        return filter_purchases(stream).withColumn("reason", reason)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.set_aside.append(batch.where(isnotnull("reason")), batch_id)
        purchase_day = day_of("invoice_ts").alias("purchase_day")
        pairs = batch.where(isnull("reason")).select(purchase_day, *_PAIR_KEYS)
        day_str = col("purchase_day").cast("string")
        date_range = pairs.agg(F.min(day_str), F.max(day_str)).fillna("").first()
        new_pairs = self.pairs.append_unseen(
            pairs.distinct(), batch_id, pairs.columns, span=date_range
        )
        popularity_deltas = count_buyers(new_pairs, by=["purchase_day"])
        self.popularity.accumulate(
            popularity_deltas, batch_id, popularity=F.sum("popularity")
        )

    def result(self) -> DataFrame:
        return self.popularity.read()


def _deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `keys` once, when it first appears in the stream.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle. Otherwise, a single hot key would skew the load onto one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_keys = (
                pa.table(batch).group_by(list(keys), use_threads=False).aggregate([])
            )
            yield from _sort_for_compression(distinct_keys).to_batches()

    key_stream = stream.select(*keys)
    return key_stream.mapInArrow(
        deduplicate_batches, key_stream.schema
    ).dropDuplicates()


def _sort_for_compression(table: pa.Table) -> pa.Table:
    """Sort `table` to improve compression, since a shuffle writes rows in input order.

    Spark stores a row's string lengths before the string data, so the lengths lead the sort key.
    """
    lengths = [
        pc.binary_length(column)
        for column in table.columns
        if column.type == pa.string()
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(lengths + table.columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
