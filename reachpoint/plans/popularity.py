"""Jobs that compute product popularity and write the results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, isnull, lit, when

from reachpoint.arguments import require_integer, require_non_empty_string
from reachpoint.operators.popularity import (
    answer_popularity_requests,
    count_buyers,
    is_in_country,
    is_purchase,
    list_products,
)
from reachpoint.plans.ingest import validate_and_deduplicate
from reachpoint.sources.stored import store
from reachpoint.sources.text import parse_transaction_lines, read_lines


@dataclass(frozen=True)
class PopularityResult:
    """The ordered product list, with the `counts` n_rows, n_rejected and n_pairs."""

    products: DataFrame
    counts: dict[str, int]


def popularity_from_files(
    spark: SparkSession,
    partitions: int,
    h: int,
    country: str,
    path: str,
    output: str,
    strict: bool = False,
) -> PopularityResult:
    """Run `run_popularity` on a text file or folder, parsed in at least `partitions` partitions."""
    require_integer(1, partitions=partitions)
    require_integer(h=h)
    require_non_empty_string(country=country, path=path, output=output)
    lines = read_lines(spark, path)
    if lines.rdd.getNumPartitions() < partitions:
        lines = lines.repartition(partitions)
    return run_popularity(lines, h, country, output, strict)


def run_popularity(
    lines: DataFrame, h: int, country: str, output: str, strict: bool = False
) -> PopularityResult:
    """Compute product popularity from raw transaction lines and write it to `output/report`.

    The report has the top `h` products for h > 0, all products by id for h = 0, and none for h < 0.
    The counts are stored both on every row and in the table properties.
    """
    require_integer(h=h)
    require_non_empty_string(country=country, output=output)
    parsed_df = parse_transaction_lines(lines)
    predicate = is_purchase() & is_in_country(country)
    pairs, totals = validate_and_deduplicate(
        parsed_df, predicate, ["product_id", "customer_id"], output, strict
    )
    counts = dict(zip(["n_rows", "n_rejected", "n_pairs"], totals))
    count_cols = {name: lit(count).cast("bigint") for name, count in counts.items()}
    products = list_products(count_buyers(pairs), h).withColumns(count_cols)
    report = store(products, f"{output}/report", properties=counts)
    return PopularityResult(
        report.orderBy("product_rank" if h else "list_position"), counts
    )


def run_popularity_requests(
    transactions: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Write each request's product list to `output/answers`, partitioned by `request_id`.

    Requests with a null `h` or `country` are written to `output/incomplete_requests`.
    """
    missing_fields = concat_ws(
        ", ", *(when(isnull(name), name) for name in ("h", "country"))
    )
    incomplete_requests = requests.withColumn("missing", missing_fields).where(
        "missing != ''"
    )
    store(incomplete_requests, f"{output}/incomplete_requests")
    results = answer_popularity_requests(transactions, requests)
    return store(results, f"{output}/answers", ["request_id"])
