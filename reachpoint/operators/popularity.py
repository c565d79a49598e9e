"""Product popularity: the number of distinct customers who bought each product.

Transactions have `product_id`, `customer_id`, `quantity` and `country`. Distinct counts shuffle by
both product and customer and then sum partial counts, which avoids skew from best sellers and
wholesale customers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    nvl2,
    struct,
    when,
)

from reachpoint.arguments import require_integer, require_non_empty_string
from reachpoint.scale.lineage import materialize
from reachpoint.scale.ranking import top_rows, with_position
from reachpoint.scale.skew import lookup_join

# Sentinel country argument that matches every country, including nulls.
ALL_COUNTRIES = "all"


def product_ranking_order(count_column: str = "popularity") -> list[Column]:
    """Return the sort order for product rankings: count descending, then string id ascending."""
    return [desc(count_column), asc("product_id")]


def is_purchase() -> Column:
    """Return a predicate for rows with a positive quantity and non-null product and customer."""
    has_ids = col("product_id").isNotNull() & col("customer_id").isNotNull()
    return (col("quantity") > 0) & has_ids


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Keep only purchases. Returns are dropped and do not cancel earlier purchases."""
    return transactions.where(is_purchase())


def is_in_country(country: str) -> Column:
    """Return a predicate that matches `country` exactly, or every row for `all`."""
    require_non_empty_string(country=country)
    return lit(True) if country == ALL_COUNTRIES else col("country") == country


def filter_country(transactions: DataFrame, country: str) -> DataFrame:
    """Keep the rows that match `country` exactly, or every row for `all`."""
    return transactions.where(is_in_country(country))


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows`, the unfiltered input row count."""
    return df.agg(count("*").alias("n_rows"))


def product_customer_pairs(
    transactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct product-customer pairs among each group's purchases."""
    return (
        filter_purchases(transactions)
        .select(*by, "product_id", "customer_id")
        .distinct()
    )


def pair_count(transactions: DataFrame) -> DataFrame:
    """Count distinct product-customer pairs as `n_pairs`, which equals the total popularity."""
    return product_customer_pairs(transactions).agg(count("*").alias("n_pairs"))


def count_buyers(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `popularity` per group and product from already deduplicated pairs."""
    return pairs.groupBy(*by, "product_id").agg(count("*").alias("popularity"))


def product_popularity(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact distinct customer count per group and purchased product."""
    return count_buyers(product_customer_pairs(transactions, by), by)


def top_products(popularity: DataFrame, h: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the `h` most popular products per group, with a one-based `product_rank`."""
    require_integer(0, h=h)
    ranked = top_rows(popularity, product_ranking_order(), h, "product_rank", by)
    return ranked.select(*by, "product_rank", *popularity.drop(*by).columns)


def sorted_popularity(popularity: DataFrame) -> DataFrame:
    """Sort all products lexicographically by id and add a one-based `list_position`."""
    return with_position(popularity, ["product_id"], "list_position").orderBy(
        "list_position"
    )


def list_products(popularity: DataFrame, h: int) -> DataFrame:
    """List the top `h` products by rank if h > 0, all products by id if h = 0, or none if h < 0."""
    require_integer(h=h)
    if h == 0:
        return sorted_popularity(popularity)
    return top_products(popularity, max(h, 0)).orderBy("product_rank")


def popularity_report(
    transactions: DataFrame, h: int, country: str = ALL_COUNTRIES
) -> DataFrame:
    """List product popularity for one country or `all`. See `list_products` for `h`."""
    return list_products(product_popularity(filter_country(transactions, country)), h)


def with_most_common_description(
    products: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add each product's most frequent purchase `description`, breaking ties lexicographically."""
    products = materialize(products)
    described_purchases = filter_purchases(transactions).where(
        col("description").isNotNull()
    )
    description_counts = (
        lookup_join(described_purchases, products, ["product_id"], "left_semi")
        .groupBy("product_id", "description")
        .count()
    )
    most_common = min_by("description", struct(-col("count"), "description"))
    descriptions = description_counts.groupBy("product_id").agg(
        most_common.alias("description")
    )
    return products.join(descriptions, "product_id", "left").select(
        *products.columns, "description"
    )


def popularity_by_country(transactions: DataFrame) -> DataFrame:
    """Rank all products within each country and add each product's `overall_popularity`."""
    # Compute both levels in one aggregation: a null country marks the overall group.
    counts = materialize(
        product_popularity(_with_overall_group(transactions), by=["country"])
    )
    overall_counts = counts.where(col("country").isNull()).select(
        "product_id", col("popularity").alias("overall_popularity")
    )
    country_counts = counts.where(col("country").isNotNull())
    return (
        with_position(
            country_counts, product_ranking_order(), "product_rank", by=["country"]
        )
        .join(overall_counts, "product_id")
        .select(
            "country", "product_id", "popularity", "product_rank", "overall_popularity"
        )
    )


def country_input_summary(transactions: DataFrame) -> DataFrame:
    """Count rows, purchases, and distinct pairs, products and customers per country and overall."""
    pair_keys = [
        when(is_purchase(), col(key)).alias(key)
        for key in ("product_id", "customer_id")
    ]
    pair_counts = (
        _with_overall_group(transactions).groupBy("country", *pair_keys).count()
    )
    # A zero-count placeholder ensures the overall row is present even for empty input.
    placeholder = transactions.sparkSession.range(1).select(col("id").alias("count"))
    summary = (
        pair_counts.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(nvl2("product_id", "count", lit(0))).alias("n_purchases"),
            count("product_id").alias("n_pairs"),
            count_distinct("product_id").alias("n_products"),
            count_distinct("customer_id").alias("n_customers"),
        )
    )
    scope = nvl2("country", lit("country"), lit(ALL_COUNTRIES))
    return summary.select(scope.alias("scope"), "*").fillna({"country": ALL_COUNTRIES})


def popularity_net_of_returns(transactions: DataFrame) -> DataFrame:
    """Compute `popularity` and `net_popularity`, the count of customers with positive net quantity.

    Rows that are identical apart from `loaded_on` are treated as repeated loads and deduplicated.
    """
    net_quantities = (
        transactions.dropna(subset=["product_id", "customer_id"])
        .where(col("quantity") != 0)
        .drop("loaded_on")
        .distinct()
        .groupBy("product_id", "customer_id")
        .agg(F.max("quantity").alias("largest"), F.sum("quantity").alias("balance"))
    )
    return (
        net_quantities.where(col("largest") > 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("popularity"),
            count_if(col("balance") > 0).alias("net_popularity"),
        )
    )


def answer_popularity_requests(
    transactions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute the `popularity_report` list for each `request_id, h, country` in a single scan.

    Requests with the same country and sort order share a ranking. Incomplete requests are skipped.
    """
    valid_requests = requests.where(
        (col("h") >= 0) & col("country").isNotNull()
    ).select("request_id", "h", "country", (col("h") == 0).alias("by_id"))
    ranking_groups = valid_requests.select("country", "by_id").distinct()
    scoped_transactions = _with_overall_group(transactions).fillna(
        {"country": ALL_COUNTRIES}
    )
    matched_transactions = lookup_join(
        scoped_transactions, ranking_groups, ["country"], "left_semi"
    )
    popularity = lookup_join(
        product_popularity(matched_transactions, by=["country"]),
        ranking_groups,
        ["country"],
    )
    sort_order = [when(~col("by_id"), col("popularity")).desc(), "product_id"]
    ranked = with_position(
        popularity, sort_order, "list_position", by=ranking_groups.columns
    )
    return (
        lookup_join(ranked, valid_requests, ranking_groups.columns)
        .where(col("by_id") | (col("list_position") <= col("h")))
        .select("request_id", "list_position", "product_id", "popularity")
    )


def _with_overall_group(transactions: DataFrame) -> DataFrame:
    """Emit each row with a null country (the overall group), and again with its own if non-null."""
    null_country = lit(None).cast("string")
    scopes = nvl2("country", array(null_country, "country"), array(null_country))
    return transactions.withColumn("country", explode(scopes))
