"""Queries on product popularity: the number of distinct customers who buy each product."""

from pyspark.sql import DataFrame, SparkSession

from reachpoint.operators import audiences, popularity, sketches, trends
from reachpoint.operators.popularity import ALL_COUNTRIES
from reachpoint.plans.incremental import (
    SketchArchive,
    IncrementalPopularity,
    iter_calendar_batches,
)
from reachpoint.plans.popularity import run_popularity, run_popularity_requests
from reachpoint.queries.inputs import read_invoices
from reachpoint.scale.lineage import new_result_path
from reachpoint.sources.tables import read_table
from reachpoint.sources.warehouse import warehouse_purchases


def popularity_top_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top 10 products from raw transaction text, with line and pair counts."""
    lines_df = read_table(spark, folder, "invoice_text")
    return run_popularity(
        lines_df, 10, ALL_COUNTRIES, new_result_path(spark, "top-report")
    ).products


def popularity_country_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List product popularity for one country from raw transaction text, ordered by product ID."""
    lines_df = read_table(spark, folder, "invoice_text")
    result = run_popularity(lines_df, 0, "Korvenia", new_result_path(spark, "listing"))
    return result.products.drop("n_rejected")


def popularity_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product list for each requested limit `h` and country."""
    requests_df = read_table(spark, folder, "popularity_requests")
    return run_popularity_requests(
        read_invoices(spark, folder), requests_df, new_result_path(spark, "lists")
    )


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invoice rows before filtering."""
    return popularity.row_count(read_invoices(spark, folder))


def filter_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice rows that count toward popularity."""
    return popularity.filter_purchases(read_invoices(spark, folder))


def filter_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice rows for one country."""
    return popularity.filter_country(read_invoices(spark, folder), "Korvenia")


def product_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product-customer pairs in one country's purchases."""
    country_invoices_df = popularity.filter_country(
        read_invoices(spark, folder), "Upper_Veldria"
    )
    return popularity.product_customer_pairs(country_invoices_df)


def pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct product and customer pairs over all countries."""
    return popularity.pair_count(read_invoices(spark, folder))


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distinct customer count for each product."""
    return popularity.product_popularity(read_invoices(spark, folder))


def sorted_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's popularity, ordered lexicographically by product ID."""
    return popularity.sorted_popularity(product_popularity(spark, folder))


def popularity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top 10 products for one country from the typed invoice rows."""
    return popularity.popularity_report(
        read_invoices(spark, folder), h=10, country="Korvenia"
    )


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 products, each with its most common description."""
    invoices_df = read_invoices(spark, folder)
    top_products_df = popularity.top_products(
        popularity.product_popularity(invoices_df), h=20
    )
    return popularity.with_most_common_description(top_products_df, invoices_df)


def popularity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products within each country and include their overall popularity."""
    return popularity.popularity_by_country(read_invoices(spark, folder))


def country_input_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, purchases, pairs, products and customers, per country and overall."""
    return popularity.country_input_summary(read_invoices(spark, folder))


def popularity_net_of_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's popularity before and after accounting for returns."""
    return popularity.popularity_net_of_returns(read_invoices(spark, folder))


def monthly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top 10 products with their rank in the previous month."""
    return trends.monthly_top_products(read_invoices(spark, folder), h=10)


def rolling_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct customers per product over a trailing four-week window that slides weekly."""
    return trends.rolling_popularity(read_invoices(spark, folder), weeks=4)


def cumulative_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's cumulative popularity as a running total of first-time buyers."""
    return trends.cumulative_popularity(read_invoices(spark, folder))


def leader_shared_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the top 20 products, return the five others with the largest buyer overlap."""
    return audiences.top_product_buyer_overlap(
        read_invoices(spark, folder), leaders=20, companions=5
    )


def greedy_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select 10 products, maximizing the new customers reached at each step."""
    return audiences.greedy_product_reach(read_invoices(spark, folder), h=10)


def warehouse_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's top 10 parts from the normalized order tables."""
    table_names = ("lineitem", "orders", "customer", "nation")
    purchases_df = warehouse_purchases(
        *(read_table(spark, folder, name) for name in table_names)
    )
    country_popularity_df = popularity.product_popularity(purchases_df, by=["country"])
    return popularity.top_products(country_popularity_df, h=10, by=["country"])


def popularity_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge quarterly batches into the stored popularity table and return it."""
    batches = iter_calendar_batches(
        read_invoices(spark, folder), "loaded_on", "quarter"
    )
    return IncrementalPopularity(spark, new_result_path(spark, "popularity")).merge_all(
        batches
    )


def approx_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's popularity without shuffling product-customer pairs."""
    return sketches.approx_product_popularity(read_invoices(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 products by estimated popularity."""
    return sketches.approx_top_products(read_invoices(spark, folder), h=50)


def popularity_sketch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quarterly and yearly popularity using only the stored monthly sketches."""
    archive = SketchArchive(spark, new_result_path(spark, "sketches"))
    archive.merge(read_invoices(spark, folder), batch="history")
    return archive.popularity(["quarter", "year"])
