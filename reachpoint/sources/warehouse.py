"""Read transactions from a normalized order warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan

from reachpoint.scale.skew import lookup_join

RETURNED_FLAG = "R"


def warehouse_purchases(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Map non-returned order lines with a quantity of at least 1 to transaction columns.

    The country is the customer's nation. Lines without an order, customer or nation are dropped.
    """
    quantity = col("l_quantity")
    is_purchase = (
        (quantity >= 1)
        & ~isnan(quantity)
        & ~col("l_returnflag").eqNullSafe(RETURNED_FLAG)
    )
    nations = nation.select(col("n_nationkey").alias("c_nationkey"), "n_name")
    customers = customer.select(col("c_custkey").alias("o_custkey"), "c_nationkey")
    customer_countries = lookup_join(customers, nations, ["c_nationkey"]).drop(
        "c_nationkey"
    )
    enriched_orders = lookup_join(
        orders.select("o_orderkey", "o_custkey"), customer_countries, ["o_custkey"]
    )
    return (
        lineitem.where(is_purchase)
        .join(enriched_orders, col("l_orderkey") == col("o_orderkey"))
        .select(
            col("l_partkey").cast("string").alias("product_id"),
            quantity.alias("quantity"),
            col("o_custkey").alias("customer_id"),
            col("n_name").alias("country"),
        )
    )
