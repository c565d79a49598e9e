"""Buyer overlap and customer reach across products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode

from reachpoint.arguments import require_integer
from reachpoint.operators.popularity import (
    count_buyers,
    product_ranking_order,
    product_customer_pairs,
    top_products,
)
from reachpoint.scale.bounded import create_local_dataframe
from reachpoint.scale.groups import repartition_by_keys
from reachpoint.scale.lineage import cached, materialize
from reachpoint.scale.ranking import top_rows
from reachpoint.scale.skew import lookup_join

_REACH_SCHEMA = "product_rank int, product_id string, new_customers bigint, reached_customers bigint"


def top_product_buyer_overlap(
    transactions: DataFrame, leaders: int, companions: int
) -> DataFrame:
    """For each of the top `leaders` products, return the `companions` with the most shared buyers.

    Each customer's top products are first aggregated into one row. This makes the join many-to-one
    and avoids generating all pairs of a customer's products.
    """
    require_integer(1, leaders=leaders, companions=companions)
    pairs = materialize(product_customer_pairs(transactions))
    popularity = materialize(count_buyers(pairs))
    leaders_by_customer = materialize(
        lookup_join(
            pairs, top_products(popularity, leaders), ["product_id"], "left_semi"
        )
        .groupBy("customer_id")
        .agg(collect_list("product_id").alias("leader_ids"))
    )
    overlap = (
        lookup_join(pairs, leaders_by_customer, ["customer_id"], values_per_row=leaders)
        .select(explode("leader_ids").alias("leader_id"), "product_id")
        .where(col("leader_id") != col("product_id"))
        .groupBy("leader_id", "product_id")
        .agg(count("*").alias("shared_buyers"))
    )
    return (
        top_rows(
            overlap,
            product_ranking_order("shared_buyers"),
            companions,
            "product_rank",
            by=["leader_id"],
        )
        .join(popularity, "product_id")
        .select(
            "leader_id", "product_rank", "product_id", "shared_buyers", "popularity"
        )
    )


def greedy_product_reach(transactions: DataFrame, h: int) -> DataFrame:
    """Greedily select up to `h` products, each reaching the most customers not yet reached.

    The pairs are partitioned by customer once, so the anti join that excludes reached customers
    needs no shuffle or copy. Only the per-product counts are shuffled.
    """
    require_integer(1, h=h)
    by_customer = repartition_by_keys(
        product_customer_pairs(transactions), ["customer_id"]
    )
    with cached(by_customer.sortWithinPartitions("customer_id")) as pairs:
        popularity = gains = materialize(count_buyers(pairs))
        selected, n_reached = [], 0
        while (
            len(selected) < h
            and (best := gains.orderBy(*product_ranking_order()).first()) is not None
        ):
            n_reached += best.popularity
            selected.append(
                (len(selected) + 1, best.product_id, best.popularity, n_reached)
            )
            buyers = pairs.where(col("product_id").isin([row[1] for row in selected]))
            buyers = buyers.select("customer_id").hint("merge")
            gains = count_buyers(pairs.join(buyers, "customer_id", "left_anti"))
    selected_df = create_local_dataframe(
        transactions.sparkSession, selected, _REACH_SCHEMA
    )
    return selected_df.join(popularity, "product_id").select(
        *selected_df.columns, "popularity"
    )
