"""Product popularity over time, by `invoice_ts`. Purchases with a null timestamp are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
)

from reachpoint.arguments import require_integer
from reachpoint.functions.periods import period_start
from reachpoint.operators.popularity import (
    product_ranking_order,
    product_customer_pairs,
    product_popularity,
)
from reachpoint.scale.ranking import with_position


def with_period(transactions: DataFrame, period: str) -> DataFrame:
    """Drop rows with a null `invoice_ts` and add the period's start date as `<period>_start`."""
    timestamped = transactions.where(col("invoice_ts").isNotNull())
    return timestamped.withColumn(f"{period}_start", period_start("invoice_ts", period))


def monthly_top_products(transactions: DataFrame, h: int) -> DataFrame:
    """Return each month's top `h` products with their overall `previous_rank` from the prior month."""
    require_integer(0, h=h)
    monthly_popularity = product_popularity(
        with_period(transactions, "month"), by=["month_start"]
    )
    ranked = with_position(
        monthly_popularity, product_ranking_order(), "product_rank", by=["month_start"]
    )
    previous_ranks = ranked.select(
        add_months("month_start", 1).alias("month_start"),
        "product_id",
        col("product_rank").alias("previous_rank"),
    )
    rank = col("product_rank").cast("int")
    return (
        ranked.where(col("product_rank") <= h)
        .join(previous_ranks, ["month_start", "product_id"], "left")
        .select("month_start", rank, "product_id", "popularity", "previous_rank")
    )


def rolling_popularity(transactions: DataFrame, weeks: int) -> DataFrame:
    """Count distinct customers per product in the `weeks` weeks before each Monday (`window_end`).

    Each purchase week contributes only to windows in which it is the customer's latest for that
    product. This avoids double counting, and rows are exploded only after deduplication.
    """
    require_integer(1, weeks=weeks)
    weekly_buyers = product_customer_pairs(
        with_period(transactions, "week"), by=["week_start"]
    )
    purchase_window = Window.partitionBy("product_id", "customer_id").orderBy(
        "week_start"
    )
    last_window_end = least(
        date_add("week_start", 7 * weeks), lead("week_start").over(purchase_window)
    )
    n_windows = (datediff(last_window_end, "week_start") / 7).cast("int")
    return (
        weekly_buyers.withColumn("n_windows", n_windows)
        .withColumn("ahead", explode(sequence(lit(1), "n_windows")))
        .groupBy(
            date_add("week_start", 7 * col("ahead")).alias("window_end"), "product_id"
        )
        .agg(count("*").alias("popularity"))
    )


def cumulative_popularity(transactions: DataFrame) -> DataFrame:
    """Count buyers, first-time buyers and cumulative distinct buyers per product and month."""
    monthly_buyers = product_customer_pairs(
        with_period(transactions, "month"), by=["month_start"]
    )
    first_month = F.min("month_start").over(
        Window.partitionBy("product_id", "customer_id")
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("month_start")
    return (
        monthly_buyers.withColumn("is_new", col("month_start") == first_month)
        .groupBy("product_id", "month_start")
        .agg(count("*").alias("n_buyers"), count_if("is_new").alias("n_new_buyers"))
        .withColumn("popularity_to_date", F.sum("n_new_buyers").over(cumulative_window))
    )
