"""Approximate popularity from HyperLogLog sketches of each product's customers.

Only one sketch per product and task is shuffled, instead of every product-customer pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from reachpoint.arguments import require_integer
from reachpoint.functions.periods import period_start
from reachpoint.operators.popularity import filter_purchases, product_ranking_order
from reachpoint.operators.trends import with_period
from reachpoint.scale.ranking import top_rows

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%. Low-cardinality sets use far
# less memory and are counted almost exactly.
PRECISION = 14
ROLLUP_PERIODS = ("month", "quarter", "year")


def build_customer_sketches(
    transactions: DataFrame, by: Sequence[str] = (), precision: int = PRECISION
) -> DataFrame:
    """Build a mergeable `sketch` of customer IDs for each group and purchased product."""
    sketch = hll_sketch_agg("customer_id", precision).alias("sketch")
    return filter_purchases(transactions).groupBy(*by, "product_id").agg(sketch)


def approx_product_popularity(
    transactions: DataFrame, precision: int = PRECISION
) -> DataFrame:
    """Return each purchased product's approximate distinct customer count as `estimate`."""
    sketches = build_customer_sketches(transactions, precision=precision)
    return sketches.select("product_id", _estimate_distinct_count(col("sketch")))


def approx_top_products(
    transactions: DataFrame, h: int, precision: int = PRECISION
) -> DataFrame:
    """Return the top `h` products by `estimate`; selection errors occur only near the cutoff."""
    require_integer(0, h=h)
    estimates = approx_product_popularity(transactions, precision)
    ranked = top_rows(estimates, product_ranking_order("estimate"), h, "product_rank")
    return ranked.select("product_rank", "product_id", "estimate")


def build_monthly_sketches(
    transactions: DataFrame, precision: int = PRECISION
) -> DataFrame:
    """Build one sketch per product and calendar month of `invoice_ts`."""
    return build_customer_sketches(
        with_period(transactions, "month"), ["month_start"], precision
    )


def roll_up_sketches(monthly_sketches: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Merge monthly sketches into estimates per calendar period. Merging a month is idempotent."""
    if not periods or not set(periods) <= set(ROLLUP_PERIODS):
        raise ValueError(f"periods must be some of {ROLLUP_PERIODS}, got {periods!r}")
    period_structs = [
        struct(
            lit(period).alias("period_kind"),
            period_start("month_start", period).alias("period_start"),
        )
        for period in periods
    ]
    return (
        monthly_sketches.select(inline(array(*period_structs)), "product_id", "sketch")
        .groupBy("period_kind", "period_start", "product_id")
        .agg(_estimate_distinct_count(hll_union_agg("sketch")))
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return hll_sketch_estimate(sketch).alias("estimate")
