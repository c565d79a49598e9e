"""Test the trend and audience operators on data small enough to verify by hand."""

from datetime import date, datetime

import pytest

from reachpoint.operators.audiences import (
    greedy_product_reach,
    top_product_buyer_overlap,
)
from reachpoint.operators.trends import (
    cumulative_popularity,
    monthly_top_products,
    rolling_popularity,
)
from reachpoint.scale.bounded import create_local_dataframe
from tests.support import collect_sorted_rows

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))


@pytest.fixture
def sales(spark):
    """Return sales of tea (buyers 1, 2, 3), mugs (1, 2) and jam (4). January 1 is a Monday."""
    purchases = [
        ("tea", 1, 1, 1),
        ("tea", 1, 1, 8),
        ("tea", 2, 1, 14),
        ("mug", 1, 1, 31),
    ]
    purchases += [
        ("mug", 1, 2, 1),
        ("mug", 2, 2, 2),
        ("tea", 3, 2, 3),
        ("jam", 4, 2, 4),
    ]
    purchases += [("tea", 1, 4, 1)]
    rows = [
        (product, customer, datetime(2024, *month_day), 1)
        for product, customer, *month_day in purchases
    ]
    rows += [
        ("jam", 1, datetime(2024, 1, 1), -1),
        ("jam", None, datetime(2024, 1, 1), 1),
    ]
    schema = (
        "product_id string, customer_id bigint, invoice_ts timestamp_ntz, quantity int"
    )
    return create_local_dataframe(spark, rows, schema)


def test_monthly_top_products_include_previous_calendar_month_rank(sales):
    assert collect_sorted_rows(monthly_top_products(sales, h=1)) == [
        (JANUARY, 1, "tea", 2, None),
        (FEBRUARY, 1, "mug", 2, 2),
        (APRIL, 1, "tea", 1, None),
    ]


def test_rolling_popularity_counts_distinct_buyers_per_window(sales):
    january_tea = sales.where("product_id = 'tea' AND month(invoice_ts) = 1")
    assert collect_sorted_rows(rolling_popularity(january_tea, weeks=2)) == [
        (date(2024, 1, 8), "tea", 1),
        (date(2024, 1, 15), "tea", 2),
        (date(2024, 1, 22), "tea", 2),
    ]


def test_cumulative_popularity_counts_only_first_purchases(sales):
    assert collect_sorted_rows(
        cumulative_popularity(sales).where("product_id = 'tea'")
    ) == [
        ("tea", JANUARY, 2, 2, 2),
        ("tea", FEBRUARY, 1, 1, 3),
        ("tea", APRIL, 1, 0, 3),
    ]


def test_top_product_buyer_overlap_counts_shared_buyers(sales):
    assert collect_sorted_rows(top_product_buyer_overlap(sales, 1, 5)) == [
        ("tea", 1, "mug", 2, 2)
    ]


def test_greedy_product_reach_ranks_by_incremental_customers(sales):
    assert collect_sorted_rows(greedy_product_reach(sales, 5)) == [
        (1, "tea", 3, 3, 3),
        (2, "jam", 1, 4, 1),
    ]
