"""Tests for the four main business reports against hand-computed rows, ordering and types."""

from datetime import datetime
from decimal import Decimal

import pytest

from ordermart.analytics.categories import top_categories_by_revenue
from ordermart.analytics.delivery import delivery_sla_days
from ordermart.analytics.revenue import average_ticket_by_month
from ordermart.analytics.sellers import seller_revenue
from tests.marketplace import write_tables

# Order ID -> (purchase timestamp, delivery timestamp).
ORDERS = {
    "late at night": (datetime(2024, 2, 1, 23, 59), datetime(2024, 2, 2, 0, 1)),
    "slow": (datetime(2024, 2, 20), datetime(2024, 3, 1)),
    "undelivered": (datetime(2023, 12, 31), None),
    "unpriced": (datetime(2024, 10, 5), None),
    "undated": (None, datetime(2024, 1, 1)),
}

# Fields: order ID, item position, product ID, seller ID, price, freight.
ITEMS = [
    ("late at night", 1, "book", "b", "10.00", "0.00"),
    ("late at night", 2, "toy", "a", "9.00", "1.00"),
    ("slow", 1, "other", "c", "0.01", "0.00"),
    ("undelivered", 1, "other", "c", "7.00", "0.99"),
    ("unpriced", 1, "tool", "z", "500.00", None),
    ("undated", 1, "other", "d", "1.00", "1.00"),
]


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sales"),
        raw_customers=[("c",)],
        raw_sellers=[(seller_id,) for seller_id in "abcdz"],
        raw_products=[(name, name) for name in ("book", "toy", "tool", "other")],
        raw_category_translation=[
            (name, f"{name}s") for name in ("book", "toy", "tool")
        ],
        raw_orders=[
            (order_id, "c", "any", purchased_at, None, None, delivered_at)
            for order_id, (purchased_at, delivered_at) in ORDERS.items()
        ],
        raw_order_items=[
            (*ids, None, Decimal(price), freight and Decimal(freight))
            for *ids, price, freight in ITEMS
        ],
    )


def assert_rows_and_types(df, expected_rows, expected_types):
    assert list(map(tuple, df.collect())) == expected_rows
    assert [dtype for _, dtype in df.dtypes] == expected_types


def test_average_ticket_rounds_half_up_and_sorts_chronologically(spark, sales_dir):
    expected = [
        (2023, 12, Decimal("7.99")),
        (2024, 2, Decimal("10.01")),
        (2024, 10, None),
    ]
    types = ["smallint", "smallint", "decimal(38,2)"]
    assert_rows_and_types(average_ticket_by_month(spark, sales_dir), expected, types)


def test_top_categories_rank_nulls_first_and_break_ties_by_name(spark, sales_dir):
    expected = [(1, "tools", None), (2, "books", 10), (3, "toys", 10), (4, None, 10)]
    types = ["int", "string", "decimal(38,2)"]
    assert_rows_and_types(top_categories_by_revenue(spark, sales_dir), expected, types)


def test_seller_revenue_sorts_descending_with_nulls_first(spark, sales_dir):
    expected = [("z", None), ("a", 10), ("b", 10), ("c", 8), ("d", 2)]
    assert_rows_and_types(
        seller_revenue(spark, sales_dir), expected, ["string", "decimal(38,2)"]
    )


def test_delivery_days_are_calendar_days_weighted_by_item(spark, sales_dir):
    assert delivery_sla_days(spark, sales_dir).first().media_dias == (1 + 1 + 10) / 3
