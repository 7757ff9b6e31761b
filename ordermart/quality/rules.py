"""Data quality rules for marketplace data, shared by all quality jobs.

A row passes a rule only if the condition is true; null counts as a failure. Reports and their
consumers identify rules by label, so changing a label starts a new metric series.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.logic import all_of, implies
from ordermart.schemas.staging import (
    CUSTOMERS,
    DELIVERED_AT,
    ITEMS,
    PRODUCTS,
    PURCHASED_AT,
    SELLERS,
    STATE_CODES,
)
from ordermart.schemas.types import StagingTable
from ordermart.schemas.warehouse import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER_ITEM,
    PRODUCT_MEASURES,
)

# Minimum acceptable value for percentage metrics. The target for duplicate counts is zero.
TARGET_PERCENTAGE = 98

# Maximum allowed difference between an order's payments and its item prices plus freight.
PAYMENT_TOLERANCE = Decimal("1.00")

CRITICAL_COLUMNS = {
    FACT_ORDER_ITEM: ("price", "freight_value", "purchase_date_id"),
    DIM_CUSTOMER: ("city", "state"),
    DIM_PRODUCT: ("category_name",),
}

PRICE_RULE = "price>0"
FREIGHT_RULE = "freight>=0"
SELLER_STATE_RULE = "seller_state in UF"
CUSTOMER_STATE_RULE = "customer_state in UF"
MEASURES_RULE = "dims>0 (produto)"
HAS_DATE_RULE = "delivered_has_date"
AFTER_PURCHASE_RULE = "delivered_after_purchase"
SHIPPING_LIMIT_RULE = "shipping_limit_after_purchase"
PAYMENT_RULE = "sum(payments)≈sum(items)"
ON_TIME_METRIC = "ontime_pct"


def validity_rules() -> dict[StagingTable, dict[str, Column]]:
    """Return the validity rules for each table. Null product measurements are considered valid."""
    measures = [F.col(f"product_{name}") for name in PRODUCT_MEASURES]
    return {
        ITEMS: {
            PRICE_RULE: F.col("price") > 0,
            FREIGHT_RULE: F.col("freight_value") >= 0,
        },
        SELLERS: {SELLER_STATE_RULE: F.col("seller_state").isin(*STATE_CODES)},
        CUSTOMERS: {CUSTOMER_STATE_RULE: F.col("customer_state").isin(*STATE_CODES)},
        PRODUCTS: {
            MEASURES_RULE: all_of(
                measure.isNull() | (measure > 0) for measure in measures
            )
        },
    }


def delivery_rules() -> dict[str, Column]:
    """Return the consistency rules for `delivered` orders. Rows with other statuses pass."""
    is_delivered = F.col("order_status") == "delivered"
    return {
        HAS_DATE_RULE: implies(is_delivered, F.isnotnull(DELIVERED_AT)),
        AFTER_PURCHASE_RULE: implies(
            is_delivered, F.col(DELIVERED_AT) >= F.col(PURCHASED_AT)
        ),
    }


def totals_agree() -> Column:
    """Check that the `difference` between payment and item totals is within tolerance."""
    return F.abs("difference") <= F.lit(PAYMENT_TOLERANCE)
