"""Business definitions for orders, shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.dates import days_between
from ordermart.functions.logic import holds
from ordermart.schemas.staging import (
    ABANDONED_STATUSES,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)


def lead_time_days() -> Column:
    """Return calendar days from purchase to delivery, or null if either timestamp is null."""
    return days_between(PURCHASED_AT, DELIVERED_AT)


def is_on_time() -> Column:
    """Check whether delivery was at or before the estimate; null if either timestamp is null.

    Full timestamps are compared, so if the estimate is at midnight, a delivery later that day
    counts as late.
    """
    return F.col(DELIVERED_AT) <= F.col(ESTIMATED_DELIVERY_AT)


def is_abandoned() -> Column:
    """Check whether the status means the order will never be delivered; false if it is null."""
    return holds(F.col("order_status").isin(*ABANDONED_STATUSES))
