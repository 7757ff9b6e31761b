"""Reconcile payments with item totals per order, using all staged rows including duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.logic import first_matching_label
from ordermart.functions.money import item_amount, money_sum
from ordermart.operators.frames import union_all
from ordermart.quality.rules import totals_agree
from ordermart.schemas.staging import ITEMS, PAYMENTS
from ordermart.sources.exports import StagingTables, read_staging

TOTAL_COLUMNS = ("item_total", "payment_total", "difference")


def compute_order_totals(
    items: DataFrame, payments: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute `TOTAL_COLUMNS` and the `has_items` and `has_payments` flags for each order.

    Both tables are unioned and aggregated together. This needs a single shuffle and no join, so it
    also works on two streaming DataFrames.
    """
    group_keys = [*scope, "order_id"]
    amounts = union_all(
        [
            items.select(
                *group_keys, F.lit(True).alias("is_item"), item_amount().alias("billed")
            ),
            payments.select(
                *group_keys, F.lit(False).alias("is_item"), "payment_value"
            ),
        ]
    )
    item_total = money_sum("billed")
    payment_total = money_sum("payment_value")
    return (
        amounts.filter(F.isnotnull("order_id"))
        .groupBy(*group_keys)
        .agg(
            item_total.alias("item_total"),
            payment_total.alias("payment_total"),
            (payment_total - item_total).alias("difference"),
            F.bool_or("is_item").alias("has_items"),
            F.bool_or(~F.col("is_item")).alias("has_payments"),
        )
    )


def reconcile_orders(staging: StagingTables) -> DataFrame:
    """Return totals and `status` per order, including orders with only items or only payments."""
    status = first_matching_label(
        {
            "no_items": ~F.col("has_items"),
            "no_payments": ~F.col("has_payments"),
            "unknown": F.isnull("difference"),
            "match": totals_agree(),
            "overpaid": F.col("difference") > 0,
            "underpaid": F.col("difference") < 0,
        }
    )
    totals = compute_order_totals(staging[ITEMS], staging[PAYMENTS])
    return totals.select("order_id", *TOTAL_COLUMNS, status.alias("status"))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with item totals for each order in the first export."""
    return reconcile_orders(read_staging(spark, data_dir))
