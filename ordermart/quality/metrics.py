"""Metrics for the five data quality dimensions, each as rows of `metric` and `value`.

Completeness is measured on the warehouse. The others count every staged row, including duplicates
and null keys, and are computed for each scope of the staging tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.orders import is_on_time, lead_time_days
from ordermart.functions.ratios import rounded_percentage, true_percentage
from ordermart.operators.frames import union_all
from ordermart.operators.histogram import compute_histogram
from ordermart.operators.measures import (
    count_duplicates,
    compute_fill_rates,
    compute_metrics,
    compute_pass_rates,
)
from ordermart.operators.pair_counts import count_misordered_pairs
from ordermart.quality import rules
from ordermart.quality.reconciliation import compute_order_totals
from ordermart.schemas.staging import (
    ENTITY_TABLES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
)
from ordermart.sources.exports import StagingTables
from ordermart.warehouse.star import Star

LEAD_TIME_BINS = 30


def completeness(star: Star) -> DataFrame:
    """Compute the fill rate of each critical column. Empty and invalid values count as filled."""
    critical_cols = rules.CRITICAL_COLUMNS.items()
    return union_all(
        compute_fill_rates(star[table], table.name, columns)
        for table, columns in critical_cols
    )


def uniqueness(staging: StagingTables) -> DataFrame:
    """Count duplicate rows by natural key in each entity table."""
    return union_all(
        count_duplicates(staging[table], table.name, table.key, staging.scope)
        for table in ENTITY_TABLES
    )


def validity(staging: StagingTables) -> DataFrame:
    """Compute the pass rate of each single-value validity rule."""
    rules_by_table = rules.validity_rules().items()
    return union_all(
        compute_pass_rates(staging[table], table_rules, staging.scope)
        for table, table_rules in rules_by_table
    )


def consistency(staging: StagingTables) -> DataFrame:
    """Compute the pass rate of each cross-column and cross-table rule.

    Shipping limits are checked for every matching pair of item and order rows. Payments are
    checked only for orders that have both items and payments.
    """
    scope = staging.scope
    shipping_pass_rate = rounded_percentage(
        F.sum("pairs") - F.sum("misordered"), F.sum("pairs")
    )
    totals_df = compute_order_totals(staging[ITEMS], staging[PAYMENTS], scope)
    comparable_df = totals_df.filter(F.col("has_items") & F.col("has_payments"))
    return union_all(
        [
            compute_pass_rates(staging[ORDERS], rules.delivery_rules(), scope),
            compute_metrics(
                count_shipping_limit_pairs(staging),
                {rules.SHIPPING_LIMIT_RULE: shipping_pass_rate},
                scope,
            ),
            compute_pass_rates(
                comparable_df, {rules.PAYMENT_RULE: rules.totals_agree()}, scope
            ),
        ]
    )


def count_shipping_limit_pairs(staging: StagingTables) -> DataFrame:
    """Count (order row, item row) `pairs` and the `misordered` ones that fail the shipping rule."""
    join_keys = [*staging.scope, "order_id"]
    purchases_df = staging[ORDERS].select(*join_keys, F.col(PURCHASED_AT).alias("at"))
    shipping_limits_df = staging[ITEMS].select(
        *join_keys, F.col("shipping_limit_date").alias("at")
    )
    return count_misordered_pairs(
        purchases_df, shipping_limits_df, "order_id", staging.scope
    )


def timeliness(staging: StagingTables) -> DataFrame:
    """Compute the on-time delivery rate, rounded to two decimals like the other metrics."""
    rate = rounded_percentage(F.count_if(is_on_time()), F.count(is_on_time()))
    return compute_metrics(staging[ORDERS], {rules.ON_TIME_METRIC: rate}, staging.scope)


def punctuality(orders_df: DataFrame) -> DataFrame:
    """Return one row with the unrounded `ontime_pct`, plus `metric` and `value` for its chart."""
    on_time = is_on_time()
    return orders_df.agg(
        F.lit("on_time_delivery_rate").alias("metric"),
        true_percentage(on_time).alias(rules.ON_TIME_METRIC),
        rounded_percentage(
            F.count_if(on_time), F.count(on_time), ties_to_even=True
        ).alias("value"),
    )


def lead_times(orders_df: DataFrame) -> DataFrame:
    """Return `lead_time_days` for every order row with both purchase and delivery timestamps."""
    return orders_df.select(lead_time_days().alias("lead_time_days")).filter(
        F.isnotnull("lead_time_days")
    )


def lead_time_distribution(
    orders_df: DataFrame, num_bins: int = LEAD_TIME_BINS
) -> DataFrame:
    """Count `deliveries` in equal-width lead time bins, including empty bins."""
    histogram_df = compute_histogram(lead_times(orders_df), "lead_time_days", num_bins)
    return histogram_df.withColumnRenamed("count", "deliveries")
