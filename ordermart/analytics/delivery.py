"""Delivery analytics: lead times, fulfillment stage durations and order backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import (
    day_of,
    days_between,
    truncate_to_month,
    seconds_between,
)
from ordermart.functions.logic import holds, unpivot_metrics
from ordermart.functions.money import revenue
from ordermart.functions.orders import is_abandoned, is_on_time, lead_time_days
from ordermart.functions.ratios import exact_mean, true_percentage, weighted_mean
from ordermart.operators.running import add_sliced_running_totals
from ordermart.schemas.staging import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    ORDERS,
    PURCHASED_AT,
    SHIPPED_AT,
)
from ordermart.schemas.warehouse import DIM_CUSTOMER, DIM_SELLER, FACT_ORDER_ITEM
from ordermart.sources.exports import StagingTables, read_staging
from ordermart.sources.scratch import materialize
from ordermart.warehouse.proposals import get_deduplicated_rows
from ordermart.warehouse.star import Star, StarViews
from ordermart.warehouse.store import open_star

STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}
SECONDS_PER_HOUR = 3600


def mean_delivery_days(star: Star) -> DataFrame:
    """Return one row with `media_dias`: mean calendar days from purchase to delivery per item."""
    delivery_days = days_between("purchase_date_id", "delivered_customer_date_id")
    return star[FACT_ORDER_ITEM].agg(F.avg(delivery_days).alias("media_dias"))


def lanes(staging: StagingTables) -> DataFrame:
    """Aggregate item volume, freight and delivery time by seller state and customer state.

    The on-time rate requires full timestamps, which are only available in staging.
    """
    star = StarViews(staging, described=[DIM_SELLER, DIM_CUSTOMER])
    items = star[FACT_ORDER_ITEM]
    state_dimensions = {"seller_state": DIM_SELLER, "customer_state": DIM_CUSTOMER}
    for name, dimension in state_dimensions.items():
        items = star.describe(items, dimension, "state").withColumnRenamed(
            "state", name
        )
    return items.groupBy(*state_dimensions).agg(
        F.count("*").alias("item_count"),
        F.count_distinct("order_id").alias("order_count"),
        revenue().alias("revenue"),
        exact_mean("freight_value").alias("mean_freight"),
        F.avg(lead_time_days()).alias("mean_days"),
        true_percentage(is_on_time()).alias("ontime_pct"),
    )


def stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration in hours by stage and purchase month.

    Negative durations are counted but excluded from the statistics. To avoid sorting a month in a
    single task, equal durations are pre-aggregated and ranks are accumulated in hourly buckets.
    """
    group_cols = ["purchase_month", "stage"]
    duration_exprs = {
        name: [seconds_between(*bounds).alias("seconds")]
        for name, bounds in STAGES.items()
    }
    durations = orders.filter(F.isnotnull(PURCHASED_AT)).select(
        truncate_to_month(PURCHASED_AT).alias("purchase_month"),
        unpivot_metrics("stage", duration_exprs),
    )
    seconds = F.col("seconds")
    frequencies = materialize(
        durations.filter(seconds.isNotNull())
        .groupBy(*group_cols, "seconds")
        .agg(
            F.floor(seconds / SECONDS_PER_HOUR).alias("hour"),
            F.count_if(seconds < 0).alias("negative"),
            F.count_if(seconds >= 0).alias("orders"),
        )
    )
    ranked = add_sliced_running_totals(
        frequencies, "hour", [seconds], {"rank": F.col("orders")}, group_cols
    )

    def percentile_hours(percent: int) -> Column:
        reaches_percentile = (seconds >= 0) & (
            F.col("rank") * 100 >= F.col("rank_total") * percent
        )
        return (
            F.min(F.when(reaches_percentile, seconds)).cast("double") / SECONDS_PER_HOUR
        )

    return ranked.groupBy(group_cols).agg(
        F.sum("negative").alias("negative_count"),
        F.sum("orders").alias("order_count"),
        (weighted_mean(seconds, F.col("orders")) / SECONDS_PER_HOUR).alias(
            "mean_hours"
        ),
        percentile_hours(50).alias("median_hours"),
        percentile_hours(90).alias("p90_hours"),
    )


def backlog(orders: DataFrame) -> DataFrame:
    """Count placed, delivered, open and overdue orders per day, from first to last purchase date.

    Excludes abandoned orders and orders delivered before their purchase date. Counts are derived
    from state changes, which avoids exploding each order into one row per day it is open.
    """
    is_eligible = (
        F.isnotnull(PURCHASED_AT) & ~is_abandoned() & ~holds(lead_time_days() < 0)
    )
    daily_changes = _count_daily_changes(orders.filter(is_eligible))

    # Unpartitioned windows are safe here because there is at most one row per day.
    day_window = Window.orderBy("since")
    last_purchase_date = F.max(F.when(F.col("placed") > 0, F.col("since"))).over(
        Window.partitionBy()
    )
    periods = daily_changes.withColumns(
        {
            "until": F.least(
                F.date_sub(F.lead("since").over(day_window), 1), last_purchase_date
            ),
            "open_orders": F.sum(F.col("placed") - F.col("delivered")).over(day_window),
            "overdue": F.sum(F.col("fell_due") - F.col("caught_up")).over(day_window),
        }
    ).filter(F.col("since") <= F.col("until"))
    offsets = F.sequence(F.lit(0), days_between("since", "until"))
    return periods.withColumn("offset", F.explode(offsets)).select(
        F.date_add("since", "offset").alias("day"),
        *(
            F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("placed", "delivered")
        ),
        "open_orders",
        "overdue",
    )


def _count_daily_changes(orders: DataFrame) -> DataFrame:
    due_date = F.when(
        F.isnotnull(ESTIMATED_DELIVERY_AT),
        F.greatest(day_of(PURCHASED_AT), day_of(ESTIMATED_DELIVERY_AT)),
    )
    is_ever_overdue = due_date.isNotNull() & ~holds(day_of(DELIVERED_AT) <= due_date)
    event_dates = {
        "placed": day_of(PURCHASED_AT),
        "delivered": day_of(DELIVERED_AT),
        "fell_due": F.when(is_ever_overdue, due_date),
        "caught_up": F.when(is_ever_overdue, day_of(DELIVERED_AT)),
    }
    events = unpivot_metrics(
        "change", {name: [day.alias("since")] for name, day in event_dates.items()}
    )
    return (
        orders.select(events)
        .dropna()
        .groupBy("since")
        .agg(*(F.count_if(F.col("change") == name).alias(name) for name in event_dates))
    )


def delivery_sla_days(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the mean days from purchase to delivery, weighted by item count."""
    return mean_delivery_days(open_star(spark, data_dir, warehouse_dir))


def state_lane_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shipping lanes (seller state to customer state) in the first export."""
    return lanes(read_staging(spark, data_dir))


def order_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval, handling and transit times in hours for orders in the first export."""
    return stage_durations(get_deduplicated_rows(read_staging(spark, data_dir), ORDERS))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of open and overdue orders in the first export."""
    return backlog(get_deduplicated_rows(read_staging(spark, data_dir), ORDERS))
