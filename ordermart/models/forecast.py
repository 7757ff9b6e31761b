"""Forecast daily order volume using a linear trend and multiplicative day-of-week seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import day_of
from ordermart.schemas.staging import ORDERS, PURCHASED_AT
from ordermart.sources.exports import read_staging
from ordermart.warehouse.proposals import get_deduplicated_rows

HORIZON_DAYS = 28

# The level is the median 7-day rolling average over this many days, so it is robust to spikes.
LEVEL_DAYS = 84


def count_daily_orders(orders: DataFrame, min_days: int) -> DataFrame:
    """Return `actual_orders` per `day` from the first to the last purchase, filling gaps with 0.

    The start is padded to cover at least `min_days`. `age` is the number of days before the last
    purchase, and `is_open` is false for days before the first purchase.
    """
    counts = (
        orders.filter(F.isnotnull(PURCHASED_AT))
        .groupBy(day_of(PURCHASED_AT).alias("until"))
        .count()
    )

    # Unpartitioned windows are safe here because there is only one row per day.
    last_day = F.max("until").over(Window.partitionBy())
    day_after_previous = F.date_add(F.lag("until").over(Window.orderBy("until")), 1)
    gap_start = F.coalesce(
        day_after_previous, F.least("until", F.date_sub(last_day, min_days - 1))
    )
    gaps = counts.withColumns(
        {
            "gap": F.datediff("until", gap_start),
            "last_day": last_day,
            "is_first": day_after_previous.isNull(),
        }
    )
    offset = F.col("back")
    day = F.date_sub("until", "back")
    return gaps.withColumn("back", F.explode(F.sequence(F.lit(0), "gap"))).select(
        day.alias("day"),
        F.when(offset == 0, F.col("count")).otherwise(0).alias("actual_orders"),
        F.datediff("last_day", day).alias("age"),
        (~F.col("is_first") | (offset == 0)).alias("is_open"),
    )


def backtest(orders: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return actual and forecast orders for the last `horizon_days`, training on earlier days."""
    all_days, age = Window.partitionBy(), F.col("age")
    train_orders = F.when(
        F.col("is_open") & (age >= horizon_days), F.col("actual_orders")
    )
    weekday_avg = F.avg(train_orders).over(Window.partitionBy(F.dayofweek("day")))
    deseasonalized = F.try_divide(train_orders, "weekday_factor")
    is_recent = age.between(horizon_days, horizon_days + LEVEL_DAYS - 7)
    week_level = F.avg(deseasonalized + F.col("growth") * age).over(
        Window.orderBy(age).rowsBetween(0, 6)
    )
    fitted = (
        count_daily_orders(orders, horizon_days)
        .withColumn(
            "weekday_factor",
            F.try_divide(weekday_avg, F.avg(train_orders).over(all_days)),
        )
        .withColumn(
            "growth", F.zeroifnull(F.regr_slope(deseasonalized, -age).over(all_days))
        )
        .withColumn("week_level", F.when(is_recent, week_level))
        .withColumn("level", F.median("week_level").over(all_days))
    )
    forecast = (F.col("level") - F.col("growth") * age) * F.col("weekday_factor")
    return fitted.filter(age < horizon_days).select(
        "day",
        "actual_orders",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_orders"),
    )


def daily_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast on the last four weeks of the initial export."""
    return backtest(get_deduplicated_rows(read_staging(spark, data_dir), ORDERS))
