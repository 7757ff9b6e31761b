"""Revenue (price plus freight) by purchase date, across all order statuses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.money import divide_amount, money_sum, coalesce_zero, revenue
from ordermart.schemas.warehouse import FACT_ORDER_ITEM
from ordermart.warehouse.star import Star
from ordermart.warehouse.store import open_star


def average_ticket(star: Star) -> DataFrame:
    """Compute monthly average order value (`ticket_medio`), sorted by `year` and `month`."""
    monthly_averages = (
        star.dated(FACT_ORDER_ITEM, "year", "month")
        .groupBy("year", "month")
        .agg(
            divide_amount(revenue(), F.count_distinct("order_id")).alias("ticket_medio")
        )
    )
    return monthly_averages.orderBy("year", "month")


def calendar_totals(star: Star) -> DataFrame:
    """Roll up item counts, order counts and amounts by `level`: month, quarter, year and total.

    Only monthly totals are computed from the fact table; higher levels sum the monthly totals.
    """
    period_cols = ["year", "quarter", "month"]
    agg_exprs = {
        "item_count": F.count("*"),
        "order_count": F.count_distinct("order_id"),
        "merchandise": money_sum("price"),
        "freight": money_sum("freight_value"),
        "revenue": revenue(),
    }
    monthly_totals = (
        star.dated(FACT_ORDER_ITEM, *period_cols)
        .groupBy(period_cols)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    level = F.lit([*reversed(period_cols), "total"])[
        F.bit_count(F.grouping_id())
    ].alias("level")
    period_totals = monthly_totals.rollup(*period_cols).agg(
        level, *(F.sum(name).alias(name) for name in agg_exprs)
    )
    return period_totals.select("level", *period_cols, *agg_exprs)


def weekly_trend(star: Star) -> DataFrame:
    """Compute revenue per ISO week, its week-over-week change and a rolling four-week total.

    Weeks without sales have no output row and count as 0 in the window calculations.
    """
    weekly_totals = (
        star.dated(FACT_ORDER_ITEM)
        .groupBy(F.trunc("purchase_date_id", "week").alias("week_start"))
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            coalesce_zero(revenue()).alias("revenue"),
        )
    )

    def sum_over_weeks(start_offset: int, end_offset: int) -> Column:
        # An unpartitioned window is safe here because there is at most one row per week.
        window = Window.orderBy(F.unix_date("week_start")).rangeBetween(
            7 * start_offset, 7 * end_offset
        )
        return coalesce_zero(F.sum("revenue").over(window))

    return weekly_totals.select(
        "week_start",
        F.extract(F.lit("yearofweek"), "week_start").cast("smallint").alias("iso_year"),
        F.weekofyear("week_start").cast("smallint").alias("week"),
        "order_count",
        "revenue",
        (F.col("revenue") - sum_over_weeks(-1, -1)).alias("revenue_change"),
        sum_over_weeks(-3, 0).alias("revenue_4_weeks"),
    )


def average_ticket_by_month(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the average order value for each purchase month."""
    return average_ticket(open_star(spark, data_dir, warehouse_dir))


def revenue_calendar_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report orders, merchandise and freight by month, with quarterly, yearly and grand totals."""
    return calendar_totals(open_star(spark, data_dir, warehouse_dir))


def weekly_revenue_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report weekly revenue with its week-over-week change and rolling four-week total."""
    return weekly_trend(open_star(spark, data_dir, warehouse_dir))
