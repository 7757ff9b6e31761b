"""Revenue (`receita`) by English category name. Products without one are grouped under null.

Facts are pre-aggregated by product before the join to the product dimension, so best-selling
products do not skew the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import truncate_to_month
from ordermart.functions.money import money_sum, revenue
from ordermart.functions.ratios import percentage
from ordermart.schemas.warehouse import DIM_PRODUCT, FACT_ORDER_ITEM
from ordermart.sources.exports import read_all_exports
from ordermart.warehouse.load import load_exports
from ordermart.warehouse.star import Star
from ordermart.warehouse.store import Warehouse, open_star

CATEGORY = "category_name_en"


def category_revenue(star: Star) -> DataFrame:
    """Compute item count, distinct product count and revenue for each category with sales."""
    return _aggregate_by_category(star, star[FACT_ORDER_ITEM])


def top_categories(star: Star, count: int = 10) -> DataFrame:
    """Return the top categories by revenue with their `position`. Null revenue ranks first."""
    top_n = category_revenue(star).orderBy(*_revenue_sort_order()).limit(count)
    position = F.row_number().over(Window.orderBy(*_revenue_sort_order()))
    return top_n.select(position.alias("position"), CATEGORY, "receita")


def monthly_leaders(star: Star, count: int = 3) -> DataFrame:
    """Return the top categories per `purchase_month` with their share of monthly revenue."""
    facts = star.dated(FACT_ORDER_ITEM).withColumn(
        "purchase_month", truncate_to_month("purchase_date_id")
    )
    categories = _aggregate_by_category(star, facts, "purchase_month").filter(
        F.isnotnull("receita")
    )
    month_window = Window.partitionBy("purchase_month")
    return categories.select(
        "purchase_month",
        F.row_number()
        .over(month_window.orderBy(*_revenue_sort_order()))
        .alias("position"),
        CATEGORY,
        "receita",
        percentage("receita", F.sum("receita").over(month_window)).alias("share_pct"),
    ).filter(F.col("position") <= count)


def _aggregate_by_category(star: Star, facts: DataFrame, *group_cols: str) -> DataFrame:
    product_totals = facts.groupBy(
        *group_cols, "product_sk", *star.carried(DIM_PRODUCT, CATEGORY)
    ).agg(F.count("*").alias("item_count"), revenue().alias("receita"))
    return (
        star.describe(product_totals, DIM_PRODUCT, CATEGORY)
        .groupBy(*group_cols, CATEGORY)
        .agg(
            F.sum("item_count").alias("item_count"),
            F.count("*").alias("product_count"),
            money_sum("receita").alias("receita"),
        )
    )


def _revenue_sort_order() -> list[Column]:
    return [F.desc_nulls_first("receita"), F.asc_nulls_last(CATEGORY)]


def top_categories_by_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the top ten categories by revenue."""
    return top_categories(
        open_star(spark, data_dir, warehouse_dir, described=[DIM_PRODUCT])
    )


def monthly_category_leaders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the top three categories by revenue for each month."""
    return monthly_leaders(
        open_star(spark, data_dir, warehouse_dir, described=[DIM_PRODUCT])
    )


def category_revenue_after_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all exports, then aggregate corrected revenue by each product's current category."""
    warehouse = Warehouse.at(spark, output_dir)
    exports = read_all_exports(spark, data_dir)
    return category_revenue(load_exports(warehouse, exports, [FACT_ORDER_ITEM]).star())
