"""Seller analytics: revenue (`receita`), ABC classification and service metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.analytics.reviews import get_valid_reviews
from ordermart.functions.logic import first_matching_label
from ordermart.functions.money import money_sum, revenue
from ordermart.functions.orders import is_on_time
from ordermart.functions.ratios import true_percentage
from ordermart.operators.joins import lookup
from ordermart.operators.running import add_running_totals
from ordermart.schemas.staging import REVIEWS, SHIPPED_AT
from ordermart.schemas.warehouse import DIM_SELLER, FACT_ORDER_ITEM
from ordermart.sources.exports import StagingTables, read_staging
from ordermart.warehouse.star import Star, StarViews
from ordermart.warehouse.store import open_star

# A seller gets the first class whose threshold exceeds higher-ranked sellers' revenue share (%).
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def revenue_ranking(star: Star) -> DataFrame:
    """The revenue of every seller that has sold, highest first and an unknown one before that."""
    return _aggregate_seller_revenue(star).orderBy(
        F.desc_nulls_first("receita"), "seller_id"
    )


def abc_curve(star: Star) -> DataFrame:
    """Compute `position`, `cumulative_pct` and `abc_class` for sellers with positive revenue."""
    ranked = add_running_totals(
        _aggregate_seller_revenue(star).filter(F.col("receita") > 0),
        order_by=[F.desc("receita"), "seller_id"],
        totals={"position": F.lit(1), "earned": F.col("receita")},
    )
    preceding_revenue = F.col("earned") - F.col("receita")
    total_revenue = F.col("earned_total")
    class_conditions = {
        name: preceding_revenue * 100 < total_revenue * pct
        for name, pct in ABC_THRESHOLDS.items()
    }
    return ranked.select(
        "seller_id",
        "receita",
        "position",
        (F.col("earned").cast("double") / total_revenue.cast("double") * 100).alias(
            "cumulative_pct"
        ),
        first_matching_label(class_conditions).alias("abc_class"),
    )


def scorecard(staging: StagingTables) -> DataFrame:
    """Compute revenue, missed shipping deadlines, on-time rate and mean review score per seller.

    An order counts once for each of its sellers, using the mean score of its reviews. Requires
    full timestamps and reviews, which are only available in staging.
    """
    seller_orders = (
        StarViews(staging)[FACT_ORDER_ITEM]
        .groupBy("seller_id", "order_id")
        .agg(
            revenue().alias("revenue"),
            F.count_if(F.col(SHIPPED_AT) > F.col("shipping_limit_date")).alias(
                "missed_limits"
            ),
            F.max(is_on_time()).alias("is_on_time"),
        )
    )
    reviews = get_valid_reviews(staging[REVIEWS])
    order_scores = reviews.groupBy("order_id").agg(F.avg("review_score").alias("score"))
    return (
        lookup(seller_orders, order_scores, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("missed_limits").alias("missed_limits"),
            F.count("*").alias("order_count"),
            true_percentage(F.col("is_on_time")).alias("ontime_pct"),
            F.avg("score").alias("mean_score"),
        )
    )


def _aggregate_seller_revenue(star: Star) -> DataFrame:
    seller_totals = (
        star[FACT_ORDER_ITEM].groupBy("seller_sk").agg(revenue().alias("receita"))
    )
    return star.describe(seller_totals, DIM_SELLER, "seller_id").select(
        "seller_id", "receita"
    )


def seller_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """The revenue of every seller, highest first."""
    return revenue_ranking(open_star(spark, data_dir, warehouse_dir))


def seller_abc_curve(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign sellers to ABC classes using cumulative revenue thresholds of 80% and 95%."""
    return abc_curve(open_star(spark, data_dir, warehouse_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and service metrics for each seller in the first export."""
    return scorecard(read_staging(spark, data_dir))
