"""Order review analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import days_between
from ordermart.operators.joins import lookup
from ordermart.schemas.staging import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    ORDERS,
    REVIEWS,
)
from ordermart.sources.exports import StagingTables, read_staging
from ordermart.warehouse.proposals import get_deduplicated_rows

SCORE_RANGE = (1, 5)
LOW_SCORE_THRESHOLD = 2


def get_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a valid score, deduplicated on all columns since IDs are not unique."""
    return reviews.filter(F.col("review_score").between(*SCORE_RANGE)).distinct()


def scores_by_lateness(staging: StagingTables) -> DataFrame:
    """Aggregate reviews by `days_late`, the calendar days from estimated to actual delivery."""
    days_late = days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT).alias("days_late")
    orders = (
        get_deduplicated_rows(staging, ORDERS).select("order_id", days_late).dropna()
    )
    return (
        lookup(get_valid_reviews(staging[REVIEWS]), orders, "order_id")
        .groupBy("days_late")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("review_score").alias("mean_score"),
            F.count_if(F.col("review_score") <= LOW_SCORE_THRESHOLD).alias(
                "low_scores"
            ),
            F.count_if(F.col("review_comment_message") != "").alias("with_message"),
        )
    )


def review_score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by delivery delay in the first export."""
    return scores_by_lateness(read_staging(spark, data_dir))
