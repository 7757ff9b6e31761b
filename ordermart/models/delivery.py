"""Predict an order's lead time and late-delivery risk at purchase time.

Models train on orders purchased and delivered before a cutoff, and score all orders purchased on or
after it. To avoid leakage, a scored order's features never use its status or post-purchase dates.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import day_of, days_between
from ordermart.functions.logic import holds
from ordermart.functions.orders import is_on_time, lead_time_days
from ordermart.operators.joins import lookup
from ordermart.operators.linear import fit_linear_score
from ordermart.schemas.staging import (
    CUSTOMERS,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    ITEMS,
    ORDERS,
    PURCHASED_AT,
    SELLERS,
    SHIPPED_AT,
    STATE_CODES,
)
from ordermart.sources.exports import StagingTables, read_staging
from ordermart.sources.scratch import Scratch, materialize
from ordermart.warehouse.proposals import get_deduplicated_rows

DEFAULT_CUTOFF = date(2024, 7, 1)

NUMERIC_FEATURES = ("log_promised_days", "is_local", "seller_slowness")
CATEGORICAL_FEATURES = ("destination", "origin", "season")

# Smooth each seller's history with this many average orders, shrinking small samples to the mean.
SELLER_PRIOR_ORDERS = 3
REGULARIZATION = 0.005
MAX_PREDICTION_DAYS = 3650

# Round predictions, since further digits depend on the summation order of the training rows.
DECIMALS = 6


def build_order_features(
    staging: StagingTables, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a row of features and labels per training or scored order, flagged by `is_training`."""
    is_scored = day_of(PURCHASED_AT) >= cutoff
    is_training = holds(~is_scored & (day_of(DELIVERED_AT) < cutoff))
    orders = get_deduplicated_rows(staging, ORDERS).filter(is_scored | is_training)

    # For orders with multiple sellers, use the seller of the first item.
    first_seller = F.min_by("seller_id", "order_item_id").alias("seller_id")
    order_sellers = (
        get_deduplicated_rows(staging, ITEMS).groupBy("order_id").agg(first_seller)
    )
    orders = orders.join(order_sellers, "order_id", "left")
    for table in (CUSTOMERS, SELLERS):
        orders = lookup(
            orders, get_deduplicated_rows(staging, table), table.key, "left"
        )

    base_features = orders.select(
        "order_id",
        "seller_id",
        is_training.alias("is_training"),
        F.isnotnull(ESTIMATED_DELIVERY_AT).alias("has_estimate"),
        _log_days(days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT)).alias(
            "log_promised_days"
        ),
        holds(F.col("customer_state") == F.col("seller_state")).alias("is_local"),
        _encode_state("customer_state").alias("destination"),
        _encode_state("seller_state").alias("origin"),
        F.month(PURCHASED_AT).alias("season"),
        F.when(is_training, _log_days(days_between(PURCHASED_AT, SHIPPED_AT))).alias(
            "log_handling_days"
        ),
        lead_time_days().alias("lead_time_days"),
        (~is_on_time()).alias("is_late"),
    )
    # Training and scoring both read the features, so materialize them to avoid recomputing joins.
    with Scratch(base_features.sparkSession) as scratch:
        return materialize(
            _with_historical_features(scratch.materialize(base_features))
        )


def _with_historical_features(orders: DataFrame) -> DataFrame:
    """Add `seller_slowness` and impute missing `log_promised_days` from training-set statistics."""
    training = orders.filter("is_training")
    mean_exprs = [
        F.avg(f"log_{name}_days").alias(name) for name in ("handling", "promised")
    ]
    global_means = training.agg(F.struct(*mean_exprs)).scalar()
    seller_stats = training.groupBy("seller_id").agg(
        F.count("log_handling_days").alias("shipped"),
        F.sum("log_handling_days").alias("handling"),
    )

    # Leave-one-out: like scored orders, training orders are excluded from their own seller stats.
    order_handling = F.col("log_handling_days")
    n_other_orders = F.col("shipped") - order_handling.isNotNull().cast("int")
    excess_handling = (
        F.col("handling")
        - F.zeroifnull(order_handling)
        - n_other_orders * F.col("usual.handling")
    )
    return (
        lookup(orders, seller_stats, "seller_id", "left")
        .withColumn("usual", global_means)
        .withColumns(
            {
                "seller_slowness": F.zeroifnull(
                    excess_handling / (n_other_orders + SELLER_PRIOR_ORDERS)
                ),
                "log_promised_days": F.coalesce(
                    "log_promised_days", "usual.promised", F.lit(0.0)
                ),
            }
        )
        .drop("seller_id", "usual", "shipped", "handling", "log_handling_days")
    )


def predict_lateness_risk(features: DataFrame) -> DataFrame:
    """Return the predicted `risk`, and `is_late` if known, for scored orders with an estimate.

    With no training data, the risk defaults to 0.5.
    """
    with_estimate = features.filter("has_estimate")
    training = with_estimate.filter("is_training").withColumn(
        "label", F.col("is_late").cast("double")
    )
    estimator = LogisticRegression(family="binomial", regParam=REGULARIZATION, tol=1e-4)
    log_odds = fit_linear_score(
        training,
        estimator,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        untrained=F.lit(0.0),
    )
    risk = F.round(1 / (1 + F.exp(-log_odds)), DECIMALS)
    return with_estimate.filter(~F.col("is_training")).select(
        "order_id", "is_late", risk.alias("risk")
    )


def predict_lead_times(
    features: DataFrame, longest_days: float = MAX_PREDICTION_DAYS
) -> DataFrame:
    """Return `predicted_days`, and `lead_time_days` if known, for scored orders.

    The model is fit on a log scale, so it targets typical deliveries and is robust to outliers that
    take months. With no training data, it falls back to the promised lead time. Predictions are
    clipped to [0, `longest_days`] so that a mistyped estimate cannot produce extreme values.
    """
    training = features.filter("is_training").withColumn(
        "label", _log_days(F.col("lead_time_days"))
    )
    estimator = LinearRegression(solver="normal", regParam=REGULARIZATION)
    log_promised_days = F.col("log_promised_days")
    days = F.expm1(
        fit_linear_score(
            training,
            estimator,
            NUMERIC_FEATURES,
            CATEGORICAL_FEATURES,
            untrained=log_promised_days,
        )
    )
    clipped_days = F.least(F.greatest(days, F.lit(0)), F.lit(longest_days))
    return features.filter(~F.col("is_training")).select(
        "order_id",
        "lead_time_days",
        F.round(clipped_days, DECIMALS).alias("predicted_days"),
    )


def _log_days(days: Column) -> Column:
    return F.log1p(F.when(days < 0, 0).otherwise(days))


def _encode_state(column: str) -> Column:
    """Encode a state as its 1-based index in `STATE_CODES`, or 0 if it is null or invalid."""
    return F.zeroifnull(
        F.array_position(F.lit(list(STATE_CODES)), F.upper(F.trim(column)))
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict late-delivery risk for the initial export's orders purchased on or after `cutoff`."""
    return predict_lateness_risk(
        build_order_features(read_staging(spark, data_dir), cutoff)
    )


def lead_time_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    longest_days: float = MAX_PREDICTION_DAYS,
) -> DataFrame:
    """Predict days to delivery for the initial export's orders purchased on or after `cutoff`."""
    return predict_lead_times(
        build_order_features(read_staging(spark, data_dir), cutoff), longest_days
    )
