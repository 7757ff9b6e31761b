"""Suggest categories for uncategorized products, the largest gap in data completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.grid_vote import predict_labels
from ordermart.schemas.staging import ITEMS, PRODUCTS
from ordermart.sources.exports import StagingTables, read_staging
from ordermart.sources.scratch import materialize
from ordermart.warehouse.proposals import get_deduplicated_rows

# Typical spread of each log-transformed feature in a general product catalog.
LOG_FEATURE_SCALES = {
    "product_weight_g": 1.0,
    "product_length_cm": 0.45,
    "product_height_cm": 0.45,
    "product_width_cm": 0.45,
    "usual_price": 1.0,
}


def suggest_categories(staging: StagingTables) -> DataFrame:
    """Return each product's `category_name` and a `predicted_category` based on similar products.

    Similarity uses weight, dimensions and price. A product's own category is excluded from its
    prediction, so labeled products can be used to evaluate the accuracy of the suggestions.
    """
    # The geometric mean is robust to mistyped prices. `ln` returns null for non-positive values.
    geometric_mean_price = F.exp(F.avg(F.ln("price")))
    prices = (
        staging[ITEMS]
        .groupBy("product_id")
        .agg(geometric_mean_price.alias("usual_price"))
    )
    products = get_deduplicated_rows(staging, PRODUCTS).join(
        prices, "product_id", "left"
    )
    features = products.select(
        "product_id",
        F.nullif("product_category_name", F.lit("")).alias("category_name"),
        *(
            (F.ln(name) / scale).alias(name)
            for name, scale in LOG_FEATURE_SCALES.items()
        ),
    )
    predictions = predict_labels(
        materialize(features), "product_id", "category_name", list(LOG_FEATURE_SCALES)
    )
    return predictions.withColumnRenamed("predicted", "predicted_category")


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product in the initial export."""
    return suggest_categories(read_staging(spark, data_dir))
