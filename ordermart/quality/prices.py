"""Price outlier detection. Catches errors that static rules miss, such as a price 100x too high."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import to_cents, from_cents
from ordermart.operators.joins import lookup
from ordermart.operators.trimming import trim_outliers
from ordermart.schemas.staging import ITEMS, PRODUCTS
from ordermart.schemas.types import MONEY
from ordermart.sources.exports import StagingTables, read_staging
from ordermart.warehouse.proposals import get_deduplicated_rows

CATEGORY_COLUMN = "product_category_name"


def plausible_prices(staging: StagingTables, deviations: int = 3) -> DataFrame:
    """Return the range and mean of positive prices per category after trimming all outliers."""
    items = get_deduplicated_rows(staging, ITEMS).filter(F.col("price") > 0)
    enriched_items = lookup(
        items, get_deduplicated_rows(staging, PRODUCTS), "product_id"
    )
    trimmed_stats = trim_outliers(
        enriched_items.select(CATEGORY_COLUMN, to_cents("price").cast("bigint")),
        deviations,
    )
    return trimmed_stats.select(
        F.col("group").alias(CATEGORY_COLUMN),
        F.col("row_count").alias("item_count"),
        "kept_count",
        F.col("trims").alias("rounds"),
        from_cents(F.col("low")).cast(MONEY).alias("low_price"),
        from_cents(F.col("high")).cast(MONEY).alias("high_price"),
        (F.col("mean") / 100).alias("mean_price"),
    )


def price_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's price outlier bounds from the first export."""
    return plausible_prices(read_staging(spark, data_dir))
