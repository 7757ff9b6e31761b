"""Product analytics: freight costs and market basket analysis."""

from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.logic import all_of
from ordermart.functions.money import item_amount
from ordermart.functions.ratios import percentage, weighted_mean
from ordermart.operators.cooccurrence import find_repeated_pairs
from ordermart.operators.joins import lookup
from ordermart.schemas.warehouse import DIM_PRODUCT, FACT_ORDER_ITEM, PRODUCT_MEASURES
from ordermart.sources.scratch import materialize
from ordermart.warehouse.star import Star
from ordermart.warehouse.store import open_star


def freight_by_weight(star: Star) -> DataFrame:
    """Compute mean freight and volume per item by 1 kg weight band (`weight_kg`).

    Missing or invalid weights are grouped under null. Items missing price or freight are excluded.
    """
    product_totals = (
        star[FACT_ORDER_ITEM]
        .filter(item_amount().isNotNull())
        .groupBy("product_sk")
        .agg(
            F.count("*").alias("items"),
            F.sum("freight_value").alias("freight"),
            F.sum(item_amount()).alias("billed"),
        )
    )
    weight, *sides = map(F.col, PRODUCT_MEASURES)
    weight_kg = F.when(weight > 0, F.floor(weight / 1000).cast("int"))
    volume = prod(side.cast("double") for side in sides)
    volume_litres = F.when(all_of(side > 0 for side in sides), volume / 1000)
    return (
        star.describe(product_totals, DIM_PRODUCT, *PRODUCT_MEASURES)
        .groupBy(weight_kg.alias("weight_kg"))
        .agg(
            F.sum("items").alias("item_count"),
            (F.sum("freight").cast("double") / F.sum("items")).alias("mean_freight"),
            percentage(F.sum("freight"), F.sum("billed")).alias("freight_share_pct"),
            weighted_mean(volume_litres, F.col("items")).alias("mean_litres"),
        )
    )


def bought_together(star: Star) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with no limit on basket size.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    order_products = star[FACT_ORDER_ITEM].select("order_id", "product_sk").distinct()
    with_product_ids = star.describe(order_products, DIM_PRODUCT, "product_id")
    baskets = materialize(with_product_ids.select("order_id", "product_id"))
    product_order_counts = baskets.groupBy("product_id").count()
    total_orders = baskets.agg(F.count_distinct("order_id")).scalar()

    pairs = find_repeated_pairs(baskets).toDF("product_a", "product_b", "order_count")
    for product_col, count_col in [
        ("product_a", "orders_a"),
        ("product_b", "orders_b"),
    ]:
        pairs = lookup(
            pairs, product_order_counts.toDF(product_col, count_col), product_col
        )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("order_count").cast("double") * total_orders / lift_denominator
    return pairs.select(
        "product_a",
        "product_b",
        "order_count",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def freight_by_weight_band(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report mean freight, mean volume and freight's share of the billed amount by weight band."""
    return freight_by_weight(open_star(spark, data_dir, warehouse_dir))


def products_bought_together(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report product pairs that are repeatedly bought in the same order."""
    return bought_together(open_star(spark, data_dir, warehouse_dir))
