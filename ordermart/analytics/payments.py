"""Payment method analytics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import truncate_to_month
from ordermart.functions.money import money_sum
from ordermart.functions.ratios import percentage
from ordermart.schemas.warehouse import FACT_PAYMENT
from ordermart.warehouse.star import Star
from ordermart.warehouse.store import open_star


def payment_mix(star: Star) -> DataFrame:
    """Aggregate payments by `purchase_month` and type. An order counts under each type it uses."""
    totals_by_type = (
        star.dated(FACT_PAYMENT)
        .groupBy(
            truncate_to_month("purchase_date_id").alias("purchase_month"),
            "payment_type",
        )
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("payment_value").alias("amount"),
            F.avg("payment_installments").alias("mean_installments"),
        )
    )
    monthly_total = F.sum("amount").over(Window.partitionBy("purchase_month"))
    *leading_cols, installments_col = totals_by_type.columns
    share = percentage("amount", monthly_total).alias("share_pct")
    return totals_by_type.select(*leading_cols, share, installments_col)


def payment_mix_by_month(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the monthly amount, share and mean installments for each payment type."""
    return payment_mix(open_star(spark, data_dir, warehouse_dir))
