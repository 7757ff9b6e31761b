"""Data quality trends by export and by purchase month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import days_between, truncate_to_month
from ordermart.functions.orders import is_on_time, lead_time_days
from ordermart.functions.ratios import pass_percentage, rounded_percentage
from ordermart.operators.frames import literal_frame, union_all
from ordermart.operators.measures import format_key_label
from ordermart.quality import metrics, rules
from ordermart.schemas.staging import ENTITY_TABLES, ORDERS, PURCHASED_AT
from ordermart.schemas.types import DATE, DOUBLE, TEXT, extended, build_schema
from ordermart.sources.exports import (
    StagingTables,
    get_export_dates,
    read_later_exports,
    read_staging,
    unpack_exports,
)
from ordermart.sources.fingerprints import fingerprints
from ordermart.sources.scratch import resolve_output_dir
from ordermart.sources.tables import UnkeyedTable

HISTORY_PATH = "quality/history"
HISTORY_SCHEMA = build_schema(
    export_date=DATE, dimension=TEXT, metric=TEXT, value=DOUBLE
)

DAYS_BETWEEN_EXPORTS = 7


def export_metrics(exports: StagingTables, dates: Sequence[date]) -> DataFrame:
    """Compute all staging metrics for the given export dates from tables scoped by `export_date`.

    All exports are processed in a single pass. If an export has no rows to check, percentages
    default to null and duplicate counts to 0.
    """
    metrics_by_dimension = {
        "uniqueness": metrics.uniqueness(exports),
        "validity": metrics.validity(exports),
        "consistency": metrics.consistency(exports),
        "timeliness": metrics.timeliness(exports),
    }
    default_rows = [(day, *metric) for metric in _get_empty_metrics() for day in dates]
    metrics_df = union_all(
        [
            literal_frame(exports[ORDERS].sparkSession, default_rows, HISTORY_SCHEMA),
            *(
                df.withColumn("dimension", F.lit(name))
                for name, df in metrics_by_dimension.items()
            ),
        ]
    )
    return metrics_df.groupBy("export_date", "dimension", "metric").agg(
        F.max("value").alias("value")
    )


def _get_empty_metrics() -> list[tuple[str, str, float | None]]:
    validity_labels = [
        label
        for table_rules in rules.validity_rules().values()
        for label in table_rules
    ]
    consistency_labels = [
        *rules.delivery_rules(),
        rules.SHIPPING_LIMIT_RULE,
        rules.PAYMENT_RULE,
    ]
    return [
        *(
            ("uniqueness", format_key_label(table.name, table.key), 0.0)
            for table in ENTITY_TABLES
        ),
        *(("validity", label, None) for label in validity_labels),
        *(("consistency", label, None) for label in consistency_labels),
        ("timeliness", rules.ON_TIME_METRIC, None),
    ]


def monthly_order_quality(orders: DataFrame) -> DataFrame:
    """Compute rule pass rates and timeliness by purchase month; null months form one group."""
    delivery_checks = rules.delivery_rules()
    on_time = is_on_time()
    return orders.groupBy(truncate_to_month(PURCHASED_AT).alias("purchase_month")).agg(
        F.count("*").alias("order_rows"),
        pass_percentage(delivery_checks[rules.HAS_DATE_RULE]).alias("has_date_pct"),
        pass_percentage(delivery_checks[rules.AFTER_PURCHASE_RULE]).alias(
            "after_purchase_pct"
        ),
        rounded_percentage(F.count_if(on_time), F.count(on_time)).alias("ontime_pct"),
        F.avg(lead_time_days()).alias("mean_lead_days"),
    )


def arrival_delays(known_orders: DataFrame, later_orders: DataFrame) -> DataFrame:
    """Compute order counts and new-order arrival delays per `export_date` in `later_orders`.

    The delay is measured in the first export containing the order, from its earliest purchase
    timestamp to the export date. An order is late if it should have been in an earlier export.
    """
    orders = union_all([known_orders.select("order_id"), later_orders])
    orders_by_export = (
        orders.filter(F.isnotnull("order_id"))
        .groupBy("order_id", "export_date")
        .agg(F.min(PURCHASED_AT).alias(PURCHASED_AT))
    )
    # Each order has at most one row per export. Known orders have a null date, so they sort first.
    is_new = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("export_date")) == 1
    )
    delay = F.when(F.col("is_new"), days_between(PURCHASED_AT, "export_date"))
    return (
        orders_by_export.withColumn("is_new", is_new)
        .filter(F.isnotnull("export_date"))
        .groupBy("export_date")
        .agg(
            F.count("*").alias("orders_sent"),
            F.count_if("is_new").alias("new_orders"),
            F.count_if(delay > DAYS_BETWEEN_EXPORTS).alias("late_orders"),
            F.avg(delay).alias("mean_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def quality_by_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update metrics for new or changed exports and return each metric with its previous value."""
    path = f"{resolve_output_dir(spark, output_dir)}/{HISTORY_PATH}"
    history = UnkeyedTable.open(spark, path, extended(HISTORY_SCHEMA, fingerprint=TEXT))
    first_staging = read_staging(spark, data_dir)
    later_rows = read_later_exports(spark, data_dir)

    # Safe to collect: both results have one row per export.
    fingerprints_df = fingerprints(
        unpack_exports(later_rows, first_staging, ["export_date"]),
        ENTITY_TABLES,
        ["export_date"],
    )
    current_fingerprints = dict.fromkeys(get_export_dates(later_rows), "empty") | dict(
        fingerprints_df.collect()
    )
    stored_fingerprints = dict(
        history.read().select(fingerprints_df.columns).distinct().collect()
    )

    if changed_dates := [
        day
        for day in current_fingerprints
        if current_fingerprints[day] != stored_fingerprints.get(day)
    ]:
        needs_refresh = F.col("export_date").isin(changed_dates)
        new_metrics = export_metrics(
            unpack_exports(
                later_rows.filter(needs_refresh), first_staging, ["export_date"]
            ),
            changed_dates,
        )
        history_updates = new_metrics.join(
            literal_frame(
                spark, list(current_fingerprints.items()), fingerprints_df.schema
            ),
            "export_date",
        )
        history = history.replaced(
            union_all([history.read().filter(~needs_refresh), history_updates])
        ).publish()
    metric_window = Window.partitionBy("dimension", "metric").orderBy("export_date")
    previous_value = F.lag("value").over(metric_window).alias("previous_value")
    return history.read().select(*HISTORY_SCHEMA.fieldNames(), previous_value)


def order_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order quality metrics by purchase month for the first export."""
    return monthly_order_quality(read_staging(spark, data_dir)[ORDERS])


def export_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data freshness for each later export."""
    first_staging = read_staging(spark, data_dir)
    later_staging = unpack_exports(
        read_later_exports(spark, data_dir), first_staging, ["export_date"]
    )
    return arrival_delays(first_staging[ORDERS], later_staging[ORDERS])
