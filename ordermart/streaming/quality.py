"""Streaming data quality monitoring for order items and payments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import day_of
from ordermart.functions.logic import holds
from ordermart.functions.ratios import rounded_percentage
from ordermart.operators.frames import union_all
from ordermart.quality import rules
from ordermart.quality.reconciliation import TOTAL_COLUMNS, compute_order_totals
from ordermart.schemas.staging import ITEMS, PAYMENTS
from ordermart.schemas.types import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    MONEY_TOTAL,
    TEXT,
    build_schema,
)
from ordermart.sources.scratch import resolve_output_dir
from ordermart.sources.tables import UnkeyedTable
from ordermart.streaming.runner import CATCH_UP_TRIGGER, Pace, read_stream, run_stream

WINDOW_DAYS = 7
MONITORED_RULES = {
    "price_pass_pct": rules.PRICE_RULE,
    "freight_pass_pct": rules.FREIGHT_RULE,
}

WINDOWS_SCHEMA = build_schema(
    window_start=DATE,
    item_rows=BIGINT,
    **dict.fromkeys(MONITORED_RULES, DOUBLE),
    below_target=BOOLEAN,
)
MISMATCHES_SCHEMA = build_schema(
    order_id=TEXT, **dict.fromkeys(TOTAL_COLUMNS, MONEY_TOTAL)
)


def count_daily_passes(items: DataFrame) -> DataFrame:
    """Count total item rows and rows passing each monitored rule, by shipping limit `day`."""
    item_rules = rules.validity_rules()[ITEMS]
    return (
        items.filter(F.isnotnull("shipping_limit_date"))
        .groupBy(day_of("shipping_limit_date").alias("day"))
        .agg(
            F.count("*").alias("item_rows"),
            *(
                F.count_if(item_rules[rule]).alias(name)
                for name, rule in MONITORED_RULES.items()
            ),
        )
    )


def sliding_validity(daily_counts: DataFrame) -> DataFrame:
    """Compute pass rates over a sliding one-week window and flag windows that are `below_target`.

    Takes the output of `count_daily_passes` and explodes each day into the windows containing it.
    Using `F.window` would replicate every item row instead.
    """
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(WINDOW_DAYS - 1)))
    rates = {
        name: rounded_percentage(F.sum(name), F.sum("item_rows"))
        for name in MONITORED_RULES
    }
    return (
        daily_counts.withColumn("back", day_offset)
        .groupBy(F.date_sub("day", "back").alias("window_start"))
        .agg(
            F.sum("item_rows").alias("item_rows"),
            *(rate.alias(name) for name, rate in rates.items()),
            (F.least(*rates.values()) < rules.TARGET_PERCENTAGE).alias("below_target"),
        )
    )


def open_validity_table(spark: SparkSession, root: str) -> UnkeyedTable:
    """Open the published version of the weekly validity metrics table."""
    return UnkeyedTable.open(spark, f"{root}/quality/weekly_validity", WINDOWS_SCHEMA)


def open_mismatch_table(spark: SparkSession, root: str) -> UnkeyedTable:
    """Open the published table of orders with mismatched item and payment totals."""
    return UnkeyedTable.open(
        spark, f"{root}/quality/payment_mismatches", MISMATCHES_SCHEMA
    )


def update_mismatches(root: str, changed_totals: DataFrame, label: str) -> None:
    """Recheck orders whose totals changed, upserting mismatches and removing resolved ones."""
    table = open_mismatch_table(changed_totals.sparkSession, root)
    unchanged = table.read().join(changed_totals, "order_id", "left_anti")
    is_mismatch = (
        F.col("has_items") & F.col("has_payments") & ~holds(rules.totals_agree())
    )
    table.replaced(
        union_all([unchanged, changed_totals.filter(is_mismatch)]), label
    ).publish()


def stream_validity_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Monitor price and freight pass rates over a sliding week, flagging windows below target."""
    root = resolve_output_dir(spark, output_dir)

    def publish_metrics(daily_counts: DataFrame, label: str) -> None:
        open_validity_table(spark, root).replaced(
            sliding_validity(daily_counts), label
        ).publish()

    items = read_stream(spark, data_dir, ITEMS.name, ITEMS.schema, pace)
    run_stream(
        count_daily_passes(items),
        publish_metrics,
        f"{root}/checkpoints/validity",
        pace,
        "complete",
    )
    return open_validity_table(spark, root).read()


def stream_payment_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Reconcile the item and payment streams and return the orders with mismatched totals."""
    root = resolve_output_dir(spark, output_dir)
    items, payments = (
        read_stream(spark, data_dir, table.name, table.schema, pace)
        for table in (ITEMS, PAYMENTS)
    )
    write_batch = partial(update_mismatches, root)
    run_stream(
        compute_order_totals(items, payments),
        write_batch,
        f"{root}/checkpoints/reconciliation",
        pace,
    )
    return open_mismatch_table(spark, root).read()
