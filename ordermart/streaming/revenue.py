"""Incrementally maintain a table of revenue by purchase date from a stream of order items."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import day_of
from ordermart.functions.money import money_sum, revenue
from ordermart.operators.frames import union_all
from ordermart.operators.joins import prefilter
from ordermart.schemas.staging import ITEMS, ORDERS, PURCHASED_AT
from ordermart.schemas.types import BIGINT, DATE, MONEY_TOTAL, build_schema
from ordermart.sources.exports import read_staging
from ordermart.sources.scratch import Scratch, resolve_output_dir
from ordermart.sources.tables import UnkeyedTable
from ordermart.streaming.runner import CATCH_UP_TRIGGER, Pace, read_stream, run_stream
from ordermart.warehouse.proposals import get_deduplicated_rows

DAILY_SCHEMA = build_schema(purchase_date=DATE, item_count=BIGINT, revenue=MONEY_TOTAL)

# Duplicates of a row are spread over this many salt buckets before the final deduplication.
NUM_SALTS = 1024


def deduplicate_stream(stream_df: DataFrame, *output_cols: str) -> DataFrame:
    """Deduplicate a stream on all columns, emitting `output_cols` when a row is first seen.

    The checkpointed state holds a digest of every row seen, so replaying a batch yields the same
    rows. Duplicates are first dropped within each salt to avoid skew from heavily repeated rows.
    """
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    digest = F.unhex(F.sha2(F.to_json(F.struct(*stream_df.columns), json_options), 256))
    salt = F.spark_partition_id() % NUM_SALTS
    salted = stream_df.select(
        *output_cols, digest.alias("_digest"), salt.alias("_salt")
    )
    return (
        salted.dropDuplicates(["_digest", "_salt"])
        .dropDuplicates(["_digest"])
        .select(*output_cols)
    )


def open_daily_revenue_table(spark: SparkSession, root: str) -> UnkeyedTable:
    """Open the published version of the daily revenue table."""
    return UnkeyedTable.open(spark, f"{root}/summaries/daily_revenue", DAILY_SCHEMA)


def add_items(
    root: str, purchase_dates: DataFrame, items: DataFrame, label: str
) -> None:
    """Add a batch of items to the totals by purchase date, unless it was already applied."""
    daily_table = open_daily_revenue_table(items.sparkSession, root)
    if daily_table.has(label):
        return
    order_totals = items.groupBy("order_id").agg(
        F.count("*").alias("item_count"), revenue().alias("revenue")
    )
    filtered_dates = prefilter(purchase_dates, items.select("order_id"), items.count())
    daily_totals = (
        union_all([daily_table.read(), order_totals.join(filtered_dates, "order_id")])
        .groupBy("purchase_date")
        .agg(
            F.sum("item_count").alias("item_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
    daily_table.replaced(daily_totals, label).publish()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Deduplicate the item stream and aggregate item counts and revenue by purchase date.

    Orders are a static table, so they are cleaned once rather than for every micro-batch.
    """
    root = resolve_output_dir(spark, output_dir)
    orders = get_deduplicated_rows(read_staging(spark, data_dir), ORDERS)
    purchase_dates = orders.select(
        "order_id", day_of(PURCHASED_AT).alias("purchase_date")
    ).dropna()
    raw_items = read_stream(spark, data_dir, ITEMS.name, ITEMS.schema, pace)
    items = deduplicate_stream(raw_items, "order_id", "price", "freight_value")
    with Scratch(spark) as scratch:
        write_batch = partial(add_items, root, scratch.materialize(purchase_dates))
        run_stream(
            items, write_batch, f"{root}/checkpoints/daily_revenue", pace, "append"
        )
    return open_daily_revenue_table(spark, root).read()
