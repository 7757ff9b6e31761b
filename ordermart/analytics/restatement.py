"""Summary table of monthly average order value (ticket), updated incrementally after each load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import extract_date_parts, truncate_to_month
from ordermart.functions.money import divide_amount, item_amount, money_sum
from ordermart.operators.frames import union_all
from ordermart.operators.joins import prefilter
from ordermart.operators.merge import BEFORE, INSERTED, UPDATED
from ordermart.schemas.types import (
    BIGINT,
    MONEY_TOTAL,
    SMALLINT,
    KeyedTable,
    build_schema,
)
from ordermart.schemas.warehouse import FACT_ORDER_ITEM
from ordermart.sources.exports import read_all_exports
from ordermart.sources.merged_tables import MergedTable
from ordermart.warehouse.load import ExportLoad, pair_with_successors
from ordermart.warehouse.store import Warehouse

# `priced_items` distinguishes revenue that has become null from revenue that sums to zero.
MONTHLY_TICKET = KeyedTable(
    "monthly_ticket",
    build_schema(
        year=SMALLINT,
        month=SMALLINT,
        order_count=BIGINT,
        priced_items=BIGINT,
        revenue=MONEY_TOTAL,
        ticket_medio=MONEY_TOTAL,
    ),
    key=("year", "month"),
    overwritten=("order_count", "priced_items", "revenue", "ticket_medio"),
)


def refresh_monthly_tickets(warehouse: Warehouse) -> MergedTable:
    """Incrementally refresh the monthly summary from the order item fact, one load at a time.

    Amounts are read only for the items that a load inserted or updated. Loads rolled back in the
    fact table are also rolled back in the summary.
    """
    items = warehouse.table(FACT_ORDER_ITEM)
    ticket_table = MergedTable.open(
        warehouse.spark, f"{warehouse.root}/summaries", MONTHLY_TICKET
    )
    ticket_table = ticket_table.following(items.load_ids())
    for load_id in items.load_ids():
        if not ticket_table.has(load_id):
            monthly_totals = _aggregate_monthly_totals(
                union_all([ticket_table.read(), _changes(items, load_id)])
            )
            ticket_table = ticket_table.merged(monthly_totals, load_id).publish()
    return ticket_table.publish()


def get_restatements(ticket_table: MergedTable) -> DataFrame:
    """Return new months and months with a changed order count or revenue, per 0-based `load_no`."""
    is_unchanged = F.struct("order_count", "revenue") == F.struct(
        f"{BEFORE}.order_count", f"{BEFORE}.revenue"
    )
    return (
        ticket_table.journal([INSERTED, UPDATED])
        .filter(~is_unchanged)
        .select(ticket_table.load_number().alias("load_no"), *MONTHLY_TICKET.columns)
        .drop("priced_items")
    )


def _changes(items: MergedTable, load_id: str) -> DataFrame:
    """Compute a load's deltas to the monthly totals. Updated items contribute new minus old."""
    month = truncate_to_month("purchase_date_id").alias("purchase_month")
    new_amount = item_amount()
    old_amount = F.col(BEFORE)["price"] + F.col(BEFORE)["freight_value"]
    amount_deltas = items.journal([INSERTED, UPDATED], [load_id]).select(
        month,
        (_non_null_indicator(new_amount) - _non_null_indicator(old_amount)).alias(
            "priced_items"
        ),
        (F.zeroifnull(new_amount) - F.zeroifnull(old_amount)).alias("revenue"),
    )
    order_deltas = _get_new_orders(items, load_id).withColumn("order_count", F.lit(1))

    date_parts = extract_date_parts("purchase_month")
    deltas = union_all([amount_deltas, order_deltas]).filter(
        F.isnotnull("purchase_month")
    )
    return deltas.withColumns({name: date_parts[name] for name in MONTHLY_TICKET.key})


def _get_new_orders(items: MergedTable, load_id: str) -> DataFrame:
    """Return orders whose first item in a `purchase_month` was inserted by the given load."""
    month = truncate_to_month("purchase_date_id").alias("purchase_month")
    previous_load_ids = items.load_ids()[: items.load_ids().index(load_id)]
    inserted = items.journal([INSERTED], [load_id]).select(month, "order_id")
    existing = items.journal([INSERTED], previous_load_ids).select(month, "order_id")
    already_counted = prefilter(
        existing, inserted.select("order_id"), items.counts(load_id)[INSERTED]
    )
    return inserted.distinct().join(
        already_counted.distinct(), inserted.columns, "left_anti"
    )


def _non_null_indicator(amount: Column) -> Column:
    return amount.isNotNull().cast("int")


def _aggregate_monthly_totals(partial_totals: DataFrame) -> DataFrame:
    monthly_totals = partial_totals.groupBy(*MONTHLY_TICKET.key).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("priced_items").alias("priced_items"),
        F.when(F.sum("priced_items") > 0, money_sum("revenue")).alias("revenue"),
    )
    return monthly_totals.withColumn(
        "ticket_medio", divide_amount("revenue", "order_count")
    )


def monthly_ticket_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all exports, refreshing the monthly summary after each, and report the restatements."""
    warehouse = Warehouse.at(spark, output_dir)
    for export, successors in pair_with_successors(read_all_exports(spark, data_dir)):
        ExportLoad(warehouse, export, [FACT_ORDER_ITEM], supersedes=successors).run()
        ticket_table = refresh_monthly_tickets(warehouse)
    return get_restatements(ticket_table)
