"""Track order state across the stream of exports and report overdue orders.

An order's state is its row in the latest export that has no conflicting rows for it. A conflict can
arrive in a later micro-batch and revert the order to an earlier state, so all versions are
retained. Each micro-batch recomputes state only for the orders it contains.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import days_between
from ordermart.functions.orders import is_abandoned
from ordermart.operators.joins import lookup, prefilter
from ordermart.operators.keys import ACCEPTED, resolve_keys
from ordermart.schemas.staging import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    LATER_EXPORTS_SCHEMA,
    ORDERS,
)
from ordermart.schemas.types import DATE, KeyedTable, extended
from ordermart.sources.exports import FIRST_LOAD_ID, LATER_EXPORTS, read_staging
from ordermart.sources.merged_tables import MergedTable
from ordermart.sources.scratch import resolve_output_dir
from ordermart.sources.tables import UnkeyedTable
from ordermart.streaming.runner import CATCH_UP_TRIGGER, Pace, read_stream, run_stream

# An order row plus its export date, which is null for the initial export.
VERSION_SCHEMA = extended(ORDERS.schema, export_date=DATE)
STATE_COLUMNS = ("export_date", *ORDERS.columns[1:])
ORDER_STATES = KeyedTable(
    "states", VERSION_SCHEMA, ORDERS.key, overwritten=STATE_COLUMNS
)


def get_latest_states(versions: DataFrame) -> DataFrame:
    """Return each order's latest state, or nulls if every export has conflicting rows for it."""
    resolved = resolve_keys(
        versions.filter(F.isnotnull("order_id")), ORDERS.key, ["export_date"]
    )
    latest = F.max(F.when(F.col(ACCEPTED), F.struct(*STATE_COLUMNS)))
    return (
        resolved.groupBy("order_id")
        .agg(latest.alias("state"))
        .select("order_id", "state.*")
    )


@dataclass(frozen=True)
class OrderTracker:
    """The version history and latest state of all orders, stored under `<root>/orders`."""

    spark: SparkSession
    root: str

    def record(self, versions: DataFrame, label: str) -> None:
        """Append order rows with their `export_date` and upsert state. Idempotent per label."""
        history = self._versions().appended(versions, label).publish()
        batch_keys = versions.select("order_id").dropna()
        key_filter = partial(prefilter, keys=batch_keys, key_count=batch_keys.count())
        if len(history.folders()) > 1:
            candidates = key_filter(history.read())
            versions = lookup(candidates, batch_keys.distinct(), "order_id", "semi")
        self._states().merged(get_latest_states(versions), label, key_filter).publish()

    def overdue(self) -> DataFrame:
        """Return open orders past their estimated delivery date as of the latest export."""
        as_of_date = self._versions().read().agg(F.max("export_date")).scalar()
        open_orders = (
            self._states().read().filter(F.isnull(DELIVERED_AT) & ~is_abandoned())
        )
        return open_orders.select(
            "order_id",
            "order_status",
            F.col("export_date").alias("last_export"),
            days_between(ESTIMATED_DELIVERY_AT, as_of_date).alias("days_overdue"),
        ).filter(F.col("days_overdue") > 0)

    def _versions(self) -> UnkeyedTable:
        return UnkeyedTable.open(
            self.spark, f"{self.root}/orders/versions", VERSION_SCHEMA
        )

    def _states(self) -> MergedTable:
        return MergedTable.open(self.spark, f"{self.root}/orders", ORDER_STATES)


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Bootstrap from the initial export, stream the later exports, and return overdue orders."""
    tracker = OrderTracker(spark, resolve_output_dir(spark, output_dir))
    initial_orders = read_staging(spark, data_dir)[ORDERS]
    tracker.record(
        initial_orders.withColumn("export_date", F.lit(None).cast(DATE)), FIRST_LOAD_ID
    )

    # Keep rows without an order: they are nearly empty and may carry the latest export date.
    export_stream = read_stream(
        spark, data_dir, LATER_EXPORTS, LATER_EXPORTS_SCHEMA, pace
    )
    versions = export_stream.select(f"{ORDERS.export_field}.*", "export_date")
    run_stream(versions, tracker.record, f"{tracker.root}/checkpoints/orders", pace)
    return tracker.overdue()
