"""Upsert a stream of later exports into the warehouse.

Each export is treated as a single load, however its rows are batched: a late-arriving row may
conflict with an accepted row, or be the missing order of an earlier item. Rows are therefore kept
in a landing zone. When an export receives new rows, it is reloaded from there along with all
subsequent exports. Surrogate keys are preserved across reloads.

Reloading a large export on every micro-batch would be quadratic in its size. While the stream is
processing a backlog, the merge is therefore deferred until there are at least as many pending rows
as rows that would need re-merging, or until the stream catches up. This bounds the total number of
rows merged at three times the input size.
"""

from collections import Counter
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import truncate_to_month
from ordermart.operators.frames import union_all
from ordermart.schemas.staging import LATER_EXPORTS_SCHEMA
from ordermart.sources.exports import (
    LATER_EXPORTS,
    StagingTables,
    read_first_export,
    get_later_export,
)
from ordermart.sources.tables import UnkeyedTable
from ordermart.streaming.runner import CATCH_UP_TRIGGER, Pace, read_stream, run_stream
from ordermart.warehouse.load import ExportLoad, load_exports
from ordermart.warehouse.load_ids import export_of
from ordermart.warehouse.star import Star
from ordermart.warehouse.store import Warehouse, fact_amount_aggregates


@dataclass(frozen=True)
class LandingZone:
    """Stores rows received from later exports under `<root>/inbox`, with counts by export date."""

    warehouse: Warehouse
    first: StagingTables

    def receive(self, batch_df: DataFrame, label: str, *, may_wait: bool) -> None:
        """Append a batch idempotently and merge. With `may_wait`, small backlogs are deferred."""
        counts = {
            str(day): count
            for day, count in batch_df.groupBy("export_date").count().collect()
        }
        if counts:
            self._table().appended(batch_df, label, counts).publish()
            pending_counts, merged_counts = self._backlog()
            if not may_wait:
                self.merge(since=min(counts))
            elif _should_merge(pending_counts, merged_counts):
                self.merge(since=min(pending_counts))

    def catch_up(self) -> None:
        """Merge any pending rows and reload any exports that were rolled back."""
        pending_counts, merged_counts = self._backlog()
        loaded_exports = set(map(export_of, self.warehouse.tables()[-1].load_ids()))
        dates_to_merge = [day for day in self.days() if day not in loaded_exports]
        if pending_counts and not _should_merge(pending_counts, merged_counts):
            dates_to_merge += pending_counts
        if dates_to_merge:
            self.merge(since=min(dates_to_merge))

    def merge(self, since: str) -> None:
        """Merge exports dated `since` or later, with the same result as loading them in order."""
        received = self._table().read()
        export_dates = [day for day in self.days() if day >= since]
        exports = [
            get_later_export(received, self.first, date.fromisoformat(day))
            for day in export_dates
        ]
        load_exports(self.warehouse, exports)

    def days(self) -> list[str]:
        """Return the dates of the received exports in ascending order."""
        return sorted(
            {day for part in self._table().version.parts for day in part.counts}
        )

    def _backlog(self) -> tuple[Counter, Counter]:
        """Return pending and merged row counts by export date, as of the last batch's arrival."""
        pending_counts = Counter()
        merged_counts = Counter()
        for part in self._table().version.parts:
            if pending_counts and _should_merge(pending_counts, merged_counts):
                pending_counts, merged_counts = (
                    Counter(),
                    merged_counts + pending_counts,
                )
            pending_counts.update(part.counts)
        return pending_counts, merged_counts

    def _table(self) -> UnkeyedTable:
        path = f"{self.warehouse.root}/inbox"
        return UnkeyedTable.open(
            self.warehouse.spark, path, LATER_EXPORTS_SCHEMA, ["export_date"]
        )


def _should_merge(pending_counts: Counter, merged_counts: Counter) -> bool:
    earliest_date = min(pending_counts)
    return pending_counts.total() >= sum(
        count for day, count in merged_counts.items() if day >= earliest_date
    )


def monthly_fact_totals(star: Star) -> DataFrame:
    """Total each fact table's rows and amount by purchase month. Null dates form one group."""
    month = truncate_to_month("purchase_date_id").alias("purchase_month")
    return union_all(
        star[fact]
        .groupBy(F.lit(fact.name).alias("table_name"), month)
        .agg(F.count("*").alias("row_count"), amount.alias("amount"))
        for fact, amount in fact_amount_aggregates().items()
    )


def stream_warehouse_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Load the first export, upsert the stream of later exports, and return monthly fact totals."""
    warehouse = Warehouse.at(spark, output_dir)
    first_export = read_first_export(spark, data_dir)
    landing_zone = LandingZone(warehouse, first_export.staging)
    checkpoint_dir = f"{warehouse.root}/checkpoints/warehouse"
    ExportLoad(warehouse, first_export, supersedes=landing_zone.days()).run()
    stream_df = read_stream(spark, data_dir, LATER_EXPORTS, LATER_EXPORTS_SCHEMA, pace)
    run_stream(
        stream_df,
        partial(landing_zone.receive, may_wait=True),
        checkpoint_dir,
        replace(pace, every=None),
    )
    landing_zone.catch_up()
    if pace.every:
        run_stream(
            stream_df,
            partial(landing_zone.receive, may_wait=False),
            checkpoint_dir,
            pace,
        )
    return monthly_fact_totals(warehouse.star())
