"""On-disk warehouse storage: tables, quarantined rows and load history."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import money_sum, revenue
from ordermart.operators.frames import literal_frame, union_all
from ordermart.operators.keys import REASON
from ordermart.operators.merge import INSERTED, REJECTED, UNCHANGED, UPDATED
from ordermart.schemas.types import (
    BIGINT,
    MONEY_TOTAL,
    TEXT,
    KeyedTable,
    StagingTable,
    extended,
    build_schema,
)
from ordermart.schemas.warehouse import FACT_ORDER_ITEM, FACT_PAYMENT, WAREHOUSE_TABLES
from ordermart.session import run_in_parallel
from ordermart.sources.exports import read_staging
from ordermart.sources.merged_tables import LOAD_ID, MergedTable
from ordermart.sources.scratch import resolve_output_dir
from ordermart.sources.tables import UnkeyedTable
from ordermart.warehouse.load_ids import export_of, make_revision_id, parse_revision
from ordermart.warehouse.star import Star, StarViews, StoredStar

LOAD_HISTORY_SCHEMA = build_schema(
    load_id=TEXT,
    table_name=TEXT,
    inserted=BIGINT,
    updated=BIGINT,
    unchanged=BIGINT,
    retained=BIGINT,
    row_count=BIGINT,
    rejected=BIGINT,
)


def fact_amount_aggregates() -> dict[KeyedTable, Column]:
    """Return the aggregate expression for each fact table's total monetary amount."""
    return {FACT_ORDER_ITEM: revenue(), FACT_PAYMENT: money_sum("payment_value")}


@dataclass(frozen=True)
class Warehouse:
    """Access to the tables in `<root>/warehouse` and the rejected rows in `<root>/quarantine`."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open the warehouse at `root`, or an empty one in the shared checkpoint directory."""
        return cls(spark, resolve_output_dir(spark, root))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open the warehouse at `root`; raise if never loaded, so a bad path cannot look empty."""
        warehouse = cls(spark, root)
        if not any(table.merges() for table in warehouse.tables()):
            raise FileNotFoundError(f"no warehouse has been loaded into {root}")
        return warehouse

    def table(self, definition: KeyedTable) -> MergedTable:
        """Return the published version of a table, which is empty if it was never loaded."""
        return MergedTable.open(self.spark, f"{self.root}/warehouse", definition)

    def tables(self) -> list[MergedTable]:
        """Return the published versions of all tables, in load order."""
        return [self.table(definition) for definition in WAREHOUSE_TABLES]

    def quarantine(self, source: StagingTable) -> UnkeyedTable:
        """Return the table of unmodified rejected staging rows, with their reason and load id."""
        schema = extended(source.schema, **{REASON: TEXT, LOAD_ID: TEXT})
        return UnkeyedTable.open(
            self.spark, f"{self.root}/quarantine/{source.name}", schema
        )

    def dropped_rows(self, source: StagingTable, load_id: str) -> DataFrame:
        """Return the rows of a staging table that the given load quarantined."""
        return self.quarantine(source).read().filter(F.col(LOAD_ID) == load_id)

    def holds(self, load_id: str) -> bool:
        """Return whether a load has been published in all tables."""
        return all(table.has(load_id) for table in self.tables())

    def last_load_of(self, export_name: str) -> str:
        """Return the load id of an export's latest revision in any table, or of revision 0."""
        load_ids = {load_id for table in self.tables() for load_id in table.load_ids()}
        revisions = [
            parse_revision(load_id)
            for load_id in load_ids
            if export_of(load_id) == export_name
        ]
        return make_revision_id(export_name, max(revisions, default=0))

    def star(self, after: str | None = None) -> Star:
        """Return the published star schema, either current or as of the load id `after`."""
        return StoredStar(lambda definition: self.table(definition).as_after(after))

    def create_views(self) -> None:
        """Register each published table as a temporary view of the same name."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.definition.name)

    def compact(self) -> None:
        """Compact each table's journals into a single part without changing rows or keys."""
        for draft in run_in_parallel(
            self.spark, [table.compacted for table in self.tables()]
        ):
            draft.publish()

    def summary(self) -> DataFrame:
        """Compute each table's `row_count` and each fact's total `amount` from the stored rows."""
        star = self.star()
        return union_all(
            star[table].agg(
                F.lit(table.name).alias("table_name"),
                *_count_and_amount_aggregates(table),
            )
            for table in WAREHOUSE_TABLES
        )

    def load_history(self) -> DataFrame:
        """Return merge metrics per load and table, from the key counts recorded at write time.

        `retained` counts existing keys with no accepted row in that load; `row_count` is the
        table's size after the load.
        """
        rows = []
        for table in WAREHOUSE_TABLES:
            row_count = 0
            for merge in self.table(table).merges():
                inserted, updated, unchanged = (
                    merge.counts[name] for name in (INSERTED, UPDATED, UNCHANGED)
                )
                retained = row_count - updated - unchanged
                row_count = row_count + inserted
                counts = (
                    inserted,
                    updated,
                    unchanged,
                    retained,
                    row_count,
                    merge.counts[REJECTED],
                )
                rows.append((merge.label, table.name, *counts))
        return literal_frame(self.spark, rows, LOAD_HISTORY_SCHEMA)


def diff_warehouses(before: Star, after: Star) -> DataFrame:
    """Return per-table `inserted`, `updated` and `renumbered` counts, `row_count` and `amount`.

    Unlike `Warehouse.load_history`, this compares the stored rows directly.
    """
    metric_dfs = []
    for table in WAREHOUSE_TABLES:
        values = F.struct(
            *(name for name in table.columns if name != table.surrogate_key)
        )
        primary_key = F.col(table.primary_key[0])
        before_df, after_df = before.differing(after, table)
        baseline_df = before_df.select(
            *table.key, values.alias("_values"), primary_key.alias("_number")
        )
        change_aggregates = [
            F.lit(table.name).alias("table_name"),
            F.count_if(F.isnull("_values")).alias("inserted"),
            F.count_if(F.col("_values") != values).alias("updated"),
            F.count_if(F.col("_number") != primary_key).alias("renumbered"),
        ]
        metric_dfs.append(
            after_df.join(baseline_df, list(table.key), "left").agg(*change_aggregates)
        )
        metric_dfs.append(
            after[table].agg(change_aggregates[0], *_count_and_amount_aggregates(table))
        )
    partial_metrics_df = union_all(metric_dfs)
    metrics = [
        F.max(name).alias(name)
        for name in partial_metrics_df.drop("table_name").columns
    ]
    load_order = F.array_position(
        F.lit([t.name for t in WAREHOUSE_TABLES]), F.col("table_name")
    )
    return partial_metrics_df.groupBy("table_name").agg(*metrics).orderBy(load_order)


def _count_and_amount_aggregates(table: KeyedTable) -> list[Column]:
    amount = fact_amount_aggregates().get(table, F.lit(None).cast(MONEY_TOTAL))
    return [F.count("*").alias("row_count"), amount.alias("amount")]


def open_star(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    described: Collection[KeyedTable] = (),
) -> Star:
    """Open the star schema in `warehouse_dir` if given, else views over the export in `data_dir`.

    `described` lists the dimensions whose columns a report reads. It affects only the query plan.
    """
    if warehouse_dir is None:
        return StarViews(read_staging(spark, data_dir), described)
    return Warehouse.existing(spark, warehouse_dir).star()
