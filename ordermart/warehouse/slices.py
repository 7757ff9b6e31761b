"""Copies of the item fact table optimized for point lookups by day, seller or product.

These lookup tables act as secondary indexes. Each is partitioned by hash bucket, so a lookup lists
only one directory, and sorted by its lookup column, so Parquet statistics allow page skipping.

Once they exist, every load appends its inserted and updated rows. A fact's date, seller and product
are immutable, so all its versions are in the same slice, and a lookup returns the latest.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup as joined
from ordermart.operators.joins import prefilter
from ordermart.operators.merge import INSERTED, UPDATED
from ordermart.schemas.types import INT, TEXT, extended
from ordermart.schemas.warehouse import ENTITY_DIMENSIONS, FACT_ORDER_ITEM
from ordermart.session import run_in_parallel
from ordermart.sources.merged_tables import MergedTable
from ordermart.sources.tables import UnkeyedTable
from ordermart.warehouse.store import Warehouse

LOOKUP_COLUMNS = {
    "purchase_date": "purchase_date_id",
    "seller": "seller_id",
    "product": "product_id",
}

# Scale the bucket count with load size to limit the number of rows that a lookup scans.
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 50_000_000

# Each write task sorts about this many rows in memory and writes one file per bucket.
ROWS_PER_WRITER = 500_000

SLICE_SCHEMA = extended(
    FACT_ORDER_ITEM.schema, customer_id=TEXT, seller_id=TEXT, product_id=TEXT
)
_COPY_SCHEMA = extended(SLICE_SCHEMA, load_no=INT, bucket=INT, buckets=INT)

LookupValue = date | str | None


@dataclass(frozen=True)
class ItemSlices:
    """The three lookup tables for a warehouse's item fact, stored under `<root>/slices`."""

    warehouse: Warehouse

    def refresh(self) -> None:
        """Create the lookup tables or append missing loads. Later loads keep them up to date."""
        fact = self.warehouse.table(FACT_ORDER_ITEM)
        tables = [
            self._copy(lookup_name).following(fact.load_ids())
            for lookup_name in LOOKUP_COLUMNS
        ]
        for load_id in fact.load_ids():
            if not all(table.has(load_id) for table in tables):
                tables = self._extended(tables, fact, load_id)

    def keep_current(self) -> None:
        """Call `refresh` if any lookup table exists."""
        if any(
            self._copy(lookup_name).version.number for lookup_name in LOOKUP_COLUMNS
        ):
            self.refresh()

    def read(
        self, lookup_name: str, value: LookupValue, after: str | None = None
    ) -> DataFrame:
        """Read the facts for one `purchase_date`, `seller` or `product`.

        `value` is a natural key. Pass a load id as `after` to read as of that load. Loads that were
        interrupted before updating the lookup table are read from the fact table, so results are
        never stale.
        """
        column, table = LOOKUP_COLUMNS[lookup_name], self._copy(lookup_name)
        if not table.version.number:
            raise FileNotFoundError(
                f"{table.path} has not been written; call refresh()"
            )
        fact = self.warehouse.table(FACT_ORDER_ITEM).as_after(after)
        table = table.following(fact.load_ids())

        lookup_value = F.lit(value).cast(SLICE_SCHEMA[column].dataType)
        df = (
            table.read()
            .filter(F.col("bucket") == _hash_bucket(lookup_value))
            .drop("bucket", "buckets")
        )
        if missing_load_ids := [
            load_id for load_id in fact.load_ids() if not table.has(load_id)
        ]:
            df = df.unionByName(self._changes(fact, missing_load_ids))
        is_latest = F.col("load_no") == F.max("load_no").over(
            Window.partitionBy("fact_id")
        )
        versions_df = df.filter(F.col(column) == lookup_value).withColumn(
            "is_latest", is_latest
        )
        latest_df = (
            versions_df.filter("is_latest") if fact.total(UPDATED) else versions_df
        )
        return latest_df.select(*SLICE_SCHEMA.fieldNames())

    def _copy(self, lookup_name: str) -> UnkeyedTable:
        path = f"{self.warehouse.root}/slices/by_{lookup_name}"
        return UnkeyedTable.open(
            self.warehouse.spark, path, _COPY_SCHEMA, ["bucket", "buckets"]
        )

    def _extended(
        self, tables: list[UnkeyedTable], fact: MergedTable, load_id: str
    ) -> list[UnkeyedTable]:
        def append_rows(
            df: DataFrame, table: UnkeyedTable, column: str
        ) -> UnkeyedTable:
            with_bucket_count_df = df.withColumn("buckets", F.lit(bucket_count))
            bucketed_df = with_bucket_count_df.withColumn(
                "bucket", _hash_bucket(F.col(column))
            )
            # Including `fact_id` in the range key spreads a skewed seller's rows across tasks.
            sort_cols = ["bucket", "buckets", column, "fact_id"]
            # Shuffle only with many buckets, where one file per task per bucket would cost more.
            if bucket_count > MIN_BUCKETS:
                partitioned_df = bucketed_df.repartitionByRange(*sort_cols)
            else:
                partitioned_df = bucketed_df.coalesce(row_count // ROWS_PER_WRITER + 1)
            return table.appended(
                partitioned_df.sortWithinPartitions(*sort_cols), load_id
            ).publish()

        row_count = _count_changed_rows(fact, [load_id])
        bucket_count = max(MIN_BUCKETS, row_count // ROWS_PER_BUCKET)
        # The last join is on product, so write that table first and derive the others from it.
        *other_targets, product_target = zip(
            tables, LOOKUP_COLUMNS.values(), strict=True
        )
        product_table = append_rows(self._changes(fact, [load_id]), *product_target)
        write_tasks = [
            partial(append_rows, product_table.read(load_id), *target)
            for target in other_targets
        ]
        return [*run_in_parallel(self.warehouse.spark, write_tasks), product_table]

    def _changes(self, fact: MergedTable, load_ids: list[str]) -> DataFrame:
        """Return the rows that these loads inserted or updated, with natural keys and `load_no`."""
        enriched_df = changes_df = fact.journal([INSERTED, UPDATED], load_ids)
        for dimension in ENTITY_DIMENSIONS.values():
            join_key = dimension.surrogate_key
            key_map_df = (
                self.warehouse.table(dimension)
                .journal([INSERTED])
                .select(join_key, *dimension.key)
            )
            prefiltered_df = prefilter(
                key_map_df,
                changes_df.select(join_key),
                _count_changed_rows(fact, load_ids),
            )
            enriched_df = joined(enriched_df, prefiltered_df, join_key)
        return enriched_df.select(
            *SLICE_SCHEMA.fieldNames(), fact.load_number().alias("load_no")
        )


def _count_changed_rows(fact: MergedTable, load_ids: list[str]) -> int:
    return sum(
        counts[INSERTED] + counts[UPDATED] for counts in map(fact.counts, load_ids)
    )


def _hash_bucket(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), "buckets").cast("int")
