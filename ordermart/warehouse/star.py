"""Expose the star schema to reports as one DataFrame per fact and dimension table."""

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import extract_date_parts
from ordermart.operators.joins import lookup
from ordermart.operators.keys import filter_accepted
from ordermart.schemas.types import KeyedTable
from ordermart.schemas.warehouse import DIM_DATE, ENTITY_DIMENSIONS, FACT_ORDER_ITEM
from ordermart.sources.exports import StagingTables
from ordermart.sources.merged_tables import MergedTable
from ordermart.warehouse.proposals import propose_items
from ordermart.warehouse.steps import STEP_BY_TABLE


class Star:
    """Fact and dimension DataFrames, indexed by table definition: `star[FACT_ORDER_ITEM]`.

    Reports take a `Star`, so the same code runs on a persisted warehouse (`Warehouse.star`) and on
    views over a single export (`StarViews`).
    """

    def __init__(self, open_table: Callable[[KeyedTable], DataFrame]) -> None:
        self._open_table = cache(open_table)

    def __getitem__(self, table: KeyedTable) -> DataFrame:
        return self._open_table(table)

    def describe(
        self, df: DataFrame, dimension: KeyedTable, *columns: str
    ) -> DataFrame:
        """Enrich `df` with dimension columns by joining on the surrogate key."""
        join_key = dimension.surrogate_key
        return lookup(df, self[dimension].select(join_key, *columns), join_key)

    def carried(self, dimension: KeyedTable, *columns: str) -> list[str]:
        """Return the denormalized fact columns, if any, that let `describe` skip the join."""
        return []

    def dated(self, fact: KeyedTable, *date_parts: str) -> DataFrame:
        """Return the facts that have a purchase date, with the given date parts added."""
        dates_df = self[DIM_DATE].select(
            F.col("date_id").alias("purchase_date_id"), *date_parts
        )
        return self[fact].join(dates_df, "purchase_date_id")

    def differing(
        self, other: "Star", table: KeyedTable
    ) -> tuple[DataFrame, DataFrame]:
        """Return a table's rows from `self` and `other`, covering at least the keys that differ."""
        return self[table], other[table]


class StoredStar(Star):
    """A snapshot of a persisted warehouse, pinned to one version of each table."""

    def __init__(self, open_version: Callable[[KeyedTable], MergedTable]) -> None:
        self._version = cache(open_version)
        super().__init__(lambda table: self._version(table).read())

    def differing(self, other: Star, table: KeyedTable) -> tuple[DataFrame, DataFrame]:
        if not isinstance(other, StoredStar):
            return super().differing(other, table)
        version = self._version(table)
        other_version = other._version(table)
        diff_filter = version.keys_apart_from(other_version)
        return version.read(key_filter=diff_filter), other_version.read(
            key_filter=diff_filter
        )


class StarViews(Star):
    """Unpersisted views equivalent to loading `staging` into an empty warehouse.

    Dimensions use their natural keys as surrogate keys. Facts have no surrogate key of their own,
    but retain the natural keys and full timestamps that persisted facts omit. Columns of the
    `described` dimensions are denormalized onto the facts, so `describe` needs no second join for
    them. The other dimensions are used only to check the items' referential integrity.
    """

    def __init__(
        self, staging: StagingTables, described: Collection[KeyedTable] = ()
    ) -> None:
        super().__init__(self._derive)
        self._staging = staging
        self._only_checked = set(ENTITY_DIMENSIONS.values()) - set(described)

    def describe(
        self, df: DataFrame, dimension: KeyedTable, *columns: str
    ) -> DataFrame:
        if columns == dimension.key:
            return df.withColumn(columns[0], F.col(dimension.surrogate_key))
        denormalized_cols = self.carried(dimension, *columns)
        if denormalized_cols and set(denormalized_cols) <= set(df.columns):
            return df.withColumns(
                dict(zip(columns, map(F.col, denormalized_cols), strict=True))
            )
        return super().describe(df, dimension, *columns)

    def carried(self, dimension: KeyedTable, *columns: str) -> list[str]:
        if dimension in self._only_checked:
            return []
        return [f"{dimension.name}_{name}" for name in columns]

    def dated(self, fact: KeyedTable, *date_parts: str) -> DataFrame:
        date_exprs = extract_date_parts("purchase_date_id")
        dated_df = self[fact].filter(F.isnotnull("purchase_date_id"))
        return dated_df.withColumns({name: date_exprs[name] for name in date_parts})

    def _derive(self, table: KeyedTable) -> DataFrame:
        if table is FACT_ORDER_ITEM:
            return filter_accepted(
                propose_items(self._staging, self._as_parent, self._only_checked)
            )
        accepted_df = filter_accepted(
            STEP_BY_TABLE[table].propose(self._staging, self._as_parent)
        )
        if table in ENTITY_DIMENSIONS.values():
            return accepted_df.withColumn(table.surrogate_key, F.col(table.key[0]))
        return accepted_df

    def _as_parent(self, table: KeyedTable) -> DataFrame:
        column_mapping = {name: f"{table.name}_{name}" for name in table.mutable}
        return self[table].withColumnsRenamed(column_mapping)


def get_items_with_natural_ids(star: Star) -> DataFrame:
    """Return the persisted item fact with its customer, seller and product natural keys added."""
    items_df = star[FACT_ORDER_ITEM]
    dimensions = ENTITY_DIMENSIONS.values()
    for dimension in dimensions:
        items_df = star.describe(items_df, dimension, *dimension.key)
    key_cols = FACT_ORDER_ITEM.not_null
    other_cols = [name for name in FACT_ORDER_ITEM.columns if name not in key_cols]
    return items_df.select(
        *key_cols, *(dimension.key[0] for dimension in dimensions), *other_cols
    )
