"""History of surrogate key assignments and value changes across loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.logic import unpivot_metrics
from ordermart.operators.frames import union_all
from ordermart.operators.joins import lookup
from ordermart.operators.merge import (
    ACCEPTED_OUTCOMES,
    BEFORE,
    INSERTED,
    OUTCOME,
    UPDATED,
)
from ordermart.schemas.staging import ITEMS, ORDERS
from ordermart.schemas.types import DATE, TEXT, KeyedTable, StagingTable, build_schema
from ordermart.schemas.warehouse import (
    DIM_CUSTOMER,
    ENTITY_DIMENSIONS,
    FACT_ORDER_ITEM,
    ITEM_DATE_COLUMNS,
)
from ordermart.sources.exports import (
    StagingTables,
    read_all_exports,
    parse_export_date,
    get_export_dates,
    read_later_exports,
    read_staging,
    build_staging_by_load,
    unpack_exports,
)
from ordermart.sources.merged_tables import LOAD_ID
from ordermart.sources.tables import UnkeyedTable
from ordermart.warehouse.load import load_exports
from ordermart.warehouse.star import StarViews
from ordermart.warehouse.store import Warehouse

CHANGE_LOG_SCHEMA = build_schema(
    export_date=DATE,
    dimension=TEXT,
    natural_id=TEXT,
    column_name=TEXT,
    old_value=TEXT,
    new_value=TEXT,
)
LOGGED_DIMENSIONS = ("customer", "seller")

# Item fact columns that are set on an item's first load and never updated by later exports.
IMMUTABLE_ITEM_COLUMNS = (
    "customer_id",
    "seller_id",
    "product_id",
    *(name for name in ITEM_DATE_COLUMNS if name not in FACT_ORDER_ITEM.mutable),
)


def key_assignments(warehouse: Warehouse) -> DataFrame:
    """Return the surrogate key stored for each accepted natural key, by dimension and load."""
    assignments = []
    for name, dimension in ENTITY_DIMENSIONS.items():
        table = warehouse.table(dimension)
        assignments.append(
            table.journal(ACCEPTED_OUTCOMES).select(
                F.lit(name).alias("dimension"),
                table.load_number().alias("load_no"),
                F.col(dimension.key[0]).alias("natural_id"),
                (F.col(OUTCOME) == INSERTED).alias("is_new"),
                F.col(dimension.surrogate_key).alias("surrogate_key"),
            )
        )
    return union_all(assignments)


def get_dimension_versions(warehouse: Warehouse, dimension: KeyedTable) -> DataFrame:
    """Return the SCD Type 2 history of a dimension for point-in-time reporting.

    Each `version` is valid from the export date `valid_from` (inclusive) to `valid_to` (exclusive).
    `valid_from` is null for the undated first export, and `valid_to` is null where `is_current`.
    """
    table = warehouse.table(dimension)
    valid_from = parse_export_date(F.col(LOAD_ID))
    # A row has at most one version per load, so the window partitions stay small.
    version_window = Window.partitionBy(dimension.surrogate_key).orderBy(
        table.load_number()
    )
    return table.journal([INSERTED, UPDATED]).select(
        *dimension.columns,
        F.row_number().over(version_window).alias("version"),
        valid_from.alias("valid_from"),
        F.lead(valid_from).over(version_window).alias("valid_to"),
        F.lead(LOAD_ID).over(version_window).isNull().alias("is_current"),
    )


def get_overwritten_values(
    warehouse: Warehouse, dimension_name: str, load_id: str
) -> DataFrame:
    """Return old and new values as strings for each dimension key and column a load changed."""
    dimension = ENTITY_DIMENSIONS[dimension_name]
    updates = warehouse.table(dimension).journal([UPDATED], [load_id])
    column_pairs = {
        name: (F.col(BEFORE)[name], F.col(name)) for name in dimension.mutable
    }
    id_cols = [
        parse_export_date(F.col(LOAD_ID)).alias("export_date"),
        F.lit(dimension_name).alias("dimension"),
        F.col(dimension.key[0]).alias("natural_id"),
    ]
    return _diff_columns(updates, id_cols, column_pairs, "old_value", "new_value")


def log_dimension_changes(
    warehouse: Warehouse, load_ids: Sequence[str]
) -> UnkeyedTable:
    """Idempotently append each load's customer and seller changes to the change log."""
    path = f"{warehouse.root}/audit/dimension_changes"
    change_log = UnkeyedTable.open(warehouse.spark, path, CHANGE_LOG_SCHEMA).following(
        load_ids
    )
    for load_id in load_ids:
        changes = (
            get_overwritten_values(warehouse, name, load_id)
            for name in LOGGED_DIMENSIONS
        )
        change_log = change_log.appended(union_all(changes), load_id).publish()
    return change_log


def ignored_corrections(staging_by_load: StagingTables) -> DataFrame:
    """Return immutable columns that differ between the first and last loads to accept an item.

    `staging_by_load` holds all exports, scoped by `load_no`, so the full history takes one pass.
    """
    immutable_values = F.struct(*IMMUTABLE_ITEM_COLUMNS)
    changed_items = (
        StarViews(staging_by_load)[FACT_ORDER_ITEM]
        .groupBy(*FACT_ORDER_ITEM.key)
        .agg(
            F.min_by(immutable_values, "load_no").alias("first"),
            F.max_by(immutable_values, "load_no").alias("last"),
        )
        .filter(F.col("first") != F.col("last"))
    )
    column_pairs = {
        name: (F.col("first")[name], F.col("last")[name])
        for name in IMMUTABLE_ITEM_COLUMNS
    }
    id_cols = [F.col(name) for name in FACT_ORDER_ITEM.key]
    return _diff_columns(
        changed_items, id_cols, column_pairs, "stored_value", "latest_value"
    )


def _filter_resent_orders(
    first_staging: StagingTables, later_staging: StagingTables
) -> StagingTables:
    """Filter the first export's orders and items to orders that reappear in a later export."""
    order_ids = later_staging[ORDERS].select("order_id").distinct()

    def open_table(table: StagingTable) -> DataFrame:
        if table in (ORDERS, ITEMS):
            return lookup(first_staging[table], order_ids, "order_id", "semi")
        return first_staging[table]

    return StagingTables(open_table)


def _diff_columns(
    df: DataFrame,
    id_cols: list[Column],
    column_pairs: dict[str, tuple[Column, Column]],
    old_alias: str,
    new_alias: str,
) -> DataFrame:
    string_pairs = {
        name: [old.cast("string").alias(old_alias), new.cast("string").alias(new_alias)]
        for name, (old, new) in column_pairs.items()
    }
    unpivoted = df.select(*id_cols, unpivot_metrics("column_name", string_pairs))
    return unpivoted.filter(~F.col(old_alias).eqNullSafe(F.col(new_alias)))


def surrogate_key_stability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the three entity dimensions from all exports and return key assignments per load."""
    warehouse = Warehouse.at(spark, output_dir)
    exports = read_all_exports(spark, data_dir)
    return key_assignments(load_exports(warehouse, exports, ENTITY_DIMENSIONS.values()))


def dimension_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customers and sellers from all exports and return the log of overwritten values."""
    warehouse = Warehouse.at(spark, output_dir)
    exports = read_all_exports(spark, data_dir)
    load_exports(
        warehouse, exports, [ENTITY_DIMENSIONS[name] for name in LOGGED_DIMENSIONS]
    )
    return log_dimension_changes(
        warehouse, warehouse.table(DIM_CUSTOMER).load_ids()[1:]
    ).read()


def dim_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customers from all exports and return each account's address and ID history."""
    warehouse = Warehouse.at(spark, output_dir)
    exports = read_all_exports(spark, data_dir)
    return get_dimension_versions(
        load_exports(warehouse, exports, [DIM_CUSTOMER]), DIM_CUSTOMER
    )


def frozen_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unapplied corrections to immutable item fact columns from exports in `data_dir`."""
    first_staging = read_staging(spark, data_dir)
    later_rows = read_later_exports(spark, data_dir)
    resent_staging = _filter_resent_orders(
        first_staging, unpack_exports(later_rows, first_staging)
    )
    return ignored_corrections(
        build_staging_by_load(resent_staging, later_rows, get_export_dates(later_rows))
    )
