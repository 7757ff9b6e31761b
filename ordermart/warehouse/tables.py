"""Jobs that build or upsert one warehouse table and return its stored rows.

`*_build` loads the first export in `data_dir`; `*_upsert` also merges every later export.
Tables are written to `output_dir`, or to a new subdirectory of the shared checkpoint directory.
Within an export, identical rows are deduplicated, and rows with a null or conflicting key are
quarantined.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas.types import KeyedTable
from ordermart.schemas.warehouse import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDER_ITEM,
    FACT_PAYMENT,
)
from ordermart.sources.exports import (
    Export,
    read_all_exports,
    parse_export_date,
    read_first_export,
)
from ordermart.sources.merged_tables import LOAD_ID
from ordermart.warehouse.load import load_exports
from ordermart.warehouse.star import Star, get_items_with_natural_ids
from ordermart.warehouse.store import Warehouse


def dim_date_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension, with one row per date found in orders, items or reviews."""
    return _load_star(
        spark, [read_first_export(spark, data_dir)], DIM_DATE, output_dir
    )[DIM_DATE]


def dim_customer_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension, with one surrogate key per account."""
    return _load_star(
        spark, [read_first_export(spark, data_dir)], DIM_CUSTOMER, output_dir
    )[DIM_CUSTOMER]


def dim_seller_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the seller dimension, with one surrogate key per seller."""
    return _load_star(
        spark, [read_first_export(spark, data_dir)], DIM_SELLER, output_dir
    )[DIM_SELLER]


def dim_product_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product dimension with English category names and one surrogate key per product."""
    return _load_star(
        spark, [read_first_export(spark, data_dir)], DIM_PRODUCT, output_dir
    )[DIM_PRODUCT]


def fact_order_item_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the order item fact and return it with the natural keys of its three dimensions."""
    star = _load_star(
        spark, [read_first_export(spark, data_dir)], FACT_ORDER_ITEM, output_dir
    )
    return get_items_with_natural_ids(star)


def fact_payment_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the payment fact, with one row per order and payment, using the purchase date."""
    return _load_star(
        spark, [read_first_export(spark, data_dir)], FACT_PAYMENT, output_dir
    )[FACT_PAYMENT]


def dim_date_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert dates from all exports; `added_on` is the export date for rows added after the first."""
    warehouse = Warehouse.at(spark, output_dir)
    exports = read_all_exports(spark, data_dir)
    dates_df = (
        load_exports(warehouse, exports, [DIM_DATE])
        .table(DIM_DATE)
        .read(with_load_id=True)
    )
    return dates_df.select(
        *DIM_DATE.columns, parse_export_date(F.col(LOAD_ID)).alias("added_on")
    )


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert customers from all exports, keeping each column's latest non-null value."""
    return _load_star(
        spark, read_all_exports(spark, data_dir), DIM_CUSTOMER, output_dir
    )[DIM_CUSTOMER]


def dim_seller_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sellers from all exports, keeping each column's latest non-null value."""
    return _load_star(spark, read_all_exports(spark, data_dir), DIM_SELLER, output_dir)[
        DIM_SELLER
    ]


def dim_product_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert products from all exports, keeping each column's latest non-null value.

    A product that moves to an untranslated category therefore keeps its old English name.
    """
    return _load_star(
        spark, read_all_exports(spark, data_dir), DIM_PRODUCT, output_dir
    )[DIM_PRODUCT]


def fact_order_item_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert order items from all exports, applying their corrections.

    The latest export overwrites price, freight, status and delivery date, even with null.
    Customer, seller, product and the other dates keep the values from their first load.
    """
    star = _load_star(
        spark, read_all_exports(spark, data_dir), FACT_ORDER_ITEM, output_dir
    )
    return get_items_with_natural_ids(star)


def fact_payment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert payments from all exports, updating type, installments and value but not the date."""
    return _load_star(
        spark, read_all_exports(spark, data_dir), FACT_PAYMENT, output_dir
    )[FACT_PAYMENT]


def _load_star(
    spark: SparkSession,
    exports: Iterable[Export],
    table: KeyedTable,
    output_dir: str | None,
) -> Star:
    return load_exports(Warehouse.at(spark, output_dir), exports, [table]).star()
