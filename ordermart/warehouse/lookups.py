"""Aggregate totals for one day, seller or product from the item fact's lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import revenue
from ordermart.operators.frames import union_all
from ordermart.schemas.warehouse import ENTITY_DIMENSIONS, FACT_ORDER_ITEM
from ordermart.sources.exports import read_all_exports, read_first_export
from ordermart.warehouse.load import ExportLoad, load_exports, pair_with_successors
from ordermart.warehouse.slices import LOOKUP_COLUMNS, ItemSlices, LookupValue
from ordermart.warehouse.star import Star
from ordermart.warehouse.store import Warehouse


def compute_slice_totals(
    slices: ItemSlices, values: dict[str, LookupValue], after: str | None = None
) -> DataFrame:
    """Return item, order and delivery counts and revenue per slice, omitting empty slices."""
    totals_df = union_all(
        slices.read(lookup_name, value, after).agg(
            F.lit(lookup_name).alias("lookup"),
            F.lit(value).cast("string").alias("lookup_value"),
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count("delivered_customer_date_id").alias("delivered_items"),
            revenue().alias("revenue"),
        )
        for lookup_name, value in values.items()
    )
    return totals_df.filter(F.col("item_count") > 0)


def _get_default_lookup_values(star: Star, *, busiest: bool) -> dict[str, LookupValue]:
    """Return the latest purchase date and the maximum seller and product ids.

    If `busiest` is set, select the seller and product with the most items instead.
    """
    facts_df = star[FACT_ORDER_ITEM]
    agg_exprs = [F.max("purchase_date_id").alias("purchase_date")]
    for lookup_name in ("seller", "product"):
        dimension = ENTITY_DIMENSIONS[lookup_name]
        column = LOOKUP_COLUMNS[lookup_name]
        counts_df = star.describe(
            facts_df.groupBy(dimension.surrogate_key).count(), dimension, column
        )
        default_expr = (
            F.min(F.struct(-F.col("count"), column))[column]
            if busiest
            else F.max(column)
        )
        agg_exprs.append(counts_df.agg(default_expr).scalar().alias(lookup_name))
    return facts_df.agg(*agg_exprs).first().asDict()


def fact_slice_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **values: LookupValue
) -> DataFrame:
    """Build the item fact's lookup tables and return totals for one slice of each.

    Choose the slices with `purchase_date=`, `seller=` and `product=`. Each defaults to the
    maximum value among the facts.
    """
    exports = [read_first_export(spark, data_dir)]
    slices = ItemSlices(
        load_exports(Warehouse.at(spark, output_dir), exports, [FACT_ORDER_ITEM])
    )
    slices.refresh()
    lookup_values = (
        _get_default_lookup_values(slices.warehouse.star(), busiest=False) | values
    )
    return compute_slice_totals(slices, lookup_values).drop("delivered_items")


def fact_slices_kept_current(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **values: LookupValue
) -> DataFrame:
    """Load every export and return totals for the same three slices as of each load.

    Choose the slices with `purchase_date=`, `seller=` and `product=`. They default to the first
    export's latest purchase date, and to its seller and product with the most items.
    """
    warehouse = Warehouse.at(spark, output_dir)
    totals_dfs = []
    slices = ItemSlices(warehouse)
    for load_no, (export, successors) in enumerate(
        pair_with_successors(read_all_exports(spark, data_dir))
    ):
        load = ExportLoad(warehouse, export, [FACT_ORDER_ITEM], supersedes=successors)
        load.run()
        if load_no == 0:
            slices.refresh()
            values = (
                _get_default_lookup_values(
                    warehouse.star(after=load.load_id), busiest=True
                )
                | values
            )
        load_totals_df = compute_slice_totals(slices, values, load.load_id)
        totals_dfs.append(load_totals_df.select(F.lit(load_no).alias("load_no"), "*"))
    return union_all(totals_dfs)
