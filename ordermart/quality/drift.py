"""Data drift detection. A source can change its codes or units and still pass every rule."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.logic import unpivot_metrics
from ordermart.functions.ratios import percentage
from ordermart.operators.frames import union_all
from ordermart.operators.joins import lookup
from ordermart.schemas.staging import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from ordermart.schemas.types import MONEY, StagingTable
from ordermart.sources.exports import (
    StagingTables,
    read_later_exports,
    read_staging,
    unpack_exports,
)
from ordermart.sources.scratch import materialize

MONITORED_COLUMNS = {
    CUSTOMERS: ("customer_state",),
    SELLERS: ("seller_state",),
    PRODUCTS: ("product_category_name",),
    ORDERS: ("order_status",),
    ITEMS: ("price", "freight_value"),
    PAYMENTS: ("payment_type", "payment_installments", "payment_value"),
    REVIEWS: ("review_score",),
}


def value_drift(baseline: StagingTables, exports: StagingTables) -> DataFrame:
    """Measure the drift from the baseline for each monitored column (`subject`) of each export.

    `moved_pct` is the total variation distance: the percentage of the export's rows that would
    have to change value for the distributions to match, from 0 (identical) to 100 (disjoint).
    `new_values` counts the values absent from the baseline, and `rising_value` is the value whose
    share grew most, by `rise_pct` percentage points. Null is treated as a regular value.

    Amounts are binned by order of magnitude, so everything from 10.00 to 99.99 counts as "10".
    """
    baseline_df = _shares(baseline).select(
        "subject", "value", F.col("share").alias("usual_share")
    )
    joined_df = lookup(
        _shares(exports), baseline_df, ["subject", "value"], "left", nulls_match=True
    )
    share_delta = F.col("share") - F.zeroifnull("usual_share")
    max_increase = F.max(F.struct(share_delta.alias("rise"), "value"))
    return joined_df.groupBy(*exports.scope, "subject").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.greatest(share_delta, F.lit(0.0))).alias("moved_pct"),
        F.count_if(F.isnull("usual_share")).alias("new_values"),
        max_increase["value"].alias("rising_value"),
        max_increase["rise"].alias("rise_pct"),
    )


def _shares(staging: StagingTables) -> DataFrame:
    """Return each value's `count` and percentage `share` within its scope and `subject`."""
    group_cols = [*staging.scope, "subject"]
    unpivoted_df = union_all(
        staging[table].select(*staging.scope, _unpivot_monitored_columns(table))
        for table in MONITORED_COLUMNS
    )
    counts_df = materialize(unpivoted_df.groupBy(*group_cols, "value").count())
    totals_df = counts_df.groupBy(group_cols).agg(F.sum("count").alias("total"))
    return lookup(counts_df, totals_df, group_cols).withColumn(
        "share", percentage("count", "total")
    )


def _unpivot_monitored_columns(table: StagingTable) -> Column:
    def to_category(name: str) -> Column:
        is_amount = table.schema[name].dataType == MONEY
        return (
            (_order_of_magnitude(F.col(name)) if is_amount else F.col(name))
            .cast("string")
            .alias("value")
        )

    exprs_by_subject = {
        f"{table.name}.{name}": [to_category(name)] for name in MONITORED_COLUMNS[table]
    }
    return unpivot_metrics("subject", exprs_by_subject)


def _order_of_magnitude(amount: Column) -> Column:
    """Round an amount toward zero to a signed power of ten, or 0 if its magnitude is below 1."""
    integer_part = amount.cast("bigint")
    num_digits = F.length(F.abs(integer_part).cast("string"))
    return (F.sign(integer_part) * F.pow(10, num_digits - 1)).cast("bigint")


def export_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value distributions of each later export with those of the first."""
    baseline = read_staging(spark, data_dir)
    return value_drift(
        baseline,
        unpack_exports(read_later_exports(spark, data_dir), baseline, ["export_date"]),
    )
