"""Exact column profiling for arbitrary tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.logic import any_of
from ordermart.functions.ratios import rounded_percentage
from ordermart.operators.frames import union_all
from ordermart.operators.stacking import stack_columns


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its row, null, empty string, distinct and top value counts.

    Value frequencies for all columns are computed in one aggregation, so each table is scanned
    once, and partial aggregation reduces a skewed value to a single row per task.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    stacked_df = union_all(
        stack_columns(
            df, [([c], {"entry": columns.index((table, c))}) for c in df.columns]
        )
        for table, df in tables.items()
    )
    frequencies_df = stacked_df.groupBy(*stacked_df.columns).count()
    all_columns_df = stacked_df.sparkSession.range(len(columns), numPartitions=1).toDF(
        "entry"
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    is_null = F.col("has_null")
    column_index = F.col("entry").cast("int")
    is_empty = any_of(
        F.col(name) == "" for name, dtype in stacked_df.dtypes if dtype == "string"
    )
    table_names, column_names = map(list, zip(*columns, strict=True))
    profile_df = (
        union_all([frequencies_df, all_columns_df])
        .groupBy("entry")
        .agg(
            F.lit(table_names)[column_index].alias("table_name"),
            F.lit(column_names)[column_index].alias("column_name"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_rows_where(is_empty).alias("empty_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.zeroifnull(F.max(F.when(~is_null, F.col("count")))).alias("top_count"),
            rounded_percentage(count_rows_where(~is_null), F.sum("count")).alias(
                "completeness_pct"
            ),
        )
    )
    return profile_df.drop("entry")
