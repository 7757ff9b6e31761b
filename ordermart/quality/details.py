"""Drill-down reports on the entities, keys, columns and references that fail quality checks.

All staged rows are counted, including duplicates. Jobs check the first export of `data_dir`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.logic import any_null, any_of, holds
from ordermart.operators.constraints import (
    Constraint,
    constraint_report,
    foreign_key,
    not_null,
    unique,
)
from ordermart.operators.frames import union_all
from ordermart.operators.joins import lookup
from ordermart.operators.keys import standardize_key_columns
from ordermart.operators.profile import profile_columns
from ordermart.quality.metrics import count_shipping_limit_pairs
from ordermart.quality.rules import SHIPPING_LIMIT_RULE, delivery_rules, validity_rules
from ordermart.schemas.staging import ENTITY_TABLES, ORDERS, STAGING_TABLES
from ordermart.schemas.types import StagingTable
from ordermart.sources.exports import StagingTables, read_staging
from ordermart.sources.scratch import materialize


def rule_violations(staging: StagingTables) -> DataFrame:
    """Count `failing_rows` per `rule` and order, seller, customer or product id."""
    row_rules = {**validity_rules(), ORDERS: delivery_rules()}
    failure_dfs = [
        _get_rule_failures(staging[table], table.key[0], rules)
        for table, rules in row_rules.items()
    ]
    shipping_failures_df = count_shipping_limit_pairs(staging).select(
        F.lit(SHIPPING_LIMIT_RULE).alias("rule"),
        F.col("order_id").alias("entity_id"),
        F.col("misordered").alias("failing_rows"),
    )
    return (
        union_all([*failure_dfs, shipping_failures_df])
        .groupBy("rule", "entity_id")
        .agg(F.sum("failing_rows").cast("bigint").alias("failing_rows"))
        .filter(F.col("failing_rows") > 0)
    )


def _get_rule_failures(
    df: DataFrame, entity_id_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    failure_exprs = {name: ~holds(rule) for name, rule in rules.items()}
    failed_rules = F.array_compact(
        F.array(*(F.when(expr, name) for name, expr in failure_exprs.items()))
    )
    return df.filter(any_of(failure_exprs.values())).select(
        F.explode(failed_rules).alias("rule"),
        F.col(entity_id_col).alias("entity_id"),
        F.lit(1).alias("failing_rows"),
    )


def repeated_keys(staging: StagingTables) -> DataFrame:
    """Return each duplicate key with its number of distinct `versions` and the columns that differ.

    Keys containing a null are excluded. Duplicates are rare, so candidates are first found by key
    hash. Only those rows are shuffled in full, and hash collisions are resolved at that stage.
    """
    hashed_tables = {
        table: staging[table]
        .filter(~any_null(table.key))
        .withColumn("key_hash", F.xxhash64(F.lit(table.name), *table.key))
        for table in ENTITY_TABLES
    }
    hashes_df = union_all(df.select("key_hash") for df in hashed_tables.values())
    duplicate_hashes_df = materialize(
        hashes_df.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    return union_all(
        _compare_versions(lookup(df, duplicate_hashes_df, "key_hash", "semi"), table)
        for table, df in hashed_tables.items()
    )


def _compare_versions(df: DataFrame, table: StagingTable) -> DataFrame:
    versions_df = df.groupBy(*table.columns).count()
    differing_cols = [
        F.when(_has_multiple_values(name), name)
        for name in table.columns
        if name not in table.key
    ]
    return (
        versions_df.groupBy(standardize_key_columns(table.key))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
        )
        .filter(F.col("row_count") > 1)
        .select(F.lit(table.name).alias("table_name"), "*")
    )


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that is true if a column has multiple distinct values, including null."""
    return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)


def get_staging_constraints() -> list[Constraint]:
    """Return the not-null, unique and foreign key constraints for the staging tables."""
    return [
        *(
            not_null(table.name, column)
            for table in ENTITY_TABLES
            for column in table.key
        ),
        *(unique(table.name, table.key, subject=table.name) for table in ENTITY_TABLES),
        *(
            foreign_key(table.name, column, parent.name, column)
            for table in STAGING_TABLES
            for column, parent in table.parents.items()
        ),
    ]


def constraint_violations(staging: StagingTables) -> DataFrame:
    """Count the rows that violate each constraint from `get_staging_constraints`."""
    return constraint_report(_get_tables_by_name(staging), get_staging_constraints())


def column_profile(staging: StagingTables) -> DataFrame:
    """Count the nulls, empty strings and distinct values in each column of each staging table."""
    return profile_columns(_get_tables_by_name(staging))


def _get_tables_by_name(staging: StagingTables) -> dict[str, DataFrame]:
    return {table.name: staging[table] for table in STAGING_TABLES}


def rule_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities that fail each validity or consistency rule."""
    return rule_violations(read_staging(spark, data_dir))


def duplicate_key_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate natural key, and whether its rows are identical or conflicting."""
    return repeated_keys(read_staging(spark, data_dir))


def staging_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate a not-null, unique or foreign key constraint before loading."""
    return constraint_violations(read_staging(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and uniqueness of every staged column."""
    return column_profile(read_staging(spark, data_dir))
