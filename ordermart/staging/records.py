"""Validate CSV records against their target schema and parse valid ones into typed columns."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.csv_fields import (
    parse_field,
    fits,
    has_valid_quoting,
    split_fields,
)
from ordermart.functions.logic import first_matching_label
from ordermart.schemas.staging import ITEMS, REVIEWS, STAGING_TABLES
from ordermart.schemas.types import TEXT, StagingTable
from ordermart.sources.csv_files import TOO_LONG
from ordermart.sources.exports import read_csv_records
from ordermart.sources.scratch import resolve_output_dir
from ordermart.staging.area import StagingArea


def is_data_record() -> Column:
    """Match non-header records. A file's first record is always treated as its header."""
    return F.col("record_no") != 1


def value_for_target_table(
    build_expr: Callable[[StagingTable], Column],
    tables: Sequence[StagingTable] = STAGING_TABLES,
) -> Column:
    """Return a column that evaluates `build_expr(table)` for each record's target table."""
    target = F.col("target_table")
    return F.coalesce(
        *(F.when(target == table.name, build_expr(table)) for table in tables)
    )


def validate_records(
    records: DataFrame,
    tables: Sequence[StagingTable] = STAGING_TABLES,
    *,
    fractional_seconds: bool = False,
) -> DataFrame:
    """Select the records for `tables` and validate each against its schema by field position.

    `reason` is null for headers and well-formed records. Otherwise it is the first failed check of
    `too_long` (exceeds the row size limit), `encoding` (not UTF-8), `quoting`, `field_count` and
    `value`. For `value`, `bad_column` names the leftmost column with an invalid value.
    """
    record = F.col("record")
    matches_types = partial(fits, record, fractional_seconds=fractional_seconds)

    def has_valid_values(table: StagingTable) -> Column:
        return matches_types([column.dataType for column in table.schema])

    def has_expected_field_count(table: StagingTable) -> Column:
        return matches_types([TEXT] * len(table.columns))

    def find_bad_column(table: StagingTable) -> Column:
        return first_matching_label(
            {
                col.name: ~matches_types(
                    [c.dataType if c is col else TEXT for c in table.schema]
                )
                for col in table.schema
                if col.dataType != TEXT
            }
        )

    is_utf8 = F.is_valid_utf8(record)
    is_valid = is_utf8 & value_for_target_table(has_valid_values, tables)
    failure_conditions = {
        "too_long": F.col(TOO_LONG) if TOO_LONG in records.columns else F.lit(False),
        "encoding": ~is_utf8,
        "quoting": ~has_valid_quoting(record),
        "field_count": ~value_for_target_table(has_expected_field_count, tables),
        "value": F.lit(True),
    }
    reason = F.when(
        is_data_record() & ~is_valid, first_matching_label(failure_conditions)
    )
    bad_column = F.when(
        F.col("reason") == "value", value_for_target_table(find_bad_column, tables)
    )
    selected_records = records.filter(
        F.col("target_table").isin([table.name for table in tables])
    )
    return selected_records.withColumn("reason", reason).withColumn(
        "bad_column", bad_column
    )


def filter_well_formed(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter(F.isnull("reason"))


def malformed(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation and should be quarantined."""
    return validated.filter(F.isnotnull("reason"))


def parse_fields(records: DataFrame, column_count: Column | int) -> DataFrame:
    """Add a `fields` array with the raw field values of each well-formed record.

    If splitting on commas yields the expected field count, the record has no quoted commas and the
    split is used directly. This is several times faster than matching each field with a regex.
    """
    tokens = F.col("fields")
    fast_path = F.when(F.array_size(tokens) == column_count, tokens)
    tokenized = records.withColumn("fields", F.split("record", ","))
    return tokenized.withColumn(
        "fields", fast_path.otherwise(split_fields(F.col("record")))
    )


def to_typed_rows(
    records: DataFrame, table: StagingTable, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse well-formed records for `table` into typed columns, preceded by the `keep` columns."""
    table_records = records.filter(
        (F.col("target_table") == table.name) & is_data_record()
    )
    columns = [
        parse_field(F.get("fields", i), column.dataType).alias(column.name)
        for i, column in enumerate(table.schema)
    ]
    return parse_fields(table_records, len(columns)).select(*keep, *columns)


def csv_reviews_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid review records, even from malformed files, preserving their free text."""
    validated = validate_records(read_csv_records(spark, data_dir), [REVIEWS])
    return to_typed_rows(filter_well_formed(validated), REVIEWS, keep=["record_id"])


def csv_order_items_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid order item records, even from malformed files, with exact amounts."""
    validated = validate_records(read_csv_records(spark, data_dir), [ITEMS])
    return to_typed_rows(filter_well_formed(validated), ITEMS, keep=["record_id"])


def csv_malformed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that would fail a staging load and list them for repair."""
    invalid_records = malformed(validate_records(read_csv_records(spark, data_dir)))
    quarantine = StagingArea(spark, resolve_output_dir(spark, output_dir)).quarantine()
    quarantined = quarantine.replaced(invalid_records).publish().read()
    return quarantined.drop("record").withColumn(
        "record_no", F.col("record_no").cast("int")
    )
