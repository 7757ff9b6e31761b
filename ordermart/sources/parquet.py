"""Parquet compression and encoding options."""

from pyspark.sql.types import DecimalType, StructField, StructType

from ordermart.schemas.types import BIGINT, DOUBLE, TEXT, TIMESTAMP

# Snappy only compresses repeated sequences, so IDs stay full size. Zstd level 1 is nearly as fast.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def get_encoding_options(schema: StructType) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for high-cardinality columns.

    Parquet builds a dictionary for every column by default. For IDs, amounts and timestamps this
    takes much of the write time and saves little space before the dictionary overflows.
    """
    high_cardinality_columns = [
        column.name for column in schema if _is_high_cardinality(column)
    ]
    return {
        f"parquet.enable.dictionary#{name}": "false"
        for name in high_cardinality_columns
    }


def _is_high_cardinality(column: StructField) -> bool:
    data_type = column.dataType
    if data_type == TEXT:
        return column.name.endswith("_id")
    return data_type in (BIGINT, DOUBLE, TIMESTAMP) or isinstance(
        data_type, DecimalType
    )
