"""Utilities for creating, combining and comparing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructType

from ordermart.functions.sql_text import quoted

# Number of hash buckets used to compare rows. Each sends only a few numbers to the driver.
CHECKSUM_BUCKETS = 1024


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.read.schema(schema).format("parquet").load([]).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if not rows:
        return empty_frame(spark, schema)
    columns = dict(zip(schema.fieldNames(), zip(*rows, strict=True), strict=True))
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def materialize_row(aggregate: DataFrame) -> DataFrame:
    """Eagerly evaluate a single-row aggregate so that reusing it does not rescan its input."""
    return literal_frame(aggregate.sparkSession, [aggregate.first()], aggregate.schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compare_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row of counts: `rows_first`, `rows_second` and `changed_rows` (on one side only).

    Both inputs are fully scanned, and each row's 128-bit digest is added to its bucket's checksum.
    Only buckets with mismatched counts or checksums are shuffled for an exact comparison.
    """
    side = F.col("_side")
    unioned = union_all(
        [first.withColumn("_side", F.lit(1)), second.withColumn("_side", F.lit(-1))]
    )
    digests = {f"_digest_{seed}": _row_hash(first.schema, seed) for seed in range(2)}
    bucketed = unioned.withColumns(digests).withColumn(
        "_group", F.pmod("_digest_0", CHECKSUM_BUCKETS)
    )

    hash_parts = [
        F.shiftright(name, shift).bitwiseAND(2**32 - 1)
        for name in digests
        for shift in (0, 32)
    ]
    deltas = [F.abs(F.sum(side * value)) for value in (F.lit(1), *hash_parts)]
    bucket_stats = bucketed.groupBy("_group").agg(
        F.count_if(side == 1).alias("_first"),
        F.count_if(side == -1).alias("_second"),
        (F.greatest(*deltas) > 0).alias("_differs"),
    )
    rows_first, rows_second, diff_buckets = bucket_stats.agg(
        F.sum("_first"),
        F.sum("_second"),
        F.collect_list(F.expr("if(_differs, _group, NULL)")),
    ).first()

    candidates = bucketed.where(
        F.col("_group").isin(diff_buckets) if diff_buckets else F.lit(False)
    )
    count_diffs = candidates.groupBy(*first.columns).agg(F.sum(side).alias("_surplus"))
    return count_diffs.agg(
        F.lit(rows_first).cast("bigint").alias("rows_first"),
        F.lit(rows_second).cast("bigint").alias("rows_second"),
        F.sum(F.abs("_surplus")).alias("changed_rows"),
    ).fillna(0)


def _row_hash(schema: StructType, seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null flag per column and serialize nested values as JSON.
    hash_inputs = []
    for field in schema:
        name = quoted(field.name)
        value = (
            name
            if isinstance(field.dataType, AtomicType)
            else f"to_json(array({name}))"
        )
        hash_inputs += [value, f"{name} IS NULL"]
    return F.expr(f"xxhash64({seed}, {', '.join(hash_inputs)})")
