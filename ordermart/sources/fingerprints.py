"""Content fingerprints for change detection, independent of row order and file layout."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import union_all
from ordermart.schemas.types import StagingTable
from ordermart.sources.exports import StagingTables

# Sum hashes in chunks of this many bits, since integer sums are much faster than wide decimal sums.
PIECE_BITS = 22


def table_fingerprints(
    staging: StagingTables, tables: Collection[StagingTable]
) -> dict[str, str]:
    """Map each table name to a fingerprint that changes when any of its rows change."""
    fingerprints_by_table = dict(
        fingerprints(staging, tables, ["table_name"]).collect()
    )
    return {
        table.name: fingerprints_by_table.get(table.name, "empty") for table in tables
    }


def fingerprints(
    staging: StagingTables, tables: Collection[StagingTable], group_keys: Sequence[str]
) -> DataFrame:
    """Compute a `fingerprint` (row count and sum of row hashes) per `table_name` or scope."""
    hashes = union_all(
        staging[table].select(
            *staging.scope, F.lit(table.name).alias("table_name"), _hash(table)
        )
        for table in tables
    )
    chunks = {
        offset: f"shiftright(hash, {offset}) & {2**PIECE_BITS - 1}"
        for offset in (0, PIECE_BITS)
    }
    chunks[2 * PIECE_BITS] = f"shiftright(hash, {2 * PIECE_BITS})"
    chunk_sums = [
        f"CAST(sum({chunk}) AS decimal(19, 0)) * {2**offset}BD"
        for offset, chunk in chunks.items()
    ]
    fingerprint = F.concat_ws(" ", F.count("*"), F.expr(" + ".join(chunk_sums)))
    return hashes.groupBy(*group_keys).agg(fingerprint.alias("fingerprint"))


def _hash(table: StagingTable) -> Column:
    # xxhash64 skips nulls, so without the IS NULL flags (x, null) and (null, x) would collide.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in table.columns)
    return F.expr(f"xxhash64({hash_args}) AS hash")
