"""Keyed tables with one row per key, maintained by upserting batches.

Each merge writes only its own rows, as a change log partitioned by outcome, so the write size
scales with the batch rather than the table. Reads union the inserted and updated rows of all change
logs and drop those superseded by a later update (merge-on-read). `compacted` rewrites the change
logs as a single part.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.frames import empty_frame, union_all
from ordermart.operators.joins import prefilter, split_by_keys
from ordermart.operators.keys import REASON
from ordermart.operators.merge import (
    ACCEPTED_OUTCOMES,
    BEFORE,
    INSERTED,
    OUTCOME,
    OUTCOMES,
    REJECTED,
    UNCHANGED,
    UPDATED,
    assign_surrogate_keys,
    merge_rows,
)
from ordermart.schemas.types import TEXT, KeyedTable, extended
from ordermart.sources.files import move_folder
from ordermart.sources.tables import VERSION, TableWrite, TableVersion, VersionedTable

LOAD_ID = "load_id"

# Rows with these outcomes are not table data, so they go in a directory Parquet readers ignore.
EXCLUDED = "_set_aside"
EXCLUDED_OUTCOMES = (UNCHANGED, REJECTED)

# A table with this many live parts is compacted before the next merge.
MOST_LIVE_PARTS = 32

# At or above this row count, scanning a table twice is cheaper than shuffling it to join updates.
SPLIT_READ_ROWS = 500_000

# Filters stored rows using only their key columns.
KeyFilter = Callable[[DataFrame], DataFrame]


def every_key(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged (the no-op `KeyFilter`)."""
    return rows


@dataclass(frozen=True, kw_only=True)
class MergedTable(VersionedTable):
    """One version of a stored `KeyedTable`."""

    definition: KeyedTable

    @classmethod
    def open(cls, spark: SparkSession, folder: str, definition: KeyedTable) -> Self:
        """Open the current version of a table under `folder`; empty if it does not exist yet."""
        path = f"{folder}/{definition.name}"
        version = TableVersion.newest(spark, path)
        return cls(spark=spark, path=path, version=version, definition=definition)

    def read(
        self, *, with_load_id: bool = False, key_filter: KeyFilter = every_key
    ) -> DataFrame:
        """Read this version, optionally with the ID of the load that last changed each row.

        Row versions are joined on the natural key, so a merge can join on it without a second
        shuffle. In a full read of a large table, rows that were never updated bypass that join.
        """
        parts = self.version.live_parts
        rows = key_filter(self._journal(parts, (INSERTED, UPDATED)))
        if any(part.counts[UPDATED] for part in parts):
            updates = key_filter(self._journal(parts, (UPDATED,)))
            never_updated = []
            if key_filter is every_key and self.total(INSERTED) >= SPLIT_READ_ROWS:
                updated_keys = self._journal(parts, (UPDATED,)).select(
                    *self.definition.key
                )
                rows, *never_updated = split_by_keys(rows, updated_keys)
            same_key = [rows[name] == updates[name] for name in self.definition.key]
            rows = rows.join(
                updates, [*same_key, rows[VERSION] < updates[VERSION]], "left_anti"
            )
            rows = union_all([rows, *never_updated])
        return rows.select(
            *self.definition.columns, *([LOAD_ID] if with_load_id else [])
        )

    def keys_apart_from(self, other: Self) -> KeyFilter:
        """Return a filter for keys that may differ between versions: those in unshared parts."""
        shared_paths = set(self.folders()) & set(other.folders())
        key_dfs = []
        key_count = 0
        for table in (self, other):
            parts_with_paths = zip(
                table.version.live_parts, table.folders(), strict=True
            )
            unshared = [
                part for part, path in parts_with_paths if path not in shared_paths
            ]
            key_dfs.append(
                table._journal(unshared, (INSERTED, UPDATED)).select(
                    *self.definition.key
                )
            )
            key_count += sum(
                part.counts[INSERTED] + part.counts[UPDATED] for part in unshared
            )
        return partial(prefilter, keys=union_all(key_dfs), key_count=key_count)

    def journal(
        self, outcomes: Sequence[str], load_ids: list[str] | None = None
    ) -> DataFrame:
        """Return the change log rows with the given outcomes, for `load_ids` or for all loads."""
        parts = [
            part for part in self.merges() if load_ids is None or part.label in load_ids
        ]
        return self._journal(parts, outcomes).drop(VERSION)

    def merges(self) -> list[TableWrite]:
        """Return the merge history, oldest first, with row counts per outcome."""
        return [part for part in self.version.parts if part.label]

    def counts(self, load_id: str) -> Mapping[str, int]:
        """Return a merged load's row counts per outcome."""
        return {part.label: part.counts for part in self.merges()}[load_id]

    def inputs(self, load_id: str) -> Mapping[str, str]:
        """Return the fingerprints of a merged load's source staging tables."""
        return {part.label: part.inputs for part in self.merges()}[load_id]

    def made_from(self, inputs: Mapping[str, str]) -> Self:
        """Return a draft with the input fingerprints recorded on its latest merge."""
        *earlier, latest = self.version.parts
        return self._drafted(parts=(*earlier, replace(latest, inputs=inputs)))

    def total(self, outcome: str) -> int:
        """Count rows with `outcome` across all merges. The inserted total is the table size."""
        return sum(part.counts[outcome] for part in self.merges())

    def load_ids(self) -> list[str]:
        """Return the IDs of the merged loads, oldest first."""
        return [part.label for part in self.merges()]

    def load_number(self) -> Column:
        """Return a column with the zero-based index of each change log row's load."""
        load_ids = F.lit(self.load_ids()).cast("array<string>")
        return (F.array_position(load_ids, F.col(LOAD_ID)) - 1).cast("int")

    def merged(
        self, source: DataFrame, load_id: str, key_filter: KeyFilter = every_key
    ) -> Self:
        """Upsert `source` (one row per key) into a draft. No-op if the load is already merged.

        `key_filter` must keep every stored row whose key is accepted. A row inserted by a
        rolled-back merge reuses its previous surrogate key.
        """
        if not load_id:
            raise ValueError("a merge needs a load id")
        if self.has(load_id):
            return self
        if len(self.version.live_parts) >= MOST_LIVE_PARTS:
            return self.compacted().merged(source, load_id, key_filter)
        is_full = self.definition.keeps_last_load_only or not self.version.parts
        schema = self.definition.schema
        target = (
            empty_frame(self.spark, schema)
            if is_full
            else self.read(key_filter=key_filter)
        )
        rows = merge_rows(target, source, self.definition).withColumn(
            LOAD_ID, F.lit(load_id)
        )
        if surrogate_key := self.definition.surrogate_key:
            rows = self._with_former_keys(rows, surrogate_key, key_filter)
            rows = assign_surrogate_keys(rows, surrogate_key, self.version.last_key)
        return self._with_part(rows.drop(BEFORE) if is_full else rows, load_id, is_full)

    def compacted(self) -> Self:
        """Return a draft compacted into a single part, which can be read without a join."""
        if len(self.version.live_parts) <= 1:
            return self
        rows = self.read(with_load_id=True).withColumn(OUTCOME, F.lit(INSERTED))
        return self._with_part(rows, label="", is_full=True)

    def _with_former_keys(
        self, rows: DataFrame, name: str, key_filter: KeyFilter
    ) -> DataFrame:
        if not self.version.withdrawn:
            return rows
        key = list(self.definition.key)
        rolled_back = key_filter(
            self._journal(self.version.withdrawn, ACCEPTED_OUTCOMES)
        )
        joined = rows.join(
            rolled_back.groupBy(*key).agg(F.max(name).alias("_former")), key, "left"
        )
        return joined.withColumn(name, F.coalesce(name, "_former")).drop("_former")

    def _with_part(self, rows: DataFrame, label: str, is_full: bool) -> Self:
        write_metrics = Observation()
        observed = rows.observe(
            write_metrics,
            F.max(self.definition.surrogate_key or F.lit(0)).alias("last_key"),
            *(
                F.expr(f"count_if({OUTCOME} = '{outcome}') AS {outcome}")
                for outcome in OUTCOMES
            ),
        )
        sorted_rows = observed.sortWithinPartitions(OUTCOME, *self.definition.sorted_by)
        folder = self._write(sorted_rows, [OUTCOME])
        counts = dict(write_metrics.get)
        last_key = max(counts.pop("last_key") or 0, self.version.last_key)
        part = TableWrite(folder, label, is_full, counts)
        for subdir in _get_partition_paths([part], EXCLUDED_OUTCOMES):
            move_folder(
                self.spark, f"{self.path}/{subdir}", f"{self.path}/{EXCLUDED}/{subdir}"
            )
        return self._drafted(parts=(*self.version.parts, part), last_key=last_key)

    def _journal(
        self, parts: Sequence[TableWrite], outcomes: Sequence[str]
    ) -> DataFrame:
        base_schema = self.definition.schema
        log_fields = {LOAD_ID: TEXT, REASON: TEXT, OUTCOME: TEXT}
        if self.definition.mutable:
            log_fields[BEFORE] = StructType(
                [base_schema[name] for name in self.definition.mutable]
            )
        schema = extended(base_schema, **log_fields)
        data_paths = _get_partition_paths(
            parts, [o for o in outcomes if o not in EXCLUDED_OUTCOMES]
        )
        scans = [self._scan(data_paths, schema)]
        if excluded_paths := _get_partition_paths(
            parts, [o for o in outcomes if o in EXCLUDED_OUTCOMES]
        ):
            scans.append(self._scan(excluded_paths, schema, EXCLUDED))
        return union_all(scans)


def _get_partition_paths(
    parts: Sequence[TableWrite], outcomes: Sequence[str]
) -> list[str]:
    return [
        f"{part.folder}/{OUTCOME}={outcome}"
        for part in parts
        for outcome in outcomes
        if part.counts[outcome]
    ]
