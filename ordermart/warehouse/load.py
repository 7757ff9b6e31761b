"""Merge an export into a warehouse using the write-audit-publish pattern."""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import cache, partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup, prefilter
from ordermart.operators.keys import REASON
from ordermart.operators.merge import ACCEPTED_OUTCOMES, INSERTED, REJECTED
from ordermart.schemas.types import KeyedTable
from ordermart.schemas.warehouse import DIM_PRODUCT, LOADED_ORDERS, WAREHOUSE_TABLES
from ordermart.session import run_in_parallel
from ordermart.sources.exports import Export, StagingTables
from ordermart.sources.fingerprints import table_fingerprints
from ordermart.sources.merged_tables import LOAD_ID, KeyFilter, every_key
from ordermart.sources.tables import UnkeyedTable, VersionedTable
from ordermart.staging.area import StagingArea
from ordermart.warehouse import audit
from ordermart.warehouse.load_ids import export_of, make_revision_id, parse_revision
from ordermart.warehouse.slices import ItemSlices
from ordermart.warehouse.steps import LoadStep, resolve_load_steps
from ordermart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

Table = TypeVar("Table", bound=VersionedTable)

# Below this size, shuffling the whole table is cheaper than prefiltering it by the export's keys.
LARGE_TABLE_ROWS = 500_000

# Below this size, shuffling a whole staging table is cheaper than finding its duplicate keys first.
LARGE_EXPORT_ROWS = 200_000


class ExportLoad:
    """An idempotent load of one export into a warehouse.

    Each table records fingerprints of its input rows. Tables that already contain the export with
    matching fingerprints are skipped, so rerunning an interrupted load resumes it. If any rows have
    changed, the export is merged again as a new revision, under a new `load_id`.

    Args:
        tables: the tables to load; the tables they reference are loaded too.
        strict: fail on a null or conflicting key instead of quarantining its rows.
        supersedes: exports that are ordered after this one. They are first rolled back in any
            table that does not contain this export.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        export: Export,
        tables: Collection[KeyedTable] = WAREHOUSE_TABLES,
        *,
        strict: bool = False,
        supersedes: Collection[str] = (),
    ) -> None:
        self._warehouse = warehouse
        self._staging = export.staging
        self._strict = strict
        steps = resolve_load_steps(tables)
        input_tables = {table for step in steps for table in step.inputs}
        self._fingerprints = cache(
            partial(table_fingerprints, export.staging, input_tables)
        )
        self._drafts = {step.table: warehouse.table(step.table) for step in steps}

        self.load_id = warehouse.last_load_of(export.load_id)
        if any(map(self._was_loaded_from_other_rows, steps)):
            self.load_id = make_revision_id(
                export.load_id, parse_revision(self.load_id) + 1
            )
        self._steps = [
            step for step in steps if not self._drafts[step.table].has(self.load_id)
        ]

        self._outdated = {
            *supersedes,
            *([export.load_id] if export.replaces_earlier else []),
        }
        self._quarantines: dict[KeyedTable, UnkeyedTable] = {}
        for step in self._steps:
            self._drafts[step.table] = self._without_outdated(self._drafts[step.table])
            if source := step.source:
                self._quarantines[step.table] = self._without_outdated(
                    warehouse.quarantine(source)
                )

    @property
    def is_needed(self) -> bool:
        """Whether any table was missing this revision of the export at initialization."""
        return bool(self._steps)

    def stage_in(self, area: StagingArea) -> StagingTables:
        """Overwrite the staging tables with the export and use them as the load's source."""
        self._staging = area.replace(self._staging)
        return self._staging

    def run(self, stop_after: KeyedTable | None = None) -> None:
        """Load the export. Nothing is published unless every table passes validation.

        Tables are published sequentially, parents first, so readers can see orphaned foreign keys
        only while superseded loads are being reapplied. `stop_after` stops the load once that
        table is published, simulating a crash for recovery testing.
        """
        if not self.is_needed:
            log.info("load %s is already in %s", self.load_id, self._warehouse.root)
            return
        parent_steps = [step for step in self._steps if not step.is_fact]
        fact_steps = [step for step in self._steps if step.is_fact]
        spark = self._warehouse.spark
        count_tasks = [partial(self._staging.count, step.source) for step in fact_steps]
        run_in_parallel(
            spark,
            [*_bind_steps(self._merge, parent_steps), self._fingerprints, *count_tasks],
        )
        run_in_parallel(
            spark,
            _bind_steps(self._merge, fact_steps)
            + _bind_steps(self._quarantine, parent_steps),
        )
        run_in_parallel(
            spark, [self._audit, *_bind_steps(self._quarantine, fact_steps)]
        )

        for step in self._steps:
            self._publish(step)
            if step.table is stop_after:
                return
        ItemSlices(self._warehouse).keep_current()

    def _inputs(self, step: LoadStep) -> dict[str, str]:
        return {table.name: self._fingerprints()[table.name] for table in step.inputs}

    def _was_loaded_from_other_rows(self, step: LoadStep) -> bool:
        target = self._drafts[step.table]
        return target.has(self.load_id) and target.inputs(self.load_id) != self._inputs(
            step
        )

    def _without_outdated(self, table: Table) -> Table:
        return table.without(
            {label for label in table.labels() if export_of(label) in self._outdated}
        )

    def _accepted(self, parent: KeyedTable) -> DataFrame:
        # Facts join only to the dimension rows accepted in this load, never to the full dimension.
        accepted_df = self._drafts[parent].journal(ACCEPTED_OUTCOMES, [self.load_id])
        if parent is LOADED_ORDERS:
            return accepted_df.select(parent.columns)
        return accepted_df.select(*parent.key, parent.surrogate_key)

    def _key_filter(self, step: LoadStep) -> KeyFilter:
        """Return a filter that prunes target rows the export cannot change, to reduce shuffling."""
        if (
            not step.source
            or self._drafts[step.table].total(INSERTED) < LARGE_TABLE_ROWS
        ):
            return every_key
        if step.is_fact:
            keys_df = self._accepted(LOADED_ORDERS).select("order_id")
            key_count = self._drafts[LOADED_ORDERS].counts(self.load_id)[INSERTED]
        else:
            keys_df = self._staging[step.source].select(*step.table.key)
            key_count = keys_df.count()
        return partial(prefilter, keys=keys_df, key_count=key_count)

    def _staging_for(self, step: LoadStep) -> StagingTables:
        # A dimension merge reuses the shuffle that deduplicates its keys.
        is_dimension = not step.is_fact and step.table is not LOADED_ORDERS
        if not step.source or (is_dimension and self._drafts[step.table].merges()):
            return self._staging
        if self._staging.count(step.source) < LARGE_EXPORT_ROWS:
            return self._staging
        return self._staging.with_large(step.source)

    def _merge(self, step: LoadStep) -> None:
        proposed_df = step.propose(self._staging_for(step), self._accepted)
        target = self._drafts[step.table]
        self._drafts[step.table] = target.merged(
            proposed_df, self.load_id, self._key_filter(step)
        )
        if self._strict:
            audit.check_no_invalid_keys(self._drafts[step.table], self.load_id)
        if self._strict and step.table is DIM_PRODUCT:
            audit.check_no_ambiguous_translations(self._staging)

    def _audit(self) -> None:
        drafts = [
            draft for table, draft in self._drafts.items() if table in WAREHOUSE_TABLES
        ]
        audit.enforce_constraints(drafts, self.load_id)

    def _quarantine(self, step: LoadStep) -> None:
        draft = self._drafts[step.table]
        rejected_count = draft.counts(self.load_id)[REJECTED]
        if not rejected_count:
            return
        key_cols = step.source.key
        reasons_df = draft.journal([REJECTED], [self.load_id]).select(*key_cols, REASON)
        prefiltered_df = prefilter(
            self._staging[step.source], reasons_df.select(*key_cols), rejected_count
        )
        rejected_df = lookup(prefiltered_df, reasons_df, key_cols, nulls_match=True)
        self._quarantines[step.table] = self._quarantines[step.table].appended(
            rejected_df.withColumn(LOAD_ID, F.lit(self.load_id)), self.load_id
        )

    def _publish(self, step: LoadStep) -> None:
        if step.source:
            self._quarantines[step.table].publish()
        published = self._drafts[step.table].made_from(self._inputs(step)).publish()
        counts = published.counts(self.load_id)
        summary = ", ".join(f"{count} {outcome}" for outcome, count in counts.items())
        log.info("load %s published %s: %s", self.load_id, step.table.name, summary)


def _bind_steps(
    action: Callable[[LoadStep], None], steps: list[LoadStep]
) -> list[Callable[[], None]]:
    return [partial(action, step) for step in steps]


def pair_with_successors(exports: Sequence[Export]) -> list[tuple[Export, list[str]]]:
    """Pair each export with the later load ids, which it supersedes if it arrives late."""
    load_ids = [export.load_id for export in exports]
    return [(export, load_ids[index + 1 :]) for index, export in enumerate(exports)]


def load_exports(
    warehouse: Warehouse,
    exports: Sequence[Export],
    tables: Collection[KeyedTable] = WAREHOUSE_TABLES,
    *,
    strict: bool = False,
) -> Warehouse:
    """Load exports in order, skipping those that are already loaded and unchanged.

    A late-arriving export must not overwrite values from newer exports. The newer exports are
    rolled back and reapplied after it, preserving the surrogate keys they assigned.
    """
    for export, successors in pair_with_successors(exports):
        ExportLoad(
            warehouse, export, tables, strict=strict, supersedes=successors
        ).run()
    return warehouse
