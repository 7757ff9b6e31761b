"""Reprocess quarantined items and payments whose parent rows arrived in a different export.

A load accepts a fact only if its order, customer, seller and product are in the same export. A
replay retries the orphaned rows against all parent rows currently in the warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import item_amount
from ordermart.operators.frames import union_all
from ordermart.operators.joins import lookup, prefilter
from ordermart.operators.keys import ACCEPTED, CONFLICTING_ROWS, REASON
from ordermart.operators.merge import ACCEPTED_OUTCOMES, INSERTED, OUTCOME
from ordermart.schemas.staging import ITEMS, ORDERS
from ordermart.schemas.types import MONEY_TOTAL, KeyedTable
from ordermart.schemas.warehouse import (
    DIM_CUSTOMER,
    FACT_ORDER_ITEM,
    FACT_PAYMENT,
    LOADED_ORDERS,
)
from ordermart.session import run_in_parallel
from ordermart.sources.exports import StagingTables, read_all_exports
from ordermart.sources.merged_tables import KeyFilter, MergedTable
from ordermart.sources.scratch import Scratch, materialize
from ordermart.warehouse.audit import enforce_constraints
from ordermart.warehouse.load import load_exports
from ordermart.warehouse.load_ids import make_replay_id
from ordermart.warehouse.rejects import get_latest_reject_reasons
from ordermart.warehouse.slices import ItemSlices
from ordermart.warehouse.steps import STEP_BY_TABLE
from ordermart.warehouse.store import Warehouse

FACT_LABELS = {FACT_ORDER_ITEM: "item", FACT_PAYMENT: "payment"}


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Merge recoverable rows and return each candidate's `outcome` and stored fact values.

    The outcome is `inserted`, `merged` into an existing fact, or still `waiting`. Replay is
    idempotent: until another export is loaded, a rerun changes nothing and returns the same result.
    """
    spark = warehouse.spark
    orders_table = warehouse.table(LOADED_ORDERS)
    last_load_id = orders_table.load_ids()[-1]
    if not warehouse.holds(last_load_id):
        raise ValueError(f"load {last_load_id} has to be finished before a replay")
    replay_id = make_replay_id(last_load_id)
    stored_tables = {table.definition: table for table in warehouse.tables()}

    with Scratch(spark) as scratch:
        staging_dfs = {}
        for fact in FACT_LABELS:
            candidates_df = _get_replay_candidates(
                warehouse, stored_tables[fact].as_after(last_load_id)
            )
            staging_dfs[STEP_BY_TABLE[fact].source] = scratch.materialize(candidates_df)
        order_ids_df = union_all(staging_dfs.values()).select("order_id")
        candidate_count = order_ids_df.count()
        order_filter = partial(prefilter, keys=order_ids_df, key_count=candidate_count)
        staging_dfs[ORDERS] = scratch.materialize(
            _get_latest_accepted_orders(orders_table, order_filter)
        )
        staging = StagingTables(staging_dfs.__getitem__)

        def get_parent_rows(parent: KeyedTable) -> DataFrame:
            if parent is LOADED_ORDERS:
                return staging[ORDERS]
            keys_df = staging[ORDERS if parent is DIM_CUSTOMER else ITEMS].select(
                *parent.key
            )
            key_filter = partial(prefilter, keys=keys_df, key_count=candidate_count)
            return (
                stored_tables[parent]
                .read(key_filter=key_filter)
                .select(*parent.key, parent.surrogate_key)
            )

        def merge_recovered_rows(fact: KeyedTable) -> MergedTable:
            recovered_df = (
                STEP_BY_TABLE[fact].propose(staging, get_parent_rows).filter(ACCEPTED)
            )
            return stored_tables[fact].merged(recovered_df, replay_id, order_filter)

        drafts = run_in_parallel(
            spark, [partial(merge_recovered_rows, fact) for fact in FACT_LABELS]
        )
        enforce_constraints(
            (stored_tables | dict(zip(FACT_LABELS, drafts, strict=True))).values(),
            replay_id,
        )
        published = [draft.publish() for draft in drafts]
        outcome_dfs = [
            _get_replay_outcomes(fact, staging, replay_id, order_filter)
            for fact in published
        ]
        ItemSlices(warehouse).keep_current()
        return materialize(union_all(outcome_dfs))


def _get_replay_candidates(warehouse: Warehouse, fact: MergedTable) -> DataFrame:
    """Return the latest quarantined row for each key that had a missing parent when last received."""
    source = STEP_BY_TABLE[fact.definition].source
    orphans_df = get_latest_reject_reasons(fact).filter(
        F.col(REASON) != CONFLICTING_ROWS
    )
    latest_loads_df = orphans_df.select("entity_id", "position", "last_sent_load")
    candidate_keys_df = latest_loads_df.toDF(*source.key, "load_no")
    quarantined_df = (
        warehouse.quarantine(source).read().withColumn("load_no", fact.load_number())
    )
    return (
        lookup(quarantined_df, candidate_keys_df, candidate_keys_df.columns)
        .select(source.columns)
        .distinct()
    )


def _get_latest_accepted_orders(
    orders_table: MergedTable, key_filter: KeyFilter
) -> DataFrame:
    latest_row = F.max_by(
        F.struct(*LOADED_ORDERS.columns), orders_table.load_number()
    ).alias("row")
    return (
        key_filter(orders_table.journal([INSERTED]))
        .groupBy("order_id")
        .agg(latest_row)
        .select("row.*")
    )


def _get_replay_outcomes(
    fact: MergedTable, staging: StagingTables, load_id: str, key_filter: KeyFilter
) -> DataFrame:
    table = fact.definition
    key_cols = list(fact.definition.key)
    merged_df = fact.journal(ACCEPTED_OUTCOMES, [load_id]).select(*key_cols, OUTCOME)
    candidates_df = (
        staging[STEP_BY_TABLE[table].source]
        .select(key_cols)
        .join(merged_df, key_cols, "left")
    )
    outcome = F.when(F.isnull(OUTCOME), "waiting").when(
        F.col(OUTCOME) == INSERTED, INSERTED
    )
    amount = item_amount() if table is FACT_ORDER_ITEM else F.col("payment_value")
    return candidates_df.join(
        fact.read(key_filter=key_filter), key_cols, "left"
    ).select(
        F.lit(FACT_LABELS[table]).alias("source"),
        "order_id",
        F.col(key_cols[1]).alias("position"),
        outcome.otherwise("merged").alias(OUTCOME),
        "purchase_date_id",
        amount.cast(MONEY_TOTAL).alias("amount"),
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every export, then recover the quarantined facts whose parent rows now exist."""
    warehouse = Warehouse.at(spark, output_dir)
    exports = read_all_exports(spark, data_dir)
    return replay_quarantine(load_exports(warehouse, exports))
