"""Define the transformation that populates each table and the order in which tables load."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermart.schemas import staging, warehouse
from ordermart.schemas.types import KeyedTable, StagingTable
from ordermart.sources.exports import StagingTables
from ordermart.warehouse import proposals
from ordermart.warehouse.proposals import AcceptedRows


@dataclass(frozen=True)
class LoadStep:
    """The transformation and staging inputs for one target table.

    Attributes:
        source: the staging table whose rows are quarantined when this step rejects their key.
        is_fact: whether `proposal` also takes the export's accepted order and dimension rows.
        also_reads: additional staging tables that `proposal` reads directly.
    """

    table: KeyedTable
    proposal: Callable[..., DataFrame]
    source: StagingTable | None = None
    is_fact: bool = False
    also_reads: tuple[StagingTable, ...] = ()

    @property
    def inputs(self) -> tuple[StagingTable, ...]:
        """The staging tables that this step reads."""
        return (self.source, *self.also_reads) if self.source else self.also_reads

    def propose(
        self, staging_tables: StagingTables, accepted: AcceptedRows
    ) -> DataFrame:
        """Build the target table's candidate rows from an export's staging tables."""
        return (
            self.proposal(staging_tables, accepted)
            if self.is_fact
            else self.proposal(staging_tables)
        )


LOAD_STEPS = (
    LoadStep(
        warehouse.DIM_DATE,
        proposals.propose_dates,
        also_reads=(*proposals.CALENDAR_SOURCES,),
    ),
    LoadStep(warehouse.DIM_CUSTOMER, proposals.propose_customers, staging.CUSTOMERS),
    LoadStep(warehouse.DIM_SELLER, proposals.propose_sellers, staging.SELLERS),
    LoadStep(
        warehouse.DIM_PRODUCT,
        proposals.propose_products,
        staging.PRODUCTS,
        also_reads=(staging.TRANSLATIONS,),
    ),
    LoadStep(warehouse.LOADED_ORDERS, proposals.propose_orders, staging.ORDERS),
    LoadStep(
        warehouse.FACT_ORDER_ITEM, proposals.propose_items, staging.ITEMS, is_fact=True
    ),
    LoadStep(
        warehouse.FACT_PAYMENT,
        proposals.propose_payments,
        staging.PAYMENTS,
        is_fact=True,
    ),
)

STEP_BY_TABLE = {step.table: step for step in LOAD_STEPS}


def resolve_load_steps(tables: Collection[KeyedTable]) -> list[LoadStep]:
    """Return the steps for these tables and their dependencies, in load order."""
    required_tables = {
        *tables,
        *(parent for table in tables for parent in table.parents.values()),
    }
    if any(STEP_BY_TABLE[table].is_fact for table in tables):
        required_tables.add(warehouse.LOADED_ORDERS)
    return [step for step in LOAD_STEPS if step.table in required_tables]
