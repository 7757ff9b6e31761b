"""The rows that an export proposes for each warehouse table.

Each function returns one row per natural key in the table's own columns, with `accepted` and the
`reason` of those that are turned down. Nothing here reads or writes a stored table.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import extract_date_parts, day_of
from ordermart.operators import joins
from ordermart.operators.frames import union_all
from ordermart.operators.keys import (
    ACCEPTED,
    filter_accepted,
    mark_rejected,
    resolve_keys,
    resolve_repeated_keys,
)
from ordermart.schemas.staging import (
    APPROVED_AT,
    CUSTOMERS,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
)
from ordermart.schemas.types import KeyedTable, StagingTable
from ordermart.schemas.warehouse import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    LOADED_ORDERS,
    PRODUCT_MEASURES,
)
from ordermart.sources.exports import StagingTables
from ordermart.sources.scratch import materialize

# Gives what the same export had accepted: whole orders, or the two keys of a dimension's rows.
AcceptedRows = Callable[[KeyedTable], DataFrame]

# The timestamps whose days enter the calendar. The carrier date is not among them.
CALENDAR_SOURCES = {
    ORDERS: (PURCHASED_AT, APPROVED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT),
    ITEMS: ("shipping_limit_date",),
    REVIEWS: ("review_creation_date", "review_answer_timestamp"),
}

ITEM_DATE_SOURCES = {
    "purchase_date_id": PURCHASED_AT,
    "approved_date_id": APPROVED_AT,
    "shipping_limit_date_id": "shipping_limit_date",
    "delivered_customer_date_id": DELIVERED_AT,
    "estimated_delivery_date_id": ESTIMATED_DELIVERY_AT,
}


def resolve_staged_keys(staging: StagingTables, table: StagingTable) -> DataFrame:
    """One row per key of a staging table, accepted unless the key is null or its rows conflict."""
    rows = staging[table].drop(*table.unused)
    resolve = resolve_repeated_keys if table in staging.large else resolve_keys
    return resolve(
        rows, table.key, [name for name in staging.scope if name in rows.columns]
    )


def get_deduplicated_rows(staging: StagingTables, table: StagingTable) -> DataFrame:
    """A staging table without its repeats, null keys and conflicting keys."""
    return filter_accepted(resolve_staged_keys(staging, table))


def propose_dates(staging: StagingTables) -> DataFrame:
    """Every day that an order, item or review mentions, whether or not that row is accepted."""
    days = union_all(
        staging[table].select(
            F.explode(F.array(*map(day_of, columns))).alias("date_id")
        )
        for table, columns in CALENDAR_SOURCES.items()
    )
    distinct_days = days.filter(F.isnotnull("date_id")).distinct()
    return distinct_days.withColumns(
        {**extract_date_parts("date_id"), ACCEPTED: F.lit(True)}
    )


def propose_customers(staging: StagingTables) -> DataFrame:
    """Customers, with their values as written."""
    return resolve_staged_keys(staging, CUSTOMERS).withColumnsRenamed(
        _address_column_mapping("customer")
    )


def propose_sellers(staging: StagingTables) -> DataFrame:
    """Sellers, with their values as written."""
    return resolve_staged_keys(staging, SELLERS).withColumnsRenamed(
        _address_column_mapping("seller")
    )


def propose_products(staging: StagingTables) -> DataFrame:
    """Products with their English category; null if it has no translation, or differing ones."""
    # The translations do not grow with sales. A plain join is dropped where no name is read.
    translations = get_deduplicated_rows(staging, TRANSLATIONS)
    products = resolve_staged_keys(staging, PRODUCTS).join(
        translations, list(TRANSLATIONS.key), "left"
    )
    names = {f"product_{name}": name for name in ("category_name", *PRODUCT_MEASURES)}
    names["product_category_name_english"] = "category_name_en"
    return products.withColumnsRenamed(names)


def propose_orders(staging: StagingTables) -> DataFrame:
    """The orders that items and payments can belong to."""
    return resolve_staged_keys(staging, ORDERS)


def propose_items(
    staging: StagingTables,
    accepted: AcceptedRows,
    only_checked: Collection[KeyedTable] = (),
) -> DataFrame:
    """Items, accepted if the same export's order, customer, seller and product were.

    The rows also keep the natural ids and the full timestamps of the item and its order.

    `only_checked` names dimensions whose ids serve as their surrogate keys and whose other columns
    are not needed. A large export then drops the items of the few ids that such a dimension lacks,
    instead of shuffling all items to meet the many that it has.
    """
    is_large = staging.count(ITEMS) > joins.ROWS_PER_SALT

    def with_surrogate_key(
        rows: DataFrame, source: StagingTable, parent: KeyedTable
    ) -> DataFrame:
        on = [*staging.scope, *parent.key]
        if not is_large:
            return joins.lookup(rows, accepted(parent), on, "left")
        if parent in only_checked:
            used = staging[source].select(on).distinct()
            missing = materialize(used.join(accepted(parent), on, "anti"))
            if missing.count() <= joins.BROADCAST_ROW_LIMIT:
                found = rows.join(F.broadcast(missing), on, "anti")
                return found.withColumn(parent.surrogate_key, F.col(parent.key[0]))
        return joins.count_salted_lookup(
            rows, accepted(parent), on, source.key, staging[source]
        )

    # Customers are joined to the orders, which are fewer than the items. Orders come last, so
    # that their columns are not carried through the other shuffles.
    orders = with_surrogate_key(
        _add_date_keys(accepted(LOADED_ORDERS)), ORDERS, DIM_CUSTOMER
    )
    items = with_surrogate_key(
        _add_date_keys(resolve_staged_keys(staging, ITEMS)), ITEMS, DIM_SELLER
    )
    items = _join_orders(
        with_surrogate_key(items, ITEMS, DIM_PRODUCT), orders, staging, ITEMS
    )
    missing_parents = {
        "no_customer": F.isnull("customer_sk"),
        "no_seller": F.isnull("seller_sk"),
        "no_product": F.isnull("product_sk"),
    }
    return mark_rejected(items, missing_parents)


def propose_payments(staging: StagingTables, accepted: AcceptedRows) -> DataFrame:
    """Payments, dated by the purchase and accepted if the same export's order was."""
    orders = accepted(LOADED_ORDERS).withColumn(
        "purchase_date_id", day_of(PURCHASED_AT)
    )
    return _join_orders(
        resolve_staged_keys(staging, PAYMENTS), orders, staging, PAYMENTS
    )


def _add_date_keys(rows: DataFrame) -> DataFrame:
    # Days are taken before the joins, since they make smaller shuffles than timestamps do.
    own = {
        name: source
        for name, source in ITEM_DATE_SOURCES.items()
        if source in rows.columns
    }
    return rows.withColumns({name: day_of(source) for name, source in own.items()})


def _join_orders(
    rows: DataFrame, orders: DataFrame, staging: StagingTables, source: StagingTable
) -> DataFrame:
    order_id, position = source.key
    marked = orders.withColumn("_has_order", F.lit(True))
    on = [*staging.scope, order_id]
    paired = joins.salted_lookup(rows, marked, on, position, staging[source])
    return mark_rejected(paired, {"no_order": F.isnull("_has_order")}).drop(
        "_has_order"
    )


def _address_column_mapping(party: str) -> dict[str, str]:
    return {
        f"{party}_zip_code_prefix": "zip_prefix",
        f"{party}_city": "city",
        f"{party}_state": "state",
    }
