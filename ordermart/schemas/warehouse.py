"""The star schema: four dimension and two fact tables, with their constraints and merge rules."""

from ordermart.schemas.staging import ORDERS
from ordermart.schemas.types import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    SMALLINT,
    TEXT,
    KeyedTable,
    build_schema,
)

CALENDAR_PARTS = ("year", "quarter", "month", "day", "week", "dow")
PRODUCT_MEASURES = ("weight_g", "length_cm", "height_cm", "width_cm")
ITEM_DATE_COLUMNS = (
    "purchase_date_id",
    "approved_date_id",
    "shipping_limit_date_id",
    "delivered_customer_date_id",
    "estimated_delivery_date_id",
)

DIM_DATE = KeyedTable(
    "dim_date",
    build_schema(date_id=DATE, **dict.fromkeys(CALENDAR_PARTS, SMALLINT)),
    key=("date_id",),
    required=CALENDAR_PARTS,
)

DIM_CUSTOMER = KeyedTable(
    "dim_customer",
    build_schema(
        customer_sk=BIGINT,
        customer_id=TEXT,
        customer_unique_id=TEXT,
        zip_prefix=INT,
        city=TEXT,
        state=TEXT,
    ),
    key=("customer_id",),
    surrogate_key="customer_sk",
    filled_in=("customer_unique_id", "zip_prefix", "city", "state"),
)

DIM_SELLER = KeyedTable(
    "dim_seller",
    build_schema(
        seller_sk=BIGINT, seller_id=TEXT, zip_prefix=INT, city=TEXT, state=TEXT
    ),
    key=("seller_id",),
    surrogate_key="seller_sk",
    filled_in=("zip_prefix", "city", "state"),
)

DIM_PRODUCT = KeyedTable(
    "dim_product",
    build_schema(
        product_sk=BIGINT,
        product_id=TEXT,
        category_name=TEXT,
        category_name_en=TEXT,
        **dict.fromkeys(PRODUCT_MEASURES, INT),
    ),
    key=("product_id",),
    surrogate_key="product_sk",
    filled_in=("category_name", "category_name_en", *PRODUCT_MEASURES),
)

FACT_ORDER_ITEM = KeyedTable(
    "fact_order_item",
    build_schema(
        fact_id=BIGINT,
        order_id=TEXT,
        order_item_id=INT,
        customer_sk=BIGINT,
        seller_sk=BIGINT,
        product_sk=BIGINT,
        **dict.fromkeys(ITEM_DATE_COLUMNS, DATE),
        order_status=TEXT,
        price=MONEY,
        freight_value=MONEY,
    ),
    key=("order_id", "order_item_id"),
    surrogate_key="fact_id",
    overwritten=(
        "delivered_customer_date_id",
        "order_status",
        "price",
        "freight_value",
    ),
    required=("customer_sk", "seller_sk", "product_sk"),
    parents={
        "customer_sk": DIM_CUSTOMER,
        "seller_sk": DIM_SELLER,
        "product_sk": DIM_PRODUCT,
        **dict.fromkeys(ITEM_DATE_COLUMNS, DIM_DATE),
    },
    sorted_by=("purchase_date_id",),
)

FACT_PAYMENT = KeyedTable(
    "fact_payment",
    build_schema(
        payment_id=BIGINT,
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
        purchase_date_id=DATE,
    ),
    key=("order_id", "payment_sequential"),
    surrogate_key="payment_id",
    overwritten=("payment_type", "payment_installments", "payment_value"),
    parents={"purchase_date_id": DIM_DATE},
    sorted_by=("purchase_date_id",),
)

# Orders accepted by the latest load, which both fact tables join to. Not part of the star schema.
LOADED_ORDERS = KeyedTable(
    "loaded_orders", ORDERS.schema, ORDERS.key, keeps_last_load_only=True
)

ENTITY_DIMENSIONS = {
    "customer": DIM_CUSTOMER,
    "seller": DIM_SELLER,
    "product": DIM_PRODUCT,
}

# In load order: each table comes after the tables it references.
WAREHOUSE_TABLES = (
    DIM_DATE,
    DIM_CUSTOMER,
    DIM_SELLER,
    DIM_PRODUCT,
    FACT_ORDER_ITEM,
    FACT_PAYMENT,
)
