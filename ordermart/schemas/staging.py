"""Definitions of the eight staging tables and the later-export and CSV record input schemas."""

from ordermart.schemas.types import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    StagingTable,
    build_schema,
)

CUSTOMERS = StagingTable(
    "raw_customers",
    build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=INT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    key=("customer_id",),
    export_field="customer_row",
)

SELLERS = StagingTable(
    "raw_sellers",
    build_schema(
        seller_id=TEXT, seller_zip_code_prefix=INT, seller_city=TEXT, seller_state=TEXT
    ),
    key=("seller_id",),
    export_field="seller_row",
)

TRANSLATIONS = StagingTable(
    "raw_category_translation",
    build_schema(product_category_name=TEXT, product_category_name_english=TEXT),
    key=("product_category_name",),
)

# The "lenght" misspelling matches the source exports.
PRODUCTS = StagingTable(
    "raw_products",
    build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    key=("product_id",),
    export_field="product_row",
    unused=("product_name_lenght", "product_description_lenght", "product_photos_qty"),
    parents={"product_category_name": TRANSLATIONS},
)

ORDERS = StagingTable(
    "raw_orders",
    build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP,
        order_approved_at=TIMESTAMP,
        order_delivered_carrier_date=TIMESTAMP,
        order_delivered_customer_date=TIMESTAMP,
        order_estimated_delivery_date=TIMESTAMP,
    ),
    key=("order_id",),
    export_field="order_row",
    parents={"customer_id": CUSTOMERS},
)

ITEMS = StagingTable(
    "raw_order_items",
    build_schema(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIMESTAMP,
        price=MONEY,
        freight_value=MONEY,
    ),
    key=("order_id", "order_item_id"),
    export_field="item_row",
    parents={"order_id": ORDERS, "seller_id": SELLERS, "product_id": PRODUCTS},
)

PAYMENTS = StagingTable(
    "raw_payments",
    build_schema(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    key=("order_id", "payment_sequential"),
    export_field="payment_row",
    parents={"order_id": ORDERS},
)

REVIEWS = StagingTable(
    "raw_reviews",
    build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIMESTAMP,
        review_answer_timestamp=TIMESTAMP,
    ),
    export_field="review_row",
    parents={"order_id": ORDERS},
)

STAGING_TABLES = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    TRANSLATIONS,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
)

# The tables whose natural keys the warehouse relies on.
ENTITY_TABLES = (CUSTOMERS, SELLERS, PRODUCTS, ORDERS, ITEMS, PAYMENTS)

# Order lifecycle timestamp columns in `ORDERS`.
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Statuses of orders that will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")

# Codes for Brazil's 26 states and Federal District, sorted by full name.
STATE_CODES = tuple(
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO".split()
)

# Schema for exports after the first; each struct column holds a row of one staging table.
LATER_EXPORTS_SCHEMA = build_schema(
    export_date=DATE,
    **{
        table.export_field: table.schema
        for table in STAGING_TABLES
        if table.export_field
    },
)

# Schema for raw CSV data with one row per record; record 1 of each file is the header.
CSV_RECORDS_SCHEMA = build_schema(
    record_id=BIGINT, target_table=TEXT, file_name=TEXT, record_no=INT, record=TEXT
)
