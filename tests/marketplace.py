"""Marketplace exports for tests. All IDs, locations, amounts and review texts are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart.schemas.staging import (
    CSV_RECORDS_SCHEMA,
    LATER_EXPORTS_SCHEMA,
    STAGING_TABLES,
)

SCHEMAS = {
    **{table.name: table.schema for table in STAGING_TABLES},
    "later_exports": LATER_EXPORTS_SCHEMA,
    "csv_records": CSV_RECORDS_SCHEMA,
}
EXPORT_FIELDS = {
    table.name: table.export_field for table in STAGING_TABLES if table.export_field
}

PURCHASE_TIME = datetime(2024, 3, 1, 12)


def write_tables(folder, **tables):
    """Write one Parquet file per table and return the directory. Omitted tables are empty."""
    for table_name in SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def add_file(folder, table_name, rows):
    """Append a Parquet file to a table. Each row is a dict or a tuple of the leading columns."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    path = Path(folder) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([to_dict(table_name, row) for row in rows], schema)
    pq.write_table(table, path / f"part-{len(list(path.iterdir())):03d}.parquet")


def to_dict(table_name, row):
    return (
        row
        if isinstance(row, dict)
        else dict(zip(SCHEMAS[table_name].names, row, strict=False))
    )


def to_export_rows(day, **tables):
    """Convert staging table rows to `later_exports` rows for the given export date."""
    return [
        {"export_date": day, field: to_dict(table_name, row)}
        for table_name, field in EXPORT_FIELDS.items()
        for row in tables.get(table_name, [])
    ]


def to_csv_record(table_name, row):
    """Serialize a row as a CSV record, quoting all string values."""

    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(
        format_field(to_dict(table_name, row).get(column))
        for column in SCHEMAS[table_name].names
    )


def to_csv_record_rows(records_by_file):
    """Build `csv_records` rows from a mapping of (table, file name) to data records."""
    numbered_records = [
        (*file_key, record_number, record)
        for file_key, records in records_by_file.items()
        for record_number, record in enumerate(["any header", *records], start=1)
    ]
    return [(record_id, *row) for record_id, row in enumerate(numbered_records)]


def write_csv_files(folder, tables, line_end="\n"):
    """Write one CSV file per staging table and return the directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in STAGING_TABLES:
        records = [to_csv_record(table.name, row) for row in tables.get(table.name, [])]
        text = "".join(line + line_end for line in [",".join(table.columns), *records])
        (folder / f"{table.name}.csv").write_bytes(text.encode())
    return str(folder)


def make_single_order_export(**table_overrides):
    """Build a clean export of one paid and delivered order, with optional table overrides."""
    delivered_at = PURCHASE_TIME + timedelta(days=5)
    estimated_delivery = PURCHASE_TIME + timedelta(days=9)
    return {
        "raw_customers": [("c", "person", 1000, "vila alta", "SP")],
        "raw_sellers": [("s", 2000, "porto azul", "RJ")],
        "raw_products": [("p", "livros", 1, 1, 1, 300, 20, 2, 14)],
        "raw_category_translation": [("livros", "books")],
        "raw_orders": [
            (
                "o",
                "c",
                "delivered",
                PURCHASE_TIME,
                PURCHASE_TIME,
                PURCHASE_TIME,
                delivered_at,
                estimated_delivery,
            )
        ],
        "raw_order_items": [
            ("o", 1, "p", "s", PURCHASE_TIME, Decimal("10.00"), Decimal("2.00"))
        ],
        "raw_payments": [("o", 1, "voucher", 1, Decimal("12.00"))],
        **table_overrides,
    }


def make_dirty_tables(seed=7):
    """Build small versions of all ten tables with nulls, duplicates, conflicts, orphans and boundary values."""
    rng = Random(seed)
    initial_export = _generate_dirty_export(rng, range(60))
    later_exports = [{"export_date": date(2025, 1, 29)}]
    for week in range(2):
        export = _generate_dirty_export(rng, rng.sample(range(80), 40))
        later_exports += to_export_rows(date(2025, 1, 8 + 7 * week), **export)
    later_exports.append(
        {**later_exports[-1], **later_exports[1], "order_row": {"order_id": None}}
    )
    rng.shuffle(later_exports)

    files = {
        (name, "clean.csv"): [to_csv_record(name, row) for row in initial_export[name]]
        for name in initial_export
    }
    # Deliberately malformed records.
    files["raw_sellers", "broken.csv"] = [
        's1,1,"open,SP',
        "s1,1,x",
        "s1,1.5,x,SP",
        "s99,1,x,SP",
    ]
    files["raw_order_items", "broken.csv"] = [
        "o1,9,p1,s1,2023-02-29,1,1",
        'o1,8,,"",,-7.505,0',
    ]
    files["raw_reviews", "header only.csv"] = []
    files["raw_unknown", "other.csv"] = ["1,2"]
    return {
        **initial_export,
        "later_exports": later_exports,
        "csv_records": to_csv_record_rows(files),
    }


# The emoji sorts last by code point; the full-width letter sorts last by UTF-16 code unit.
_ODD_IDS = ["", "Ａ", "\U0001f4e6"]
_CUSTOMERS = [f"c{n}" for n in range(25)] + _ODD_IDS
_SELLERS = [f"s{n}" for n in range(9)] + _ODD_IDS
_PRODUCTS = [f"p{n}" for n in range(15)] + _ODD_IDS
_STATES = ["SP", "SP", "RJ", "MG", "sp", " SP", ""]
_CITIES = ["s\u00e3o bento", "sa\u0303o bento", "VILA ALTA", ""]
_TEXTS = [
    "",
    " ",
    "NULL",
    'said "ok", then left',
    "two\nlines",
    "cr\r\nlf\r",
    "\\",
    "\U0001f44d",
]
_AMOUNTS = [
    Decimal(text)
    for text in "10 10 10 11 11.01 0.01 0 -9.9 35.55 9999999999.99".split()
]
# Timestamps around a year boundary, a leap day and a DST transition.
_PURCHASES = [
    "2023-12-31 23:59",
    "2024-02-29 00:00",
    "2024-03-10 02:30",
    "2024-12-29 08:00",
]


def _generate_dirty_export(rng, order_numbers):
    choice, choices = rng.choice, rng.choices

    def add_jitter(timestamp):
        return timestamp + timedelta(
            hours=choice([-30, 0, 1, 24, 49, 200, 900]), seconds=choice([0, 7])
        )

    def generate_address():
        return choice([1000, 2000, -1]), choice(_CITIES), choice(_STATES)

    customer_unique_ids = [f"c{n}" for n in range(45)] + [""]
    categories = [f"k{n}" for n in range(14)] + ["", "K1"]
    sizes = [-1, 0, 10, 20, 999, 1000, 2500, 2**31 - 1]
    tables = {
        "raw_customers": [
            (customer_id, choice(customer_unique_ids), *generate_address())
            for customer_id in _CUSTOMERS
        ],
        "raw_sellers": [(seller_id, *generate_address()) for seller_id in _SELLERS],
        "raw_products": [
            (product_id, choice(categories), *choices(sizes, k=7))
            for product_id in _PRODUCTS
        ],
        "raw_category_translation": [
            (f"k{n}", f"english {min(n, 11)}") for n in range(13)
        ],
        **{
            name: []
            for name in ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")
        },
    }
    for order_id in (f"o{number}" for number in order_numbers):
        purchased_at = datetime.fromisoformat(choice(_PURCHASES)) + timedelta(
            days=choice([0, 0, 1, 7, 21])
        )
        status = choice(
            ["delivered"] * 4 + ["Delivered", "shipped", "canceled", "unavailable"]
        )
        stage_times = [
            add_jitter(purchased_at),
            add_jitter(purchased_at),
            choice([None, *[add_jitter(purchased_at)] * 3]),
        ]
        estimated_delivery = add_jitter(purchased_at).replace(
            hour=0, minute=0, second=0
        )
        tables["raw_orders"].append(
            (
                order_id,
                choice(_CUSTOMERS),
                status,
                purchased_at,
                *stage_times,
                estimated_delivery,
            )
        )
        for sequence_number in range(1, 1 + choice([0, 1, 1, 2, 3, 8])):
            item = (
                choice(_PRODUCTS),
                choice(_SELLERS),
                add_jitter(purchased_at),
                *choices(_AMOUNTS, k=2),
            )
            tables["raw_order_items"].append((order_id, sequence_number, *item))
        for sequence_number in range(1, 1 + choice([0, 1, 1, 2])):
            payment = (
                choice(["voucher", "VOUCHER", ""]),
                choice([0, 1, 3]),
                choice(_AMOUNTS),
            )
            tables["raw_payments"].append((order_id, sequence_number, *payment))
        for _ in range(choice([0, 1, 2])):
            review = (
                choice(range(7)),
                choice(_TEXTS),
                choice(_TEXTS),
                purchased_at,
                add_jitter(purchased_at),
            )
            tables["raw_reviews"].append((choice(["r1", "r2"]), order_id, *review))
    return {name: _corrupt_rows(rng, rows) for name, rows in tables.items()}


def _corrupt_rows(rng, rows):
    """Return shuffled rows with random nulls, exact duplicates and duplicates with one changed field."""
    rows = [
        tuple(None if rng.random() < 0.04 else value for value in row) for row in rows
    ]
    duplicates = rng.sample(rows, len(rows) // 8)
    for row in rng.sample(rows, len(rows) // 10):
        index = rng.randrange(1, len(row))
        duplicates.append(
            (
                *row[:index],
                rng.choice([None, rng.choice(rows)[index]]),
                *row[index + 1 :],
            )
        )
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))
