"""Tests for the monitor's report files, and for quality jobs against brute-force references."""

import csv
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from ordermart.plain_sql import load_sql
from ordermart.quality import details, drift, prices
from ordermart.quality.monitor import run_monitor
from ordermart.quality.reports import ReportStore
from ordermart.schemas.staging import ENTITY_TABLES, STAGING_TABLES
from ordermart.sources.exports import read_staging
from ordermart.warehouse.star import StarViews
from tests.helpers import assert_same_rows, read_rows, run_sql, reference_trim_outliers
from tests.marketplace import to_export_rows, make_single_order_export, write_tables

FOREIGN_KEYS = [
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_order_items", "seller_id", "raw_sellers"),
    ("raw_order_items", "product_id", "raw_products"),
    ("raw_payments", "order_id", "raw_orders"),
    ("raw_reviews", "order_id", "raw_orders"),
    ("raw_products", "product_category_name", "raw_category_translation"),
]


def group_rows_by_non_null_key(data_dir, table):
    groups = defaultdict(list)
    for row in read_rows(data_dir, table.name):
        groups[tuple(row[name] for name in table.key)].append(row)
    return {key: rows for key, rows in groups.items() if None not in key}


def test_monitor_writes_csv_and_overwrites_previous_run(spark, messy_dir, tmp_path):
    reports = ReportStore.at(spark, str(tmp_path / "output"))
    for data_dir in (
        messy_dir,
        write_tables(tmp_path / "clean", **make_single_order_export()),
    ):
        staging = read_staging(spark, data_dir)
        run_monitor(staging, StarViews(staging), reports)

    def read_report(name):
        (file,) = (tmp_path / "output" / "reports" / name).rglob("*.csv")
        return list(csv.reader(file.read_text("utf-8").splitlines()))

    assert read_report("consistency") == [
        ["rule", "pass_pct"],
        ["delivered_after_purchase", "100.0"],
        ["delivered_has_date", "100.0"],
        ["shipping_limit_after_purchase", "100.0"],
        ["sum(payments)≈sum(items)", "100.0"],
    ]
    assert ["raw_payments(order_id,payment_sequential)", "0"] in read_report(
        "uniqueness"
    )
    assert read_report("timeliness_ontime") == [["ontime_pct"], ["100.0"]]
    assert read_report("timeliness_leadtime") == [["lead_time_days"], ["5"]]
    assert read_report("charts/timeliness") == [
        ["label", "value"],
        ["on_time_delivery_rate", "100.0"],
    ]
    assert len(read_report("charts/lead_time_histogram")) == 31
    for dimension in ("completeness", "uniqueness", "validity", "consistency"):
        assert read_report(f"charts/{dimension}") == [
            ["label", "value"],
            *read_report(dimension)[1:],
        ]


def test_duplicate_key_details(spark, data_dir):
    expected = []
    for table in ENTITY_TABLES:
        for key, rows in group_rows_by_non_null_key(data_dir, table).items():
            distinct_rows = {tuple(row.values()) for row in rows}
            conflicting_columns = [
                name for name in table.columns if len({row[name] for row in rows}) > 1
            ]
            if len(rows) > 1:
                stats = len(rows), len(distinct_rows), ",".join(conflicting_columns)
                expected.append((table.name, *(*key, None)[:2], *stats))
    assert_same_rows(details.duplicate_key_details(spark, data_dir), expected)


def test_staging_constraints(spark, data_dir):
    def read_column(table_name, column):
        return [row[column] for row in read_rows(data_dir, table_name)]

    expected = []
    for table in ENTITY_TABLES:
        groups = group_rows_by_non_null_key(data_dir, table).values()
        expected.append(("unique", table.name, sum(len(rows) - 1 for rows in groups)))
        for name in table.key:
            null_count = read_column(table.name, name).count(None)
            expected.append(("not_null", f"{table.name}.{name}", null_count))
    for child, column, parent in FOREIGN_KEYS:
        valid_keys = {None, *read_column(parent, column)}
        orphan_count = sum(
            value not in valid_keys for value in read_column(child, column)
        )
        expected.append(("foreign_key", f"{child}.{column}", orphan_count))
    assert_same_rows(details.staging_constraint_report(spark, data_dir), expected)


def test_column_profile(spark, data_dir):
    expected = []
    for table in STAGING_TABLES:
        rows = read_rows(data_dir, table.name)
        for name in table.columns:
            counts = Counter(row[name] for row in rows)
            row_count = len(rows)
            null_count = counts.pop(None, 0)
            non_null_pct = (
                (20_000 * (row_count - null_count) + row_count) // (2 * row_count) / 100
                if rows
                else None
            )
            stats = (
                counts[""],
                len(counts),
                max(counts.values(), default=0),
                non_null_pct,
            )
            expected.append((table.name, name, row_count, null_count, *stats))
    assert_same_rows(details.staging_column_profile(spark, data_dir), expected)


def test_price_outlier_bounds(spark, data_dir):
    _, categories = run_sql(data_dir, load_sql("quality", "prices_by_category"))
    expected = [(name, *reference_trim_outliers(values)) for name, values in categories]
    assert_same_rows(prices.price_outlier_bounds(spark, data_dir), expected)


def test_drift_detects_price_unit_change_to_cents(spark, tmp_path):
    export_in_cents = make_single_order_export(
        raw_order_items=[("o", 1, "p", "s", None, Decimal(1000), Decimal("2.50"))]
    )
    export_rows = to_export_rows(date(2025, 1, 8), **export_in_cents)
    data_dir = write_tables(
        tmp_path, **make_single_order_export(), later_exports=export_rows
    )
    drifted_df = drift.export_value_drift(spark, data_dir).filter("moved_pct > 0")
    assert_same_rows(
        drifted_df,
        [(date(2025, 1, 8), "raw_order_items.price", 1, 100, 1, "1000", 100)],
    )
