"""Tests for warehouse load behavior: interruption, validation, quarantine and reruns."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from ordermart.analytics.restatement import monthly_ticket_restatement
from ordermart.plain_sql import load_sql
from ordermart.plans.loads import (
    warehouse_build,
    warehouse_incremental_load,
    warehouse_load_from_csv,
)
from ordermart.plans.monitoring import warehouse_constraint_audit
from ordermart.schemas.staging import CUSTOMERS, ITEMS, ORDERS
from ordermart.schemas.warehouse import DIM_SELLER, FACT_ORDER_ITEM, FACT_PAYMENT
from ordermart.sources.exports import read_all_exports, read_first_export
from ordermart.staging.area import StagingArea
from ordermart.warehouse import proposals
from ordermart.warehouse.audit import ConstraintError
from ordermart.warehouse.controls import control_totals
from ordermart.warehouse.gate import strict_load_gate
from ordermart.warehouse.history import dimension_change_log
from ordermart.warehouse.load import ExportLoad
from ordermart.warehouse.lookups import fact_slice_lookups
from ordermart.warehouse.rejects import quarantine_backlog
from ordermart.warehouse.slices import MIN_BUCKETS, ItemSlices
from ordermart.warehouse.store import Warehouse, open_star
from ordermart.warehouse.tables import fact_order_item_upsert
from tests.helpers import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.marketplace import (
    PURCHASE_TIME,
    add_file,
    to_export_rows,
    make_dirty_tables,
    make_single_order_export,
    write_tables,
)

MUCH_LATER = PURCHASE_TIME + timedelta(days=300)


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


@pytest.fixture
def sale_dir(tmp_path):
    return write_tables(tmp_path / "data", **make_single_order_export())


def test_csv_load_builds_warehouse_from_well_formed_files(spark, messy_dir):
    summary = warehouse_load_from_csv(spark, messy_dir)
    assert_matches_sql(summary, messy_dir, load_sql("plans", "first_load_summary"))


def test_rejected_rows_are_quarantined_with_original_values(spark, warehouse, tmp_path):
    ids = [("c", "a"), ("c", "a"), ("c", "b"), (None, "a")]
    customers = [
        (customer_id, unique_id, 1, "x", "SP") for customer_id, unique_id in ids
    ]
    export = make_single_order_export(raw_customers=customers)
    warehouse_build(spark, write_tables(tmp_path, **export), warehouse.root)

    reasons = ["conflicting_rows"] * 3 + ["null_key"]
    expected = [
        (*row, reason, "first") for row, reason in zip(customers, reasons, strict=True)
    ]
    assert_same_rows(warehouse.quarantine(CUSTOMERS).read(), expected)
    orphan_item = (*export[ITEMS.name][0], "no_customer", "first")
    assert_same_rows(warehouse.quarantine(ITEMS).read(), [orphan_item])


@pytest.mark.parametrize(
    "fault",
    [
        {"raw_sellers": [("s", 1, "x", "SP"), ("s", 2, "x", "SP")]},
        {"raw_payments": [("o", None)]},
        {"raw_category_translation": [("livros", "books"), ("livros", "novels")]},
    ],
    ids=["conflicting key", "null key", "ambiguous translation"],
)
def test_strict_load_publishes_nothing_on_key_violation(
    spark, warehouse, tmp_path, fault
):
    data_dir = write_tables(tmp_path, **make_single_order_export(**fault))
    with pytest.raises(ConstraintError, match="strict load refused"):
        warehouse_build(spark, data_dir, warehouse.root, strict=True)
    assert not any(table.merges() for table in warehouse.tables())


def test_load_publishes_nothing_on_foreign_key_violation(
    spark, warehouse, sale_dir, monkeypatch
):
    monkeypatch.delitem(proposals.CALENDAR_SOURCES, ORDERS)
    with pytest.raises(
        ConstraintError, match="fact_order_item.delivered_customer_date_id: 1"
    ):
        warehouse_build(spark, sale_dir, warehouse.root)
    assert not any(table.merges() for table in warehouse.tables())


def test_update_violating_foreign_key_is_rejected(
    spark, warehouse, tmp_path, monkeypatch
):
    correction = make_single_order_export(
        raw_orders=[("o", "c", "delivered", PURCHASE_TIME, None, None, MUCH_LATER)]
    )
    incremental_rows = to_export_rows(date(2025, 1, 8), **correction)
    first_export, second_export = read_all_exports(
        spark,
        write_tables(
            tmp_path, **make_single_order_export(), later_exports=incremental_rows
        ),
    )
    ExportLoad(warehouse, first_export).run()
    monkeypatch.delitem(proposals.CALENDAR_SOURCES, ORDERS)
    with pytest.raises(
        ConstraintError, match="updated fact_order_item.delivered_customer_date_id"
    ):
        ExportLoad(warehouse, second_export).run()
    assert all(
        table.load_ids() == [first_export.load_id] for table in warehouse.tables()
    )


def test_interrupted_load_is_readable_and_completes_on_rerun(
    spark, warehouse, sale_dir
):
    ExportLoad(warehouse, read_first_export(spark, sale_dir), strict=True).run(
        stop_after=FACT_ORDER_ITEM
    )
    items = warehouse.star()[FACT_ORDER_ITEM].collect()
    assert (len(items), warehouse.star()[FACT_PAYMENT].count()) == (1, 0)

    warehouse_build(spark, sale_dir, warehouse.root)
    assert warehouse.star()[FACT_ORDER_ITEM].collect() == items
    assert warehouse.star()[FACT_PAYMENT].count() == 1


def test_incremental_load_updates_price_but_not_seller(spark, warehouse, tmp_path):
    correction = make_single_order_export(
        raw_sellers=[("other", 1, "x", "SP")],
        raw_order_items=[("o", 1, "p", "other", None, Decimal("9.00"), None)],
    )
    incremental_rows = to_export_rows(date(2025, 1, 8), **correction)
    data_dir = write_tables(
        tmp_path, **make_single_order_export(), later_exports=incremental_rows
    )
    history = warehouse_incremental_load(spark, data_dir, warehouse.root)
    assert_matches_sql(history, data_dir, load_sql("plans", "load_history"))
    assert_same_rows(
        StagingArea(spark, warehouse.root).read()[ITEMS], correction[ITEMS.name]
    )

    warehouse.compact()
    star = warehouse.star()
    item = star.describe(star[FACT_ORDER_ITEM], DIM_SELLER, "seller_id")
    assert_same_rows(
        item.select("seller_id", "shipping_limit_date_id", "price", "freight_value"),
        [("s", PURCHASE_TIME.date(), Decimal("9.00"), None)],
    )


def test_late_arriving_export_is_merged_in_export_date_order(
    spark, warehouse, tmp_path
):
    def collect_item_keys():
        return set(
            warehouse.star()[FACT_ORDER_ITEM].select("fact_id", *ITEMS.key).collect()
        )

    tables = make_dirty_tables()
    late_date = date(2025, 1, 8)
    late_rows = [
        row for row in tables["later_exports"] if row["export_date"] == late_date
    ]
    on_time_rows = [
        row for row in tables["later_exports"] if row["export_date"] != late_date
    ]
    data_dir = write_tables(tmp_path, **tables | {"later_exports": on_time_rows})
    sql_by_job = {
        warehouse_incremental_load: load_sql("plans", "load_history"),
        fact_order_item_upsert: load_sql("warehouse", "merged_items"),
        dimension_change_log: load_sql("warehouse", "dimension_changes"),
        monthly_ticket_restatement: load_sql("analytics", "ticket_restatements"),
    }
    for job in sql_by_job:
        job(spark, data_dir, warehouse.root)
    keys_before = collect_item_keys()

    add_file(data_dir, "later_exports", late_rows)
    for job, reference_sql in sql_by_job.items():
        assert_matches_sql(
            job(spark, data_dir, warehouse.root), data_dir, reference_sql
        )
    assert keys_before < collect_item_keys()


def test_merges_into_large_tables_match_all_existing_keys(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr("ordermart.warehouse.load.LARGE_TABLE_ROWS", 1)
    history = warehouse_incremental_load(spark, messy_dir)
    assert_matches_sql(history, messy_dir, load_sql("plans", "load_history"))


def test_audit_detects_missing_dimension_rows(spark, warehouse, sale_dir):
    def get_violations():
        return warehouse_constraint_audit(spark, sale_dir, warehouse.root).filter(
            "violations > 0"
        )

    assert get_violations().isEmpty()
    warehouse.table(DIM_SELLER).without({"first"}).publish()
    assert_same_rows(
        get_violations(), [("foreign_key", "fact_order_item.seller_sk", 1)]
    )


def test_control_totals_report_missing_rows_and_amounts(spark, warehouse, sale_dir):
    def get_unaccounted_totals():
        totals = control_totals(warehouse, read_first_export(spark, sale_dir))
        return totals.filter("heading = 'unaccounted' AND row_count != 0").drop(
            "heading"
        )

    warehouse_build(spark, sale_dir, warehouse.root)
    assert get_unaccounted_totals().isEmpty()
    warehouse.table(FACT_PAYMENT).without({"first"}).publish()
    assert_same_rows(get_unaccounted_totals(), [("raw_payments", 1, Decimal("12.00"))])


def test_control_totals_distinguish_missing_rows_from_exact_duplicates(
    spark, warehouse, sale_dir
):
    warehouse_build(spark, sale_dir, warehouse.root)
    add_file(
        sale_dir,
        "raw_customers",
        [("c", "someone else"), *make_single_order_export()["raw_customers"]],
    )
    totals = control_totals(warehouse, read_first_export(spark, sale_dir))
    counts = totals.filter("table_name = 'raw_customers'").select(
        "heading", "row_count"
    )
    expected = {
        "staged": 3,
        "repeated": 1,
        "quarantined": 0,
        "loaded": 1,
        "unaccounted": 1,
    }
    assert dict(counts.collect()) == expected


def test_conflicting_order_stays_in_quarantine_backlog_until_corrected(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path, raw_orders=[("o", "c"), ("o", "other")])
    backlog = quarantine_backlog(spark, data_dir, warehouse.root)
    assert_same_rows(
        backlog, [("loaded_orders", "o", None, "conflicting_rows", 1, 0, None)]
    )

    add_file(
        data_dir,
        "later_exports",
        to_export_rows(date(2025, 1, 8), raw_orders=[("o", "c")]),
    )
    assert quarantine_backlog(spark, data_dir, warehouse.root).isEmpty()


def test_slice_bucket_count_scales_with_fact_table_size(
    spark, warehouse, tmp_path, monkeypatch
):
    sellers = [(f"s{n}",) for n in range(60)]
    items = [("o", n, "p", f"s{n}") for n in range(60)]
    data_dir = write_tables(
        tmp_path, **make_single_order_export(raw_sellers=sellers, raw_order_items=items)
    )
    warehouse_build(spark, data_dir, warehouse.root)
    slices = ItemSlices(warehouse)
    with pytest.raises(FileNotFoundError, match="refresh"):
        slices.read("seller", "s7")

    monkeypatch.setattr("ordermart.warehouse.slices.ROWS_PER_BUCKET", 2)
    slices.refresh()
    monkeypatch.undo()
    assert (
        len(list(Path(warehouse.root).glob("slices/by_seller/*/bucket=*")))
        > MIN_BUCKETS
    )
    assert_same_rows(slices.read("seller", "s7").select("order_item_id"), [(7,)])


def test_slice_lookup_uses_partition_pruning_and_pushdown(
    spark, warehouse, sale_dir, capsys
):
    totals = fact_slice_lookups(
        spark, sale_dir, warehouse.root, seller="s", product="unknown"
    )
    expected = [("purchase_date", "2024-03-01", 1, 1, 12), ("seller", "s", 1, 1, 12)]
    assert_same_rows(totals, expected)

    plan = get_physical_plan(ItemSlices(warehouse).read("seller", "s"), capsys)
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert "EqualTo(seller_id,s)" in plan


def test_open_star_raises_when_warehouse_is_missing(spark, sale_dir, output_dir):
    with pytest.raises(FileNotFoundError):
        open_star(spark, sale_dir, output_dir)


def test_strict_load_gate_counts_join_fanout_without_materializing_it(spark, tmp_path):
    duplicated_tables = {
        name: rows * 7000 for name, rows in make_single_order_export().items()
    }
    report = strict_load_gate(spark, write_tables(tmp_path, **duplicated_tables))
    assert_same_rows(
        report.filter("would_abort").select(
            "table_name", "proposed_rows", "repeated_keys"
        ),
        [("fact_order_item", None, 1), ("fact_payment", 7000**2, 1)],
    )
