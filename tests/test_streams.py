"""Tests that streaming jobs match batch results regardless of batching, input order or restarts."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from ordermart.analytics.restatement import refresh_monthly_tickets
from ordermart.plain_sql import load_sql
from ordermart.schemas.warehouse import DIM_SELLER, FACT_ORDER_ITEM, FACT_PAYMENT
from ordermart.sources.tables import VersionedTable
from ordermart.streaming.orders import stream_overdue_orders
from ordermart.streaming.quality import (
    stream_payment_reconciliation,
    stream_validity_monitor,
)
from ordermart.streaming.revenue import stream_daily_revenue
from ordermart.streaming.runner import STATE_STORE_DEFAULTS, Pace
from ordermart.streaming.staging import stream_csv_staging
from ordermart.streaming.warehouse import stream_warehouse_upsert
from ordermart.warehouse.store import Warehouse
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.marketplace import (
    add_file,
    to_export_rows,
    make_dirty_tables,
    make_single_order_export,
    write_tables,
)
from tests.result_types import run_with_type_check

# Fields: job, streaming source tables, reference SQL for the expected final result.
STREAMS = [
    (stream_csv_staging, ["csv_records"], load_sql("staging", "record_counts")),
    (
        stream_warehouse_upsert,
        ["later_exports"],
        load_sql("streaming", "monthly_fact_totals"),
    ),
    (stream_daily_revenue, ["raw_order_items"], load_sql("streaming", "daily_revenue")),
    (
        stream_validity_monitor,
        ["raw_order_items"],
        load_sql("streaming", "sliding_validity"),
    ),
    (
        stream_payment_reconciliation,
        ["raw_order_items", "raw_payments"],
        load_sql("streaming", "payment_mismatches"),
    ),
    (stream_overdue_orders, ["later_exports"], load_sql("streaming", "overdue_orders")),
]
parametrize_streams = pytest.mark.parametrize(
    ("job", "streamed", "statement"),
    STREAMS,
    ids=[job.__name__ for job, _, _ in STREAMS],
)

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)
EXPORT_DAY = date(2025, 1, 8)


@parametrize_streams
@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_uninterrupted_stream_matches_batch_result(
    spark, request, folder, job, streamed, statement
):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(run_with_type_check(job, spark, data_dir), data_dir, statement)
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_DEFAULTS)


@parametrize_streams
def test_stream_recovers_from_mid_batch_crash(
    spark, tmp_path, output_dir, monkeypatch, job, streamed, statement
):
    tables = make_dirty_tables()
    data_dir = write_tables(
        tmp_path, **tables | {name: tables[name][::3] for name in streamed}
    )
    for name in streamed:
        add_file(data_dir, name, tables[name][1::3])
    original_publish = VersionedTable.publish

    def publish_then_crash(table):
        published = original_publish(table)
        if table.has("batch-1"):
            raise RuntimeError("crash made up for the test")
        return published

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "publish", publish_then_crash)
        with pytest.raises(StreamingQueryException, match="crash made up"):
            job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)

    for name in streamed:
        add_file(data_dir, name, tables[name][2::3])
    assert_matches_sql(
        run_with_type_check(job, spark, data_dir, output_dir), data_dir, statement
    )


def test_late_conflict_retracts_fact_and_preserves_other_keys(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path, later_exports=to_export_rows(EXPORT_DAY, **make_single_order_export())
    )
    warehouse = Warehouse(spark, output_dir)
    stream_warehouse_upsert(spark, data_dir, output_dir)
    payments = warehouse.star()[FACT_PAYMENT].collect()
    assert refresh_monthly_tickets(warehouse).read().count() == len(payments) == 1

    add_file(
        data_dir,
        "later_exports",
        to_export_rows(EXPORT_DAY, raw_sellers=[("s", 9, "else", "SP")]),
    )
    stream_warehouse_upsert(spark, data_dir, output_dir)
    assert warehouse.star()[FACT_ORDER_ITEM].isEmpty()
    assert warehouse.star()[FACT_PAYMENT].collect() == payments
    assert refresh_monthly_tickets(warehouse).read().isEmpty()


def test_merged_row_count_scales_linearly_for_multi_file_export(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path)
    for n in range(7):
        add_file(
            data_dir,
            "later_exports",
            to_export_rows(EXPORT_DAY, raw_sellers=[(f"s{n}",)]),
        )
    stream_warehouse_upsert(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    sellers = Warehouse(spark, output_dir).table(DIM_SELLER)
    merge_attempts = [*sellers.version.withdrawn, *sellers.merges()[1:]]
    assert [part.counts["inserted"] for part in merge_attempts] == [1, 2, 4, 7]
    assert sellers.read().count() == 7


def test_corrected_first_export_is_applied_before_streamed_exports(
    spark, tmp_path, output_dir
):
    seller_updates = to_export_rows(EXPORT_DAY, raw_sellers=[("s", 2)])
    data_dir = write_tables(tmp_path, later_exports=seller_updates)
    stream_warehouse_upsert(spark, data_dir, output_dir)
    add_file(data_dir, "raw_sellers", [("s", 1, "porto azul")])
    stream_warehouse_upsert(spark, data_dir, output_dir)
    sellers = Warehouse(spark, output_dir).table(DIM_SELLER)
    assert sellers.load_ids() == ["first", "first+1", "2025-01-08"]
    assert_same_rows(sellers.read().select("zip_prefix", "city"), [(2, "porto azul")])


def test_late_conflict_restores_previous_order_state(spark, tmp_path, output_dir):
    due_date = datetime(2025, 1, 3)
    shipped = ("o", "c", "shipped", None, None, None, None, due_date)
    delivered = ("o", "c", "delivered", None, None, None, due_date, due_date)
    export_rows = to_export_rows(EXPORT_DAY, raw_orders=[delivered])
    data_dir = write_tables(tmp_path, raw_orders=[shipped], later_exports=export_rows)
    assert stream_overdue_orders(spark, data_dir, output_dir).isEmpty()

    add_file(
        data_dir, "later_exports", to_export_rows(EXPORT_DAY, raw_orders=[shipped])
    )
    overdue_df = stream_overdue_orders(spark, data_dir, output_dir)
    assert_same_rows(overdue_df, [("o", "shipped", None, 5)])
