"""Tests for rerunning jobs in the same output directory with changed and unchanged input."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermart.plain_sql import load_sql
from ordermart.plans.loads import (
    load_typed_folder,
    warehouse_build,
    warehouse_incremental_load,
)
from ordermart.plans.monitoring import load_and_monitor_cycle, quality_monitor_run
from ordermart.quality.reports import ReportStore
from ordermart.quality.trends import quality_by_export
from ordermart.schemas.staging import ITEMS, SELLERS, STAGING_TABLES
from ordermart.schemas.warehouse import DIM_SELLER, FACT_ORDER_ITEM
from ordermart.sources.exports import read_all_exports, read_staging
from ordermart.sources.fingerprints import table_fingerprints
from ordermart.staging.area import StagingArea
from ordermart.warehouse.load import ExportLoad
from ordermart.warehouse.load_ids import (
    export_of,
    make_replay_id,
    make_revision_id,
    parse_revision,
)
from ordermart.warehouse.lookups import fact_slices_kept_current
from ordermart.warehouse.rejects import open_rejects
from ordermart.warehouse.replay import quarantine_replay
from ordermart.warehouse.slices import ItemSlices
from ordermart.warehouse.store import Warehouse, diff_warehouses
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.marketplace import (
    PURCHASE_TIME,
    add_file,
    to_export_rows,
    make_single_order_export,
    write_tables,
)

EXPORT_DAY = date(2025, 1, 8)


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


def item(price, position=1, seller="s"):
    return (
        "o",
        position,
        "p",
        seller,
        PURCHASE_TIME,
        price and Decimal(price),
        Decimal(2),
    )


def list_data_files(directory):
    return {path for path in Path(directory).rglob("part-*")}


@pytest.mark.parametrize("name", ["first", "2025-01-08", "shop+7"])
@pytest.mark.parametrize("revision", [0, 12])
def test_load_id_encodes_export_and_revision(name, revision):
    load_id = make_revision_id(name, revision)
    assert (export_of(load_id), parse_revision(load_id)) == (name, revision)
    assert export_of(make_replay_id(load_id)) == name


def test_fingerprints_ignore_row_order_but_detect_duplicates_and_swapped_values(
    spark, tmp_path
):
    a, b = ("a", 1, "x", None), ("b", 2, "", "SP")
    variants = [[a, b], [b, a], [a, b, b, b], [("a", 1, None, "x"), b], []]
    data_dirs = [
        write_tables(tmp_path / str(n), raw_sellers=rows)
        for n, rows in enumerate(variants)
    ]
    fingerprints = [
        table_fingerprints(read_staging(spark, path), [SELLERS]) for path in data_dirs
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
    ]


def test_merging_corrected_tables_preserves_surrogate_keys(spark, warehouse, tmp_path):
    warehouse_build(
        spark,
        write_tables(tmp_path / "a", **make_single_order_export()),
        warehouse.root,
    )
    corrected = make_single_order_export(
        raw_order_items=[item(20), item(5, position=2)], raw_payments=[]
    )
    data_dir = write_tables(tmp_path / "b", **corrected)
    assert [load_typed_folder(spark, data_dir, warehouse.root) for _ in "12"] == [
        "first+1"
    ] * 2

    diff_df = diff_warehouses(warehouse.star(after="first"), warehouse.star())
    expected = [("fact_order_item", 1, 1, 0, 2, 29), ("fact_payment", 0, 0, 0, 1, 12)]
    assert_same_rows(
        diff_df.filter("amount > 0 OR inserted + updated + renumbered > 0"), expected
    )
    assert_same_rows(
        StagingArea(spark, warehouse.root).read()[ITEMS], corrected[ITEMS.name]
    )


def test_incremental_load_stages_first_export_and_merges_late_files(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path, raw_sellers=[("s",)])
    warehouse_incremental_load(spark, data_dir, warehouse.root)
    assert StagingArea.existing(spark, warehouse.root).read()[SELLERS].count() == 1

    for seller_id in "tu":
        rows_before = set(warehouse.star()[DIM_SELLER].collect())
        add_file(
            data_dir,
            "later_exports",
            to_export_rows(EXPORT_DAY, raw_sellers=[(seller_id,)]),
        )
        history_df = warehouse_incremental_load(spark, data_dir, warehouse.root)
        assert_matches_sql(history_df, data_dir, load_sql("plans", "load_history"))
        assert rows_before < set(warehouse.star()[DIM_SELLER].collect())


def test_quality_by_export_recomputes_metrics_for_changed_export(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path,
        later_exports=to_export_rows(date(2025, 1, 1), **make_single_order_export()),
    )
    for price in (10, -1):
        add_file(
            data_dir,
            "later_exports",
            to_export_rows(EXPORT_DAY, raw_order_items=[item(price)]),
        )
        history_df = quality_by_export(spark, data_dir, output_dir)
        assert_matches_sql(history_df, data_dir, load_sql("quality", "export_metrics"))


def test_quality_rerun_reports_only_latest_export(spark, tmp_path, output_dir):
    for price in (10, None):
        data_dir = write_tables(
            tmp_path / str(price),
            **make_single_order_export(raw_order_items=[item(price)]),
        )
        metrics = dict(
            quality_monitor_run(spark, data_dir, output_dir).drop("dimension").collect()
        )
        assert (
            metrics["fact_order_item.price"]
            == metrics["price>0"]
            == (100 if price else 0)
        )


def test_monitor_cycle_reports_each_load_and_is_idempotent(
    spark, messy_dir, output_dir
):
    statement = load_sql("quality", "metrics_by_load")
    assert_matches_sql(
        load_and_monitor_cycle(spark, messy_dir, output_dir), messy_dir, statement
    )
    assert spark.read.csv(
        f"{output_dir}/reports/timeliness_leadtime", header=True
    ).isEmpty()

    files_before = list_data_files(output_dir)
    assert_matches_sql(
        load_and_monitor_cycle(spark, messy_dir, output_dir), messy_dir, statement
    )
    assert list_data_files(output_dir) == files_before


def test_failed_write_preserves_previous_report(spark, output_dir):
    ReportStore(spark, output_dir).write_rows("numbers", spark.range(2))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        ReportStore(spark, output_dir).write_rows("numbers", failing_df)
    assert_same_rows(
        spark.read.csv(f"{output_dir}/reports/numbers", header=True), ["0", "1"]
    )


def test_staging_deletes_own_stale_versions_and_lists_those_of_other_runs(
    spark, tmp_path, output_dir
):
    staging = read_staging(
        spark, write_tables(tmp_path / "data", **make_single_order_export())
    )
    StagingArea(spark, output_dir).replace(staging)
    other_run_files = list_data_files(output_dir)
    area = StagingArea(spark, output_dir)
    for _ in range(2):
        area.replace(staging)
    assert other_run_files < list_data_files(output_dir)
    assert len(area.unused_folders()) == len(STAGING_TABLES)
    assert_same_rows(
        area.table(ITEMS).all_stored().select("is_current"), [(False,), (True,)]
    )


def test_slices_are_refreshed_after_each_load(spark, messy_dir, warehouse):
    totals_df = fact_slices_kept_current(spark, messy_dir, warehouse.root)
    assert_matches_sql(totals_df, messy_dir, load_sql("warehouse", "followed_slices"))
    assert all("/slices/" in file for file in totals_df.inputFiles())


def test_slice_is_current_when_load_stops_before_slice_refresh(
    spark, warehouse, tmp_path
):
    export_rows = to_export_rows(
        EXPORT_DAY,
        **make_single_order_export(raw_order_items=[item(20), item(5, position=2)]),
    )
    first_export, second_export = read_all_exports(
        spark,
        write_tables(tmp_path, **make_single_order_export(), later_exports=export_rows),
    )
    ExportLoad(warehouse, first_export).run()
    ItemSlices(warehouse).refresh()
    ExportLoad(warehouse, second_export).run(stop_after=FACT_ORDER_ITEM)
    assert_same_rows(
        ItemSlices(warehouse).read("seller", "s").select("price"), [(20,), (5,)]
    )


def test_quarantine_replay_recovers_resolvable_rows_and_is_idempotent(
    spark, warehouse, tmp_path
):
    orphan_items = [
        item(20),
        item(5, position=2),
        item(7, position=3, seller="unknown"),
    ]
    export_rows = to_export_rows(EXPORT_DAY, raw_order_items=orphan_items)
    data_dir = write_tables(
        tmp_path / "data", **make_single_order_export(), later_exports=export_rows
    )
    purchase_date = PURCHASE_TIME.date()
    outcomes = [
        (1, "merged", purchase_date, 22),
        (2, "inserted", purchase_date, 7),
        (3, "waiting", None, None),
    ]
    expected = [("item", "o", *outcome) for outcome in outcomes]
    assert_same_rows(quarantine_replay(spark, data_dir, warehouse.root), expected)
    assert_same_rows(
        open_rejects(warehouse).select("entity_id", "position"), [("o", 3)]
    )

    files_before = list_data_files(warehouse.root)
    assert_same_rows(quarantine_replay(spark, data_dir, warehouse.root), expected)
    assert list_data_files(warehouse.root) == files_before
