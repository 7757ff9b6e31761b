"""Test that large-table code paths match the small-table results while shuffling few rows."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermart.operators.constraints import (
    broken_constraints,
    foreign_key,
    not_null,
    unique,
)
from ordermart.operators.frames import compare_rows, empty_frame
from ordermart.operators.joins import count_salted_lookup, lookup
from ordermart.operators.keys import resolve_keys, resolve_repeated_keys
from ordermart.plain_sql import load_sql
from ordermart.schemas.staging import SELLERS
from ordermart.schemas.warehouse import FACT_PAYMENT
from ordermart.sources.exports import StagingTables, read_all_exports, read_staging
from ordermart.sources.fingerprints import fingerprints
from ordermart.sources.tables import UnkeyedTable
from ordermart.staging.area import summarize_content
from ordermart.warehouse.audit import run_full_audit
from ordermart.warehouse.load import load_exports
from ordermart.warehouse.lookups import fact_slice_lookups
from ordermart.warehouse.rejects import fact_load_rejects
from ordermart.warehouse.replay import replay_quarantine
from ordermart.warehouse.slices import ItemSlices
from ordermart.warehouse.store import Warehouse, diff_warehouses
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)
from tests.marketplace import to_export_rows, make_single_order_export, write_tables

RULES = [
    not_null("sale", "id"),
    unique("sale", ["id"]),
    foreign_key("sale", "shop", "shop", "id"),
]


@pytest.fixture(autouse=True)
def large_tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def corrected(spark, output_dir):
    """Return a 5,000-payment snapshot and the warehouse after 20 inserts and 30 updates."""

    def make_payments(start, end, value):
        key_columns = {
            "order_id": F.col("id").cast("string"),
            "payment_sequential": F.lit(1),
        }
        df = spark.range(start, end).withColumns(
            {**key_columns, "payment_value": F.lit(value)}
        )
        return df.to(FACT_PAYMENT.schema).drop("payment_id")

    warehouse = Warehouse(spark, output_dir)
    initial_table = (
        warehouse.table(FACT_PAYMENT).merged(make_payments(0, 5000, 1), "1").publish()
    )
    snapshot = warehouse.star()
    assert snapshot[FACT_PAYMENT].count() == 5000
    initial_table.merged(make_payments(4970, 5020, 2), "2").publish()
    return snapshot, warehouse


@pytest.mark.parametrize("words", [1, 1000])
def test_resolve_repeated_keys_matches_resolve_keys(spark, monkeypatch, words):
    monkeypatch.setattr("ordermart.operators.joins.SPLIT_WORDS", words)
    rows = [(f"k{n % 150}", n % 2, n % 4 * (n % 3)) for n in range(200)]
    rows += [
        (None, 1, 1),
        (None, 2, 1),
        (None, 2, 2),
        ("k", None, None),
        (None, None, None),
    ]
    df = make_df(spark, rows, "id string, position int, value int")
    key_columns = ["id", "position"]
    assert_same_rows(
        resolve_repeated_keys(df, key_columns), resolve_keys(df, key_columns)
    )


def test_large_export_builds_same_warehouse(spark, messy_dir, output_dir, monkeypatch):
    monkeypatch.setattr("ordermart.warehouse.load.LARGE_EXPORT_ROWS", 1)
    rejects_df = fact_load_rejects(spark, messy_dir, output_dir)
    assert_matches_sql(rejects_df, messy_dir, load_sql("warehouse", "rejected_facts"))
    warehouse = Warehouse(spark, output_dir)
    assert_matches_sql(
        warehouse.summary(), messy_dir, load_sql("plans", "first_load_summary")
    )
    assert run_full_audit(warehouse.tables()).filter("violations > 0").isEmpty()


def test_diff_warehouses_avoids_shuffling_unchanged_rows(corrected):
    snapshot, warehouse = corrected
    diff_df = diff_warehouses(snapshot, warehouse.star()).filter("row_count > 0")
    assert count_shuffled_rows(diff_df) < 6000
    assert_same_rows(diff_df, [("fact_payment", 20, 30, 0, 5020, 5070)])


def test_tables_use_zstd_compression(corrected):
    files = Path(corrected[1].root).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_compare_rows_shuffles_only_differing_groups(spark):
    comparison_df = compare_rows(spark.range(50_000), spark.range(1, 50_002))
    assert count_shuffled_rows(comparison_df) < 1000
    assert_same_rows(comparison_df, [(50_000, 50_001, 3)])


def test_compare_rows_detects_moved_nulls_and_replaced_duplicates(spark):
    schema = "a int, b int, c array<int>"
    left_df = make_df(
        spark, [(1, None, []), (2, 2, [None, 1]), *[(3, 3, [])] * 2], schema
    )
    right_df = make_df(
        spark, [(None, 1, []), (2, 2, [1, None]), *[(4, 4, [])] * 2], schema
    )
    assert_same_rows(compare_rows(left_df, right_df), [(4, 4, 8)])


def test_slice_tables_are_sorted_without_range_shuffle(
    spark, messy_dir, output_dir, monkeypatch, capsys
):
    written_dfs = []
    original_append = UnkeyedTable.appended

    def spy_append(table, df, label):
        written_dfs.append(df)
        return original_append(table, df, label)

    monkeypatch.setattr(UnkeyedTable, "appended", spy_append)
    totals_df = fact_slice_lookups(spark, messy_dir, output_dir)
    assert_matches_sql(totals_df, messy_dir, load_sql("warehouse", "greatest_slices"))
    assert not any(
        "rangepartitioning" in get_physical_plan(df, capsys) for df in written_dfs
    )
    files = Path(output_dir, "slices/by_seller").rglob("*.parquet")
    seller_ids_by_file = [
        pq.ParquetFile(file).read()["seller_id"].to_pylist() for file in files
    ]
    assert seller_ids_by_file and all(ids == sorted(ids) for ids in seller_ids_by_file)


def test_slice_tables_recover_from_first_copy_without_rejoining(
    spark, messy_dir, output_dir, monkeypatch
):
    original_publish = UnkeyedTable.publish

    def fail_on_seller_publish(table):
        if table.path.endswith("by_seller"):
            raise RuntimeError("crash made up for the test")
        return original_publish(table)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(UnkeyedTable, "publish", fail_on_seller_publish)
        fact_slice_lookups(spark, messy_dir, output_dir)

    original_changes = ItemSlices._changes
    monkeypatch.setattr(
        ItemSlices, "_changes", lambda *args: original_changes(*args).limit(0)
    )
    totals_df = fact_slice_lookups(spark, messy_dir, output_dir)
    assert_matches_sql(totals_df, messy_dir, load_sql("warehouse", "greatest_slices"))


def create_shop_and_sale_tables(spark, *extra_sales):
    sales = [("a", -1), ("b", 2**40), ("c", 2**40), ("d", None), *extra_sales]
    shops_df = make_df(spark, [(-1,), (0,), (2**40,)], "id long")
    return {"shop": shops_df, "sale": make_df(spark, sales, "id string, shop long")}


def test_valid_tables_pass_constraints_without_shuffling_values(spark, monkeypatch):
    monkeypatch.delattr("ordermart.operators.constraints.stack_columns")
    assert (
        broken_constraints(
            create_shop_and_sale_tables(spark), [*RULES, unique("shop", ["id"])]
        )
        == {}
    )


@pytest.mark.parametrize(
    ("sale", "rule"),
    [((None, 0), 0), (("a", 0), 1), (("e", 1), 2), (("e", 63), 2), (("e", 64), 2)],
)
def test_single_constraint_violation_is_detected(spark, sale, rule):
    assert broken_constraints(create_shop_and_sale_tables(spark, sale), RULES) == {
        RULES[rule]: 1
    }


def test_large_table_read_shuffles_only_updated_keys(corrected, monkeypatch):
    monkeypatch.setattr("ordermart.sources.merged_tables.SPLIT_READ_ROWS", 1000)
    fact_table = corrected[1].table(FACT_PAYMENT)
    totals_df = fact_table.read().agg(F.count("*"), F.sum("payment_value"))
    assert count_shuffled_rows(totals_df) < 500
    assert_same_rows(totals_df, [(5020, 5070)])
    assert_same_rows(
        fact_table.compacted().read(), fact_table.read(key_filter=lambda df: df)
    )


def test_staging_summary_shuffles_full_rows_only_for_duplicates(spark, capsys):
    ids_df = spark.range(1010).select(
        F.format_string("%03d", F.col("id") % 1000).alias("seller_id")
    )
    tables = {SELLERS: ids_df.to(SELLERS.schema)}
    staging = StagingTables(
        lambda table: tables.get(table, empty_frame(spark, table.schema))
    )
    summary_df = summarize_content(staging).filter("row_count > 0")
    assert_same_rows(summary_df, [(SELLERS.name, 1010, 1000, 3030, 0, 3030)])
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(summary_df, capsys)


def test_lookup_without_skewed_key_is_not_salted(spark, capsys):
    items_df = spark.range(2000).withColumn("seller", F.col("id") % 500)
    sellers_df = spark.range(400).select(
        F.col("id").alias("seller"), F.col("id").alias("sk")
    )
    joined_df = count_salted_lookup(items_df, sellers_df, ["seller"], ["id"], items_df)
    assert "_salt" not in get_physical_plan(joined_df, capsys)
    assert_same_rows(joined_df.agg(F.count("*"), F.count("sk")), [(2000, 1600)])


def test_replay_joins_only_sellers_referenced_by_candidates(
    spark, tmp_path, output_dir, monkeypatch
):
    first_export = make_single_order_export(
        raw_sellers=[("s",), *((f"s{n}",) for n in range(50))]
    )
    later_rows = to_export_rows(date(2025, 1, 8), raw_order_items=[("o", 2, "p", "s7")])
    exports = read_all_exports(
        spark, write_tables(tmp_path, **first_export, later_exports=later_rows)
    )
    warehouse = load_exports(Warehouse(spark, output_dir), exports)
    joined_seller_counts = []

    def spy_lookup(df, lookup_df, on, how):
        if on == ["seller_id"]:
            joined_seller_counts.append(lookup_df.count())
        return lookup(df, lookup_df, on, how)

    monkeypatch.setattr("ordermart.operators.joins.lookup", spy_lookup)
    assert_same_rows(
        replay_quarantine(warehouse).select("position", "outcome"), [(2, "inserted")]
    )
    assert joined_seller_counts == [1]


def test_fingerprint_is_exact_integer_sum_of_row_hashes(spark, messy_dir, capsys):
    staging = read_staging(spark, messy_dir)
    hash_inputs = [
        column for name in SELLERS.columns for column in (name, F.isnull(name))
    ]
    hashes = [
        row[0] for row in staging[SELLERS].select(F.xxhash64(*hash_inputs)).collect()
    ]
    fingerprints_df = fingerprints(staging, [SELLERS], ["table_name"])
    assert "cast(xxhash64" not in get_physical_plan(fingerprints_df, capsys)
    assert_same_rows(fingerprints_df, [(SELLERS.name, f"{len(hashes)} {sum(hashes)}")])
