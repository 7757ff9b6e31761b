"""Tests for the physical plan properties needed to scale to large inputs."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from ordermart.analytics import buyers, categories, delivery, products, revenue, sellers
from ordermart.operators.joins import count_salted_lookup, lookup, prefilter
from ordermart.operators.merge import merge_rows
from ordermart.plain_sql import load_sql
from ordermart.quality import details, metrics, monitor, reconciliation
from ordermart.schemas.staging import SELLERS
from ordermart.schemas.types import TIMESTAMP
from ordermart.schemas.warehouse import FACT_ORDER_ITEM, FACT_PAYMENT
from ordermart.sources.exports import (
    StagingTables,
    read_all_exports,
    get_export_dates,
    read_later_exports,
    read_staging,
    build_staging_by_load,
)
from ordermart.sources.merged_tables import MergedTable
from ordermart.warehouse.star import StarViews
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Scale Spark's size thresholds down to the test data. AQE splits a skewed partition along map task
# boundaries, so the upstream partitions must not be coalesced into one.
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize(
    "job",
    [
        revenue.average_ticket_by_month,
        sellers.seller_abc_curve,
        buyers.customer_value_summary,
        products.products_bought_together,
        delivery.daily_open_backlog,
        details.rule_violation_rows,
        monitor.lead_time_histogram,
    ],
)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(
    spark, sample_dir, capsys, job
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(job(spark, sample_dir), capsys)
    assert not [
        node for node in ("Broadcast", "Cartesian", "EvalPython") if node in plan
    ]


def test_skew_join_applies_between_aggregations_on_join_key(spark, capsys):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(500).groupBy(F.col("id").alias("key")).count()
    with settings(spark, {**NO_BROADCAST_CONF, **TINY_PARTITIONS_CONF}):
        result_df = (
            lookup(df, lookup_df, "key")
            .groupBy("key")
            .agg(F.max("payload"), F.sum("count"))
        )
        assert sum(row[2] for row in result_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(result_df, capsys)


def test_skew_join_applies_to_order_customer_seller_and_product_keys(spark, capsys):
    row_count = 30_000

    def make_skewed_table(table):
        def make_column(field):
            number = F.col("id")
            if field.name in table.parents:
                is_hot_key = (
                    F.pmod(F.xxhash64(F.lit(field.name), number), F.lit(3)) == 0
                )
                number = F.when(is_hot_key, 0).otherwise(number)
            value = (
                F.timestamp_seconds(number) if field.dataType == TIMESTAMP else number
            )
            return value.cast(field.dataType).alias(field.name)

        return spark.range(row_count, numPartitions=8).select(
            *map(make_column, table.schema)
        )

    with settings(spark, {**NO_BROADCAST_CONF, **TINY_PARTITIONS_CONF}):
        facts_df = StarViews(StagingTables(make_skewed_table))[FACT_ORDER_ITEM]
        totals_df = facts_df.agg(F.count("*"), F.sum("price"))
        assert_same_rows(totals_df, [(row_count, sum(range(row_count)))])
        final_plan = get_physical_plan(totals_df, capsys).partition(
            "== Initial Plan =="
        )[0]
    # The fifth join assigns salts to the skewed order and has one row per key on both sides.
    assert (final_plan.count("Join(skew=true)"), final_plan.count("Join")) == (4, 5)


def test_count_based_salting_distributes_skewed_seller_without_aqe(spark, monkeypatch):
    monkeypatch.setattr("ordermart.operators.joins.ROWS_PER_SALT", 200)
    seller_key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 4 == 1, F.col("id") % 500
    )
    items_df = spark.range(20_000).withColumn("seller", seller_key)
    sellers_df = spark.range(500).select(
        F.col("id").alias("seller"), F.col("id").alias("sk")
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, NO_BROADCAST_CONF | no_aqe_conf):
        joined_df = count_salted_lookup(
            items_df, sellers_df, ["seller"], ["id"], items_df
        )
        counts_df = (
            joined_df.filter("seller <=> sk").groupBy(F.spark_partition_id()).count()
        )
        partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 3000


def test_count_based_salting_preserves_fact_rows(spark, messy_dir, monkeypatch):
    monkeypatch.setattr("ordermart.operators.joins.ROWS_PER_SALT", 2)
    statement = load_sql("analytics", "top_categories")
    assert_matches_sql(
        categories.top_categories_by_revenue(spark, messy_dir), messy_dir, statement
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_missing_id_check_preserves_fact_rows(
    spark, messy_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("ordermart.operators.joins.ROWS_PER_SALT", 2)
    monkeypatch.setattr(
        "ordermart.operators.joins.BROADCAST_ROW_LIMIT", broadcast_limit
    )
    statement = load_sql("analytics", "seller_revenues")
    assert_matches_sql(sellers.seller_revenue(spark, messy_dir), messy_dir, statement)


def test_missing_id_check_is_scoped_per_export(spark, messy_dir, monkeypatch):
    later_df = read_later_exports(spark, messy_dir)
    loads = build_staging_by_load(
        read_staging(spark, messy_dir), later_df, get_export_dates(later_df)
    )
    columns = [
        "load_no",
        *FACT_ORDER_ITEM.key,
        "customer_sk",
        "seller_sk",
        "product_sk",
    ]
    expected = StarViews(loads)[FACT_ORDER_ITEM].select(columns).collect()
    monkeypatch.setattr("ordermart.operators.joins.ROWS_PER_SALT", 2)
    assert_same_rows(StarViews(loads)[FACT_ORDER_ITEM].select(columns), expected)


def test_large_report_shuffles_items_only_by_key_and_by_order(
    spark, sample_dir, monkeypatch, capsys
):
    monkeypatch.setattr("ordermart.operators.joins.ROWS_PER_SALT", 100)
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(delivery.delivery_sla_days(spark, sample_dir), capsys)
    # Items and orders are each shuffled once to resolve duplicate keys and once for the join.
    assert plan.count("hashpartitioning") == 4


def test_top_categories_scans_products_once(spark, sample_dir, capsys):
    plan = get_physical_plan(
        categories.top_categories_by_revenue(spark, sample_dir), capsys
    )
    assert plan.count("raw_products.parquet") == 1


def test_large_merge_shuffles_target_once_after_prefilter(
    spark, output_dir, monkeypatch, capsys
):
    def make_payments(count, value):
        key_columns = {
            "order_id": F.col("id").cast("string"),
            "payment_sequential": F.col("id") % 2,
        }
        df = spark.range(count).withColumns(
            {**key_columns, "payment_value": F.lit(value)}
        )
        return df.to(FACT_PAYMENT.schema).drop("payment_id")

    fact_table = MergedTable.open(spark, output_dir, FACT_PAYMENT)
    fact_table = fact_table.merged(make_payments(5000, 1), "1").merged(
        make_payments(50, 2), "2"
    )
    monkeypatch.setattr("ordermart.operators.joins.BROADCAST_KEY_LIMIT", 10)
    source_df = make_payments(100, 2)
    target_df = fact_table.read(
        key_filter=partial(prefilter, keys=source_df.select("order_id"), key_count=100)
    )
    with settings(spark, NO_BROADCAST_CONF):
        merged_df = merge_rows(target_df, source_df, FACT_PAYMENT)
        plan = get_physical_plan(merged_df, capsys)
    # One shuffle each for the source, the target's base rows and the target's stored updates.
    assert plan.count("hashpartitioning(order_id") == 3
    assert "hashpartitioning(payment_id" not in plan
    assert target_df.count() < 250
    assert_same_rows(
        merged_df.groupBy("outcome").count(), [("unchanged", 50), ("updated", 50)]
    )


def test_validity_scans_each_table_once_with_column_pruning(spark, sample_dir, capsys):
    plan = get_physical_plan(metrics.validity(read_staging(spark, sample_dir)), capsys)
    assert plan.count("ReadSchema") == 4
    assert "ReadSchema: struct<price:decimal(12,2),freight_value:decimal(12,2)>" in plan


def test_reconciliation_uses_single_shuffle(spark, sample_dir, capsys):
    plan = get_physical_plan(
        reconciliation.order_payment_reconciliation(spark, sample_dir), capsys
    )
    assert plan.count("hashpartitioning") == 1


def test_later_export_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys
):
    plan = get_physical_plan(
        read_all_exports(spark, sample_dir)[1].staging[SELLERS], capsys
    )
    assert "EqualTo(export_date," in plan
    assert "item_row" not in plan
