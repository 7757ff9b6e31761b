"""Test that each job matches its reference SQL query on sample, messy and empty tables."""

import pytest

from ordermart.analytics import (
    buyers,
    categories,
    delivery,
    payments,
    products,
    restatement,
    revenue,
    reviews,
    sellers,
)
from ordermart.plain_sql import load_sql
from ordermart.plans import drills, loads, monitoring
from ordermart.quality import details, drift, monitor, reconciliation, trends
from ordermart.staging import load, records, retention
from ordermart.warehouse import (
    controls,
    gate,
    history,
    lookups,
    rejects,
    replay,
    tables,
)
from tests.helpers import assert_matches_sql
from tests.result_types import run_with_type_check

STAR_REPORTS = [
    (revenue.average_ticket_by_month, "analytics", "average_ticket"),
    (revenue.revenue_calendar_rollup, "analytics", "calendar_totals"),
    (revenue.weekly_revenue_trend, "analytics", "weekly_trend"),
    (categories.top_categories_by_revenue, "analytics", "top_categories"),
    (categories.monthly_category_leaders, "analytics", "monthly_leaders"),
    (sellers.seller_revenue, "analytics", "seller_revenues"),
    (sellers.seller_abc_curve, "analytics", "abc_curve"),
    (delivery.delivery_sla_days, "analytics", "mean_delivery_days"),
    (payments.payment_mix_by_month, "analytics", "payment_mix"),
    (buyers.customer_value_summary, "analytics", "buyer_values"),
    (products.products_bought_together, "analytics", "bought_together"),
    (products.freight_by_weight_band, "analytics", "freight_by_weight"),
    (monitor.quality_completeness, "quality", "completeness"),
]

EXPORT_JOBS = [
    (load.staging_load, "staging", "file_report"),
    (retention.staging_retention, "staging", "retained_rows"),
    (records.csv_reviews_typed, "staging", "typed_reviews"),
    (records.csv_order_items_typed, "staging", "typed_items"),
    (records.csv_malformed_records, "staging", "malformed_records"),
    (history.frozen_fact_drift, "warehouse", "ignored_corrections"),
    (gate.strict_load_gate, "warehouse", "abort_report"),
    (monitor.quality_uniqueness, "quality", "uniqueness"),
    (monitor.quality_validity, "quality", "validity"),
    (monitor.quality_consistency, "quality", "consistency"),
    (monitor.on_time_rate, "quality", "punctuality"),
    (monitor.lead_time_export, "quality", "lead_times"),
    (monitor.lead_time_histogram, "quality", "lead_time_distribution"),
    (monitor.quality_findings, "quality", "missed_targets"),
    (reconciliation.order_payment_reconciliation, "quality", "order_reconciliation"),
    (details.rule_violation_rows, "quality", "rule_violations"),
    (trends.quality_by_export, "quality", "export_metrics"),
    (trends.order_quality_by_month, "quality", "monthly_order_quality"),
    (trends.export_arrival_delay, "quality", "arrival_delays"),
    (drift.export_value_drift, "quality", "value_drift"),
    (sellers.seller_scorecard, "analytics", "scorecard"),
    (delivery.state_lane_delivery, "analytics", "lanes"),
    (delivery.order_stage_durations, "analytics", "stage_durations"),
    (delivery.daily_open_backlog, "analytics", "backlog"),
    (reviews.review_score_by_lateness, "analytics", "scores_by_lateness"),
    (buyers.customer_cohort_retention, "analytics", "cohort_retention"),
    (buyers.customer_identity_groups, "analytics", "identity_groups"),
]

FIRST_LOAD_JOBS = [
    (tables.dim_date_build, "warehouse", "first_dates"),
    (tables.dim_customer_build, "warehouse", "first_customers"),
    (tables.dim_seller_build, "warehouse", "first_sellers"),
    (tables.dim_product_build, "warehouse", "first_products"),
    (tables.fact_order_item_build, "warehouse", "first_items"),
    (tables.fact_payment_build, "warehouse", "first_payments"),
    (loads.warehouse_build, "plans", "first_load_summary"),
    (rejects.fact_load_rejects, "warehouse", "rejected_facts"),
    (controls.load_control_totals, "warehouse", "control_totals"),
    (lookups.fact_slice_lookups, "warehouse", "greatest_slices"),
    (monitoring.quality_monitor_run, "quality", "all_metrics"),
    (drills.warehouse_rerun, "plans", "rerun_comparison"),
]

UPSERT_JOBS = [
    (tables.dim_date_upsert, "warehouse", "merged_dates"),
    (tables.dim_customer_upsert, "warehouse", "merged_customers"),
    (tables.dim_seller_upsert, "warehouse", "merged_sellers"),
    (tables.dim_product_upsert, "warehouse", "merged_products"),
    (tables.fact_order_item_upsert, "warehouse", "merged_items"),
    (tables.fact_payment_upsert, "warehouse", "merged_payments"),
]

ALL_LOADS_JOBS = [
    (drills.warehouse_restart_after_stop, "plans", "final_summary"),
    (loads.warehouse_incremental_load, "plans", "load_history"),
    *UPSERT_JOBS,
    (history.dimension_change_log, "warehouse", "dimension_changes"),
    (history.dim_customer_history, "warehouse", "customer_versions"),
    (rejects.quarantine_backlog, "warehouse", "open_rejects"),
    (restatement.monthly_ticket_restatement, "analytics", "ticket_restatements"),
    (categories.category_revenue_after_exports, "analytics", "merged_category_revenue"),
    (drills.warehouse_compaction, "plans", "compaction_comparison"),
    (replay.quarantine_replay, "warehouse", "replayed_facts"),
]


def parametrize_jobs(jobs):
    job_names = [job.__name__ for job, _, _ in jobs]
    return pytest.mark.parametrize(("job", "package", "statement"), jobs, ids=job_names)


# Jobs resume from the state in their output directory, so tests sharing one reuse its loads.
@pytest.fixture(scope="session")
def first_load_dir(data_dir, tmp_path_factory):
    return str(tmp_path_factory.mktemp("first-load"))


@pytest.fixture(scope="session")
def all_loads_dir(data_dir, tmp_path_factory):
    return str(tmp_path_factory.mktemp("all-loads"))


@parametrize_jobs(STAR_REPORTS)
def test_report_on_stored_warehouse(
    spark, data_dir, first_load_dir, job, package, statement
):
    loads.warehouse_build(spark, data_dir, first_load_dir)
    result_df = run_with_type_check(
        job, spark, "not read", warehouse_dir=first_load_dir
    )
    assert_matches_sql(result_df, data_dir, load_sql(package, statement))


@parametrize_jobs(UPSERT_JOBS)
def test_upsert_into_empty_directory(spark, messy_dir, job, package, statement):
    assert_matches_sql(
        run_with_type_check(job, spark, messy_dir),
        messy_dir,
        load_sql(package, statement),
    )


@parametrize_jobs(ALL_LOADS_JOBS)
def test_job_on_all_loads(spark, data_dir, all_loads_dir, job, package, statement):
    result_df = run_with_type_check(job, spark, data_dir, all_loads_dir)
    assert_matches_sql(result_df, data_dir, load_sql(package, statement))


def test_surrogate_keys_are_stable_unique_and_increasing(
    spark, data_dir, all_loads_dir
):
    assignments_df = history.surrogate_key_stability(spark, data_dir, all_loads_dir)
    statement = load_sql("warehouse", "key_assignments")
    assert_matches_sql(assignments_df.drop("surrogate_key"), data_dir, statement)

    for dimension in ("customer", "seller", "product"):
        rows = assignments_df.filter(assignments_df.dimension == dimension).collect()
        key_pairs = {(row.natural_id, row.surrogate_key) for row in rows}
        assert (
            len(key_pairs) == len(dict(key_pairs)) == len({key for _, key in key_pairs})
        )
        for new_row in (row for row in rows if row.is_new):
            prior_keys = [
                row.surrogate_key for row in rows if row.load_no < new_row.load_no
            ]
            assert new_row.surrogate_key > max(prior_keys, default=0)
