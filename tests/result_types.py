"""Column types that each job's consumers rely on. The reference SQL defines only names and values."""

RESULT_TYPES = {
    "average_ticket_by_month": "smallint smallint decimal(38,2)",
    "category_revenue_after_exports": "string bigint bigint decimal(38,2)",
    "csv_malformed_records": "bigint string string int string string",
    "csv_order_items_typed": (
        "bigint string int string string timestamp_ntz decimal(12,2) decimal(12,2)"
    ),
    "csv_reviews_typed": "bigint string string int string string timestamp_ntz timestamp_ntz",
    "customer_cohort_retention": "date int bigint bigint bigint double",
    "customer_identity_groups": "string string bigint bigint",
    "customer_value_summary": "string bigint date date int decimal(38,2) int",
    "daily_open_backlog": "date bigint bigint bigint bigint",
    "delivery_sla_days": "double",
    "dim_customer_build": "bigint string string int string string",
    "dim_customer_upsert": "bigint string string int string string",
    "dim_date_build": "date smallint smallint smallint smallint smallint smallint",
    "dim_date_upsert": "date smallint smallint smallint smallint smallint smallint date",
    "dim_product_build": "bigint string string string int int int int",
    "dim_product_upsert": "bigint string string string int int int int",
    "dim_seller_build": "bigint string int string string",
    "dim_seller_upsert": "bigint string int string string",
    "dimension_change_log": "date string string string string string",
    "export_arrival_delay": "date bigint bigint bigint double int",
    "fact_load_rejects": "string string int string bigint",
    "fact_order_item_build": (
        "bigint string int bigint bigint bigint string string string date date date date date "
        "string decimal(12,2) decimal(12,2)"
    ),
    "fact_order_item_upsert": (
        "bigint string int bigint bigint bigint string string string date date date date date "
        "string decimal(12,2) decimal(12,2)"
    ),
    "fact_payment_build": "bigint string int string int decimal(12,2) date",
    "fact_payment_upsert": "bigint string int string int decimal(12,2) date",
    "fact_slice_lookups": "string string bigint bigint decimal(38,2)",
    "freight_by_weight_band": "int bigint double double double",
    "frozen_fact_drift": "string int string string string",
    "lead_time_export": "int",
    "lead_time_histogram": "int double double bigint",
    "load_control_totals": "string string bigint decimal(38,2)",
    "monthly_category_leaders": "date int string decimal(38,2) double",
    "monthly_ticket_restatement": "int smallint smallint bigint decimal(38,2) decimal(38,2)",
    "on_time_rate": "string double double",
    "order_payment_reconciliation": "string decimal(38,2) decimal(38,2) decimal(38,2) string",
    "order_quality_by_month": "date bigint double double double double",
    "order_stage_durations": "date string bigint bigint double double double",
    "payment_mix_by_month": "date string bigint bigint decimal(38,2) double double",
    "products_bought_together": "string string bigint bigint bigint double",
    "quality_by_export": "date string string double double",
    "quality_completeness": "string double",
    "quality_consistency": "string double",
    "quality_findings": "string string double double double",
    "quality_monitor_run": "string string double",
    "quality_uniqueness": "string bigint",
    "quality_validity": "string double",
    "quarantine_backlog": "string string int string bigint int int",
    "quarantine_replay": "string string int string date decimal(38,2)",
    "revenue_calendar_rollup": (
        "string smallint smallint smallint bigint bigint decimal(38,2) decimal(38,2) "
        "decimal(38,2)"
    ),
    "review_score_by_lateness": "int bigint double bigint bigint",
    "rule_violation_rows": "string string bigint",
    "seller_abc_curve": "string decimal(38,2) bigint double string",
    "seller_revenue": "string decimal(38,2)",
    "seller_scorecard": "string decimal(38,2) bigint bigint double double",
    "staging_load": "string string bigint bigint string bigint bigint bigint",
    "staging_retention": "int string bigint bigint bigint bigint",
    "state_lane_delivery": "string string bigint bigint decimal(38,2) double double double",
    "stream_csv_staging": "string bigint bigint bigint",
    "stream_daily_revenue": "date bigint decimal(38,2)",
    "stream_overdue_orders": "string string date int",
    "stream_payment_reconciliation": "string decimal(38,2) decimal(38,2) decimal(38,2)",
    "stream_validity_monitor": "date bigint double double boolean",
    "stream_warehouse_upsert": "string date bigint decimal(38,2)",
    "strict_load_gate": "int string bigint bigint bigint boolean",
    "top_categories_by_revenue": "int string decimal(38,2)",
    "warehouse_build": "string bigint decimal(38,2)",
    "warehouse_incremental_load": "date string bigint bigint bigint bigint bigint",
    "warehouse_rerun": "string bigint bigint bigint",
    "warehouse_restart_after_stop": "string bigint decimal(38,2)",
    "weekly_revenue_trend": (
        "date smallint smallint bigint decimal(38,2) decimal(38,2) decimal(38,2)"
    ),
}


def run_with_type_check(job, *args, **kwargs):
    """Run a job and return its result, checking the column types if listed in `RESULT_TYPES`."""
    result = job(*args, **kwargs)
    if expected_types := RESULT_TYPES.get(job.__name__):
        assert (
            " ".join(dtype for _, dtype in result.dtypes) == expected_types
        ), result.dtypes
    return result
