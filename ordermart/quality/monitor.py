"""The data quality monitor, plus standalone jobs for its individual checks.

Jobs check the first export of `data_dir` and write their reports under `output_dir`. Completeness
is measured on the warehouse in `warehouse_dir` or, if omitted, on one derived from that export.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.logic import holds, unpivot_metrics
from ordermart.operators.frames import materialize_row, union_all
from ordermart.quality import metrics
from ordermart.quality.reports import ReportStore
from ordermart.quality.rules import ON_TIME_METRIC, TARGET_PERCENTAGE
from ordermart.schemas.staging import ORDERS
from ordermart.schemas.types import INT, build_schema
from ordermart.session import run_in_parallel
from ordermart.sources.exports import StagingTables, read_staging
from ordermart.warehouse.star import Star
from ordermart.warehouse.store import open_star

ON_TIME_REPORT = "timeliness_ontime"
LEAD_TIME_REPORT = "timeliness_leadtime"
HISTOGRAM_REPORT = "charts/lead_time_histogram"
FINDINGS_REPORT = "findings"


def run_monitor(
    staging: StagingTables, star: Star, report_store: ReportStore
) -> DataFrame:
    """Write all reports and chart data; return each `dimension`, `metric` and `value` written."""
    orders_df = staging[ORDERS]

    def report_dimension(
        dimension: str, build_metrics: Callable[[], DataFrame]
    ) -> DataFrame:
        report_df = report_store.write_dimension(dimension, build_metrics())
        report_store.write_bar_chart(dimension, report_df)
        return _label_with_dimension(dimension, report_df)

    def report_on_time_rate() -> DataFrame:
        rate_df = materialize_row(metrics.punctuality(orders_df))
        report_store.write_bar_chart("timeliness", rate_df.select("metric", "value"))
        return _to_timeliness_metric(
            report_store.write_summary(ON_TIME_REPORT, rate_df.select(ON_TIME_METRIC))
        )

    histogram_df = metrics.lead_time_distribution(orders_df)
    *report_dfs, _, _ = run_in_parallel(
        report_store.spark,
        [
            *(
                partial(report_dimension, *entry)
                for entry in _get_metric_builders(staging, star).items()
            ),
            report_on_time_rate,
            partial(
                report_store.write_rows, LEAD_TIME_REPORT, metrics.lead_times(orders_df)
            ),
            partial(report_store.write_summary, HISTOGRAM_REPORT, histogram_df),
        ],
    )
    return union_all(report_dfs)


def compute_lead_time_totals(report_store: ReportStore) -> DataFrame:
    """Return the row count and total days of the current lead time report as two metrics."""
    lead_times_df = report_store.read(
        LEAD_TIME_REPORT, build_schema(lead_time_days=INT)
    )
    totals = {
        "lead_time_rows": [F.count("*").alias("value")],
        "lead_time_total_days": [F.zeroifnull(F.sum("lead_time_days")).alias("value")],
    }
    return _label_with_dimension(
        "timeliness", lead_times_df.agg(unpivot_metrics("metric", totals))
    )


def all_metrics(staging: StagingTables, star: Star) -> DataFrame:
    """Return the same metrics as `run_monitor` without writing any reports."""
    builders = _get_metric_builders(staging, star).items()
    metric_dfs = [
        _label_with_dimension(dimension, build_metrics())
        for dimension, build_metrics in builders
    ]
    return union_all(
        [*metric_dfs, _to_timeliness_metric(metrics.punctuality(staging[ORDERS]))]
    )


def missed_targets(
    metrics_df: DataFrame, target_percentage: float = TARGET_PERCENTAGE
) -> DataFrame:
    """Return the metrics that miss their target, with `target` and `gap` columns added.

    These are nonzero duplicate counts, percentages below the target, and null percentages (no rows).
    """
    is_count = F.col("dimension") == "uniqueness"
    value = F.col("value")
    target = F.when(is_count, 0.0).otherwise(float(target_percentage))
    gap = F.when(is_count, value).otherwise(target - value)
    return metrics_df.withColumns({"target": target, "gap": gap}).filter(
        ~holds(F.col("gap") <= 0)
    )


def _get_metric_builders(
    staging: StagingTables, star: Star
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "completeness": partial(metrics.completeness, star),
        "uniqueness": partial(metrics.uniqueness, staging),
        "validity": partial(metrics.validity, staging),
        "consistency": partial(metrics.consistency, staging),
    }


def _to_timeliness_metric(rate_df: DataFrame) -> DataFrame:
    # A single null is written to CSV as an empty line and skipped on read. Aggregate to guarantee a row.
    return _label_with_dimension(
        "timeliness", rate_df.agg(F.lit(ON_TIME_METRIC), F.max(ON_TIME_METRIC))
    )


def _label_with_dimension(dimension: str, metrics_df: DataFrame) -> DataFrame:
    return metrics_df.toDF("metric", "value").select(
        F.lit(dimension).alias("dimension"), "metric", F.col("value").cast("double")
    )


def quality_completeness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report the fill rate of each critical warehouse column."""
    metrics_df = metrics.completeness(open_star(spark, data_dir, warehouse_dir))
    return ReportStore.at(spark, output_dir).write_dimension("completeness", metrics_df)


def quality_uniqueness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the number of duplicate rows by natural key in each entity table."""
    metrics_df = metrics.uniqueness(read_staging(spark, data_dir))
    return ReportStore.at(spark, output_dir).write_dimension("uniqueness", metrics_df)


def quality_validity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the percentage of rows with a valid price, freight, state and product size."""
    metrics_df = metrics.validity(read_staging(spark, data_dir))
    return ReportStore.at(spark, output_dir).write_dimension("validity", metrics_df)


def quality_consistency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report consistency pass rates for statuses, dates, shipping limits and payments."""
    metrics_df = metrics.consistency(read_staging(spark, data_dir))
    return ReportStore.at(spark, output_dir).write_dimension("consistency", metrics_df)


def on_time_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the percentage of deliveries that arrived by their estimated date."""
    rate_df = materialize_row(
        metrics.punctuality(read_staging(spark, data_dir)[ORDERS])
    )
    ReportStore.at(spark, output_dir).write_summary(
        ON_TIME_REPORT, rate_df.select(ON_TIME_METRIC)
    )
    return rate_df


def lead_time_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the days from purchase to delivery for every delivered order row."""
    lead_times_df = metrics.lead_times(read_staging(spark, data_dir)[ORDERS])
    return ReportStore.at(spark, output_dir).write_rows(LEAD_TIME_REPORT, lead_times_df)


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time distribution as chart data."""
    return metrics.lead_time_distribution(read_staging(spark, data_dir)[ORDERS])


def quality_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report the metrics that miss their target."""
    metrics_df = all_metrics(
        read_staging(spark, data_dir), open_star(spark, data_dir, warehouse_dir)
    )
    return ReportStore.at(spark, output_dir).write_summary(
        FINDINGS_REPORT, missed_targets(metrics_df)
    )
