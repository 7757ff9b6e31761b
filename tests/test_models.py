"""Test that models beat simple baselines on held-out data and have no target leakage."""

from collections import Counter
from datetime import date, datetime, timedelta
from statistics import mean, median

import pytest

from ordermart.models.categories import missing_category_prediction
from ordermart.models.delivery import late_delivery_risk, lead_time_prediction
from ordermart.models.forecast import backtest, daily_order_forecast
from ordermart.plain_sql import load_sql
from ordermart.schemas.staging import (
    APPROVED_AT,
    DELIVERED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    STAGING_TABLES,
)
from tests.helpers import assert_same_rows, make_df, read_rows, run_sql
from tests.marketplace import PURCHASE_TIME, make_single_order_export, write_tables

CUTOFF = datetime(2024, 7, 1)
WEEK_ORDER_COUNTS = [9, 8, 8, 7, 6, 3, 2]


def create_daily_orders(spark, counts):
    rows = [
        (PURCHASE_TIME + timedelta(days=day),)
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    return make_df(spark, rows, f"{PURCHASED_AT} timestamp_ntz")


def get_forecasts(spark, counts):
    rows = backtest(create_daily_orders(spark, counts)).orderBy("day").collect()
    assert [row.actual_orders for row in rows] == ([0] * 28 + counts)[-28:]
    return [row.forecast_orders for row in rows]


def test_late_orders_rank_above_on_time_orders(spark, samples):
    labelled_rows = late_delivery_risk(spark, samples("sf0.01")).dropna().collect()
    late_risks, on_time_risks = (
        [row.risk for row in labelled_rows if row.is_late is flag]
        for flag in (True, False)
    )
    auc = mean(late > on_time for late in late_risks for on_time in on_time_risks)
    assert auc > 0.75


def test_lead_time_prediction_beats_median_baseline(spark, samples):
    training_lead_times = [
        (order[DELIVERED_AT].date() - order[PURCHASED_AT].date()).days
        for order in read_rows(samples("sf0.01"), "raw_orders")
        if order[PURCHASED_AT] and order[DELIVERED_AT] and order[DELIVERED_AT] < CUTOFF
    ]
    labelled_rows = lead_time_prediction(spark, samples("sf0.01")).dropna().collect()
    mae = mean(abs(row.lead_time_days - row.predicted_days) for row in labelled_rows)
    baseline = median(training_lead_times)
    assert mae < 0.7 * mean(abs(row.lead_time_days - baseline) for row in labelled_rows)


def test_every_recent_order_gets_valid_prediction(spark, data_dir):
    _, orders = run_sql(data_dir, load_sql("models", "scored_orders"))
    risks = late_delivery_risk(spark, data_dir).collect()
    lead_times = lead_time_prediction(spark, data_dir).collect()
    orders_with_estimate = [
        (order_id, is_late)
        for order_id, _, is_late, has_estimate in orders
        if has_estimate
    ]
    assert_same_rows([row[:2] for row in risks], orders_with_estimate)
    assert_same_rows([row[:2] for row in lead_times], [order[:2] for order in orders])
    assert all(0 <= row.risk <= 1 for row in risks)
    assert all(0 <= row.predicted_days <= 3650 for row in lead_times)


@pytest.mark.parametrize("predict", [late_delivery_risk, lead_time_prediction])
def test_post_purchase_data_does_not_leak_into_predictions(
    spark, sample_dir, tmp_path, predict
):
    tables = {table.name: read_rows(sample_dir, table.name) for table in STAGING_TABLES}
    for order in tables["raw_orders"]:
        if order[PURCHASED_AT] and order[PURCHASED_AT] >= CUTOFF:
            order["order_status"] = (
                order["order_status"] and order["order_status"][::-1]
            )
            for column in (APPROVED_AT, SHIPPED_AT, DELIVERED_AT):
                order[column] = order[column] and order[column] + timedelta(days=40)
    original_scores, perturbed_scores = (
        {row[0]: row[2] for row in predict(spark, data_dir).collect()}
        for data_dir in (sample_dir, write_tables(tmp_path, **tables))
    )
    assert perturbed_scores == pytest.approx(original_scores, abs=1e-5)


@pytest.mark.parametrize(
    ("cutoff", "risk", "days"), [(date(2024, 1, 1), 0.5, 9), (date(2024, 7, 1), 0, 5)]
)
def test_delivery_models_handle_zero_or_one_training_order(
    spark, tmp_path, cutoff, risk, days
):
    export = make_single_order_export()
    estimated_delivery = CUTOFF + timedelta(days=9)
    export["raw_orders"].append(
        ("new", None, None, CUTOFF, None, None, None, estimated_delivery)
    )
    data_dir = write_tables(tmp_path, **export)
    for predict, expected in [(late_delivery_risk, risk), (lead_time_prediction, days)]:
        scored_df = predict(spark, data_dir, cutoff).filter("order_id = 'new'")
        assert_same_rows(scored_df, [("new", None, float(expected))])


def test_category_prediction_beats_majority_class_baseline(spark, samples):
    labelled_rows = (
        missing_category_prediction(spark, samples("sf0.01")).dropna().collect()
    )
    majority_count = max(Counter(row.category_name for row in labelled_rows).values())
    assert (
        sum(row.category_name == row.predicted_category for row in labelled_rows)
        > 4 * majority_count
    )


def test_every_product_gets_known_category(spark, data_dir):
    _, products = run_sql(data_dir, load_sql("warehouse", "first_products"))
    predictions = missing_category_prediction(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions], [(row[0], row[1] or None) for row in products]
    )
    assert {row.predicted_category for row in predictions} <= {
        row[1] for row in products if row[1]
    }


def test_forecast_beats_historical_mean_baseline(spark, samples):
    forecasts = daily_order_forecast(spark, samples("sf0.1")).orderBy("day").collect()
    purchase_times = (
        order[PURCHASED_AT] for order in read_rows(samples("sf0.1"), "raw_orders")
    )
    training_dates = [
        ts.date() for ts in purchase_times if ts and ts.date() < forecasts[0].day
    ]
    baseline = len(training_dates) / (forecasts[0].day - min(training_dates)).days
    mae = mean(abs(row.actual_orders - row.forecast_orders) for row in forecasts)
    assert mae < 0.6 * mean(abs(row.actual_orders - baseline) for row in forecasts)


def test_forecast_repeats_weekly_pattern_regardless_of_holdout_actuals(spark):
    assert get_forecasts(spark, WEEK_ORDER_COUNTS * 6 + [0, 50] * 14) == pytest.approx(
        WEEK_ORDER_COUNTS * 4
    )


def test_forecast_is_robust_to_one_week_spike(spark):
    history = (
        WEEK_ORDER_COUNTS * 40
        + [3 * count for count in WEEK_ORDER_COUNTS]
        + WEEK_ORDER_COUNTS
    )
    assert get_forecasts(spark, history + WEEK_ORDER_COUNTS * 4) == pytest.approx(
        WEEK_ORDER_COUNTS * 4, rel=0.1
    )


def test_forecast_is_zero_without_history(spark):
    assert get_forecasts(spark, [3, 0, 1]) == [0] * 28
    assert backtest(create_daily_orders(spark, [])).isEmpty()
