"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ordermart.analytics import estimates
from ordermart.operators.measures import format_key_label
from ordermart.plain_sql import load_sql
from ordermart.schemas.staging import ENTITY_TABLES, ITEMS
from tests.helpers import read_rows, run_sql


@pytest.fixture(params=["large", "messy", "empty"])
def data_dir(request, samples):
    """Return a dataset path. "large" is the largest sample, as sketches are exact on small inputs."""
    if request.param == "large":
        return samples("sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def test_key_cardinality(spark, data_dir):
    actual = {
        row.entity: row
        for row in estimates.approx_key_cardinality(spark, data_dir).collect()
    }
    assert len(actual) == len(ENTITY_TABLES)
    for table in ENTITY_TABLES:
        keys = [
            tuple(row[name] for name in table.key)
            for row in read_rows(data_dir, table.name)
        ]
        non_null_keys = [key for key in keys if None not in key]
        row = actual[format_key_label(table.name, table.key)]
        assert (row.row_count, row.null_key_rows) == (
            len(keys),
            len(keys) - len(non_null_keys),
        )
        assert row.approx_keys == pytest.approx(len(set(non_null_keys)), rel=0.03)
        assert row.approx_keys <= len(non_null_keys)


def test_active_buyers(spark, data_dir):
    _, exact = run_sql(data_dir, load_sql("analytics", "exact_active_buyers"))
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_active_buyers(spark, data_dir).collect()
    }
    assert actual == {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05)) for row in exact
    }


def test_lead_time_percentiles(spark, data_dir):
    exact = dict(run_sql(data_dir, load_sql("analytics", "lead_seconds_by_state"))[1])
    actual = estimates.approx_lead_time_quantiles(spark, data_dir).collect()
    assert {row.customer_state for row in actual} == set(exact)
    for state, deliveries, *values in actual:
        assert deliveries == len(exact[state])
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            min_rank = bisect_left(exact[state], value) + 1
            max_rank = bisect_right(exact[state], value)
            tolerance = 0.01 * deliveries + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * deliveries <= max_rank + tolerance


@pytest.mark.parametrize("kind", ["seller", "product"])
def test_frequent_sellers_and_products(spark, data_dir, kind):
    counts = Counter(row[f"{kind}_id"] for row in read_rows(data_dir, ITEMS.name))
    counts.pop(None, None)
    total = counts.total()
    result_df = estimates.approx_top_sellers_products(spark, data_dir)
    actual = {row.entity_id: row for row in result_df.collect() if row.kind == kind}
    assert actual.keys() >= {
        entity_id for entity_id, count in counts.items() if count >= 0.005 * total
    }
    for entity_id, row in actual.items():
        assert row.total_rows == total
        assert counts[entity_id] >= 0.0025 * total
        assert abs(row.approx_rows - counts[entity_id]) <= 0.0025 * total
