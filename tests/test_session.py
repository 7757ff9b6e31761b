"""Tests for shuffle partition tuning and running Spark actions in parallel."""

from threading import Barrier

import pytest

from ordermart.schemas.staging import ITEMS, TRANSLATIONS
from ordermart.session import (
    SHUFFLE_PARTITIONS,
    apply_default_settings,
    run_in_parallel,
    tune_shuffle_partitions,
)
from ordermart.sources.exports import read_staging
from ordermart.sources.files import get_size_bytes
from tests.helpers import get_physical_plan, settings


def test_defaults_do_not_override_explicit_settings(spark):
    with settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        assert apply_default_settings(spark, {SHUFFLE_PARTITIONS: "9"}) == []
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "3"


def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ordermart.session.STORED_BYTES_PER_PARTITION", 10)
    (tmp_path / "rows").write_bytes(bytes(50_000))
    paths = [str(tmp_path), str(tmp_path / "not written yet")]
    with settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        tune_shuffle_partitions(spark, paths)
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "3"
        spark.conf.unset(SHUFFLE_PARTITIONS)
        tune_shuffle_partitions(spark, paths)
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "5000"


@pytest.mark.parametrize("chosen", [None, 3])
def test_reading_large_table_increases_shuffle_partitions(
    spark, sample_dir, monkeypatch, capsys, chosen
):
    monkeypatch.setattr("ordermart.session.STORED_BYTES_PER_PARTITION", 10)
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS)
    if chosen:
        session.conf.set(SHUFFLE_PARTITIONS, chosen)
    staging = read_staging(session, sample_dir)
    large_df = staging[ITEMS]
    small_df = staging[TRANSLATIONS]
    num_partitions = (
        chosen or get_size_bytes(spark, f"{sample_dir}/{ITEMS.name}.parquet") // 10
    )
    assert all(
        f", {num_partitions}), " in get_physical_plan(df.distinct(), capsys)
        for df in (large_df, small_df)
    )


def test_parallel_actions_run_concurrently_and_finish_before_error_is_raised(spark):
    start_barrier, counts = Barrier(2, timeout=30), []

    def fail():
        start_barrier.wait()
        raise ValueError("on purpose")

    def count_rows():
        start_barrier.wait()
        counts.append(spark.range(5).count())

    with pytest.raises(ValueError, match="on purpose"):
        run_in_parallel(spark, [fail, count_rows])
    assert counts == [5]
