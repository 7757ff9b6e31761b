"""Tests for atomic table writes, merge rules, surrogate keys and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermart.schemas.types import BIGINT, TEXT, KeyedTable, build_schema
from ordermart.sources import merged_tables
from ordermart.sources.merged_tables import MergedTable
from ordermart.sources.scratch import Scratch, materialize, get_checkpoint_dir
from ordermart.sources.tables import UnkeyedTable, overwrite_table
from tests.helpers import assert_same_rows, make_df

THINGS = KeyedTable(
    "things",
    build_schema(sk=BIGINT, id=TEXT, newest=TEXT, filled=TEXT, kept=TEXT),
    key=("id",),
    surrogate_key="sk",
    overwritten=("newest",),
    filled_in=("filled",),
)


@pytest.fixture
def numbers(spark, output_dir):
    return lambda: UnkeyedTable.open(spark, output_dir, build_schema(id=BIGINT))


@pytest.fixture
def things(spark, output_dir):
    return lambda: MergedTable.open(spark, output_dir, THINGS)


def merge(table, load_id, *rows):
    source_df = make_df(
        table.spark, rows, "id string, newest string, filled string, kept string"
    )
    return table.merged(source_df, load_id).publish()


def get_surrogate_keys(table):
    return {row.id: row.sk for row in table.read().collect()}


def test_draft_is_not_visible_until_published(spark, numbers):
    draft = numbers().replaced(spark.range(3))
    assert (draft.read().count(), numbers().read().count()) == (3, 0)
    draft.publish()
    assert numbers().read().count() == 3


def test_failed_write_preserves_existing_rows(spark, numbers, output_dir):
    overwrite_table(spark.range(3), output_dir)
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        overwrite_table(failing_df, output_dir)
    assert_same_rows(numbers().read(), [(0,), (1,), (2,)])


def test_reader_snapshot_is_isolated_from_overwrite(spark, numbers, output_dir):
    snapshot_df = overwrite_table(spark.range(3), output_dir).read()
    overwrite_table(spark.range(1), output_dir)
    assert (snapshot_df.count(), numbers().read().count()) == (3, 1)


def test_second_concurrent_writer_fails_to_publish(spark, numbers):
    first_draft = numbers().replaced(spark.range(1))
    second_draft = numbers().replaced(spark.range(2))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert numbers().read().count() == 1


def test_append_is_idempotent_per_label(spark, numbers):
    for label in ("a", "b", "a"):
        numbers().appended(spark.range(2), label).publish()
    assert numbers().read().count() == 4


def test_each_column_follows_its_merge_rule(things):
    merge(
        things(),
        "1",
        ("a", "1", "1", "1"),
        ("b", "1", "1", None),
        ("absent", "1", "1", "1"),
    )
    merge(
        things(),
        "2",
        ("a", None, None, None),
        ("b", "2", "", "2"),
        ("new", None, None, "2"),
    )
    merge(things(), "3", ("a", None, None, "3"), ("b", "3", None, "3"))
    assert_same_rows(
        things().read().drop("sk"),
        [
            ("a", None, "1", "1"),
            ("b", "3", "", None),
            ("absent", "1", "1", "1"),
            ("new", None, None, "2"),
        ],
    )
    assert things().counts("2") == {
        "inserted": 1,
        "updated": 2,
        "unchanged": 0,
        "rejected": 0,
    }
    assert things().counts("3") == {
        "inserted": 0,
        "updated": 1,
        "unchanged": 1,
        "rejected": 0,
    }


def test_direct_parquet_read_excludes_rejected_and_unchanged_rows(spark, things):
    merge(things(), "1", ("a", "1", "1", "1"))
    rows = [("a", "1", "1", "1", None), ("b", "1", "1", "1", "conflicting_rows")]
    schema = "id string, newest string, filled string, kept string, reason string"
    table = things().merged(make_df(spark, rows, schema), "2").publish()
    assert table.journal(["inserted", "unchanged", "rejected"]).count() == 3
    assert spark.read.parquet(table.path).count() == 1


def test_surrogate_keys_are_stable_and_increasing(things):
    keys_before = get_surrogate_keys(
        merge(things(), "1", *((name, "1", "1", "1") for name in "abcde"))
    )
    keys_after = get_surrogate_keys(
        merge(things(), "2", *((name, "2", "2", "2") for name in "def"))
    )
    assert keys_after.pop("f") > max(keys_before.values())
    assert keys_after == keys_before
    assert len(set(keys_before.values())) == 5
    assert min(keys_before.values()) > 0


def test_merge_does_not_lose_or_duplicate_rows_on_task_retry(spark, things):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    ids_df = spark.range(500, numPartitions=3).select(F.col("id").cast("string"))
    value_columns = dict.fromkeys(("newest", "filled", "kept"), F.lit("1"))
    merged = things().merged(
        ids_df.mapInArrow(fail_first_attempt, ids_df.schema).withColumns(value_columns),
        "1",
    )
    assert merged.counts("1")["inserted"] == merged.read().count() == 500
    assert len(set(get_surrogate_keys(merged).values())) == 500
    assert merged.version.last_key == max(get_surrogate_keys(merged).values())


def test_reload_after_rollback_reuses_surrogate_keys(things):
    merge(things(), "1", ("a", "1", "1", "1"))
    keys_before = get_surrogate_keys(
        merge(things(), "2", *((name, "2", "2", "2") for name in "abc"))
    )
    reloaded = merge(
        things().without({"2"}), "2 again", ("c", "3", "3", "3"), ("d", "3", "3", "3")
    )
    assert_same_rows(
        reloaded.read().select("id", "newest"), [("a", "1"), ("c", "3"), ("d", "3")]
    )
    assert get_surrogate_keys(reloaded)["c"] == keys_before["c"]
    assert get_surrogate_keys(reloaded)["d"] > max(keys_before.values())


def test_rollback_fails_when_later_load_exists(things):
    for load_id in "12":
        merge(things(), load_id, ("a", load_id, load_id, load_id))
    with pytest.raises(ValueError, match="loaded after it"):
        things().without({"1"})


def test_journal_compaction_preserves_rows_and_history(things, monkeypatch):
    monkeypatch.setattr(merged_tables, "MOST_LIVE_PARTS", 2)
    first_key = get_surrogate_keys(merge(things(), "0", ("a", "0", "0", "0")))["a"]
    for load_id in "123":
        merge(things(), load_id, ("a", load_id, None, load_id))
    assert len(things().folders()) == 2
    assert things().load_ids() == list("0123")
    assert_same_rows(things().read(), [(first_key, "a", "3", "0", "0")])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_removes_only_its_own_files(spark):
    external_df = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        files = scratch.materialize(spark.range(3)).inputFiles()
    assert files
    assert not any(Path(file.removeprefix("file://")).exists() for file in files)
    assert external_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
