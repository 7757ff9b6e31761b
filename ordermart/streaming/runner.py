"""Helpers for reading a table as a stream and writing its micro-batches with `foreachBatch`."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.session import apply_default_settings
from ordermart.sources.files import is_folder
from ordermart.sources.scratch import Scratch

log = logging.getLogger(__name__)

# State grows with the data, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Writes a micro-batch under a label. The last batch may be replayed after a restart.
BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a streaming query.

    Attributes:
        batch_bytes: Maximum bytes read per micro-batch, unless a single file is larger.
        every: Processing-time interval at which to poll for new files, such as "5 minutes".
            If unset, the query stops after processing all available input.
    """

    batch_bytes: int = 256 * 2**30
    every: str | None = None


CATCH_UP_TRIGGER = Pace()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType,
    trigger_config: Pace,
) -> DataFrame:
    """Read a Parquet table in `data_dir` as a file stream."""
    path = f"{data_dir}/{table_name}.parquet"
    if not is_folder(spark, path):
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", trigger_config.batch_bytes
    )
    # The default maxFileAge would skip files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def run_stream(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint_dir: str,
    trigger_config: Pace,
    output_mode: str = "update",
    partition_by: Sequence[str] = (),
) -> None:
    """Run a streaming query until it catches up, or indefinitely if `trigger_config.every` is set.

    Each micro-batch is materialized once in shared scratch space, partitioned by `partition_by`.
    `batch_writer` can then read it repeatedly and use adaptive query execution (AQE), which Spark
    disables for streaming queries.
    """
    spark = stream_df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            batch_writer(
                scratch.materialize(batch_df, partition_by), f"batch-{batch_id}"
            )
        log.info("stored batch %d of the stream at %s", batch_id, checkpoint_dir)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _temporary_defaults(spark, STATE_STORE_DEFAULTS):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
