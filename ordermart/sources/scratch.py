"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. This truncates their lineage, survives
executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Mapping, Sequence
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.files import resolve_hadoop_path
from ordermart.sources.parquet import get_encoding_options

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
    return context.getCheckpointDir()


def new_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by Spark application."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/ordermart-{app_id}/{prefix}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new temporary path."""
    return output_dir or new_temp_dir(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` for later reads. As with a checkpoint, the files are not cleaned up."""
    return _materialize(df, new_temp_dir(df.sparkSession, "rows"), (), {})


class Scratch:
    """Context manager that stores intermediate results and deletes them on exit.

    `options` are passed to the Parquet writer, for example to set compression.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self._options = options or {}
        self._own_folder = new_temp_dir(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self._own_folder)
        file_system.delete(hadoop_path, True)

    def materialize(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` to scratch storage and read it back with this instance's session."""
        return _materialize(
            df, self.new_path(), partition_by, self._options, self.spark
        )

    def new_path(self) -> str:
        """Return a unique scratch path that is deleted when the context exits."""
        return f"{self._own_folder}/{uuid4().hex}"


def _materialize(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    options: Mapping[str, str],
    read_session: SparkSession | None = None,
) -> DataFrame:
    writer = df.write.options(**get_encoding_options(df.schema)).options(**options)
    writer.partitionBy(*partition_by).parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)
