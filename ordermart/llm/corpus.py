"""Shared Spark helpers for word splitting, fold assignment and bounded training samples."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.frames import literal_frame
from ordermart.operators.joins import lookup
from ordermart.session import apply_default_settings, increase_initial_partitions
from ordermart.sources.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Python workers hold several copies of each batch, outside the executor heap.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "3500k"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus Parquet table, such as `documents`, `labels` or `embeddings`."""
    path = f"{data_dir}/{table_name}.parquet"
    increase_initial_partitions(spark, path)
    return spark.read.parquet(path)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit."""
    apply_default_settings(spark, BATCH_DEFAULTS)


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row belongs to `fold`, based on a deterministic hash of `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def sample_labelled_documents(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return a bounded training sample with each document's `doc_id`, `label` and full `text`.

    `labels_df` has `doc_id` and `label`. Null labels are ignored and conflicting labels resolve to
    the maximum. Classes are roughly balanced as long as each has enough rows. Texts that would
    push the sample over `max_bytes` are skipped. Sampling is deterministic.
    """
    doc_labels_df = (
        labels_df.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sizes_df = documents_df.groupBy("doc_id").agg(
        F.max(F.octet_length(sanitized_text())).alias("bytes")
    )
    with Scratch(documents_df.sparkSession) as scratch:
        candidates_df = scratch.materialize(sizes_df.join(doc_labels_df, "doc_id"))
        with_counts_df = lookup(
            candidates_df, candidates_df.groupBy("label").count(), "label"
        )
        approx_rank = deterministic_uniform("doc_id") * F.col("count")
        sampled_rows = (
            with_counts_df.filter(approx_rank < 2 * max_rows)
            .orderBy(approx_rank, "doc_id")
            .limit(max_rows)
            .collect()
        )

    selected_rows, remaining_bytes = [], max_bytes
    for row in sampled_rows:
        if row.bytes <= remaining_bytes:
            selected_rows.append((row.doc_id, row.label))
            remaining_bytes -= row.bytes
    selected_df = F.broadcast(
        literal_frame(documents_df.sparkSession, selected_rows, doc_labels_df.schema)
    )
    texts_df = documents_df.select("doc_id", sanitized_text()).join(
        selected_df, "doc_id"
    )
    deduplicated_df = texts_df.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    return deduplicated_df.toArrow().sort_by("doc_id")
