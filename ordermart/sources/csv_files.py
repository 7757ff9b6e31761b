"""Read CSV files into one row per record, splitting large files across tasks.

In multiline mode, Spark's CSV reader reads each file in a single task. This module instead reads
files as splittable text and reassembles multiline records: a line break is inside a quoted field
if and only if an odd number of quotes precedes it in the file. The `flip` column marks lines with
an odd number of quotes, which toggle the quote state by opening or closing such a field.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.frames import union_all
from ordermart.operators.joins import broadcast_if_small
from ordermart.schemas import staging
from ordermart.schemas.types import StagingTable
from ordermart.sources.files import find_last_match
from ordermart.sources.scratch import Scratch

Manifest = Mapping[StagingTable, str]

# Glob patterns relative to the export directory. Each match is a CSV file or a directory of them.
DEFAULT_MANIFEST: Manifest = {
    staging.CUSTOMERS: "*customers*.csv",
    staging.SELLERS: "*sellers*.csv",
    staging.PRODUCTS: "*products*.csv",
    staging.TRANSLATIONS: "*translation*.csv",
    staging.ORDERS: "*orders*.csv",
    staging.ITEMS: "*items*.csv",
    staging.PAYMENTS: "*payments*.csv",
    staging.REVIEWS: "*reviews*.csv",
}

# The columns that identify a file.
FILE_KEY = ["target_table", "file_name"]
_SPLIT_KEY = [*FILE_KEY, "split"]

TOO_LONG = "is_too_long"

# Half of Spark's maximum row size. Lines of a larger record (e.g. between two stray quotes) are
# not merged, and the first is flagged so that it is rejected with a specific reason.
LONGEST_RECORD_BYTES = 2**30


def read_csv_files(export_dir: str, manifest: Manifest, scratch: Scratch) -> DataFrame:
    """Read the records of an export's UTF-8 CSV files, failing fast if a table has no file.

    Returns the `FILE_KEY` columns, `record` (without its trailing LF or CRLF), `record_no` (its
    starting line number) and `is_too_long`. Only files with multiline fields are shuffled.
    """
    # Line order is only available at read time, so materialize it with the lines.
    lines = scratch.materialize(
        _read_lines(scratch.spark, export_dir, manifest), ["target_table"]
    )
    split_offsets = scratch.materialize(_compute_split_offsets(lines))
    numbered_lines = lines.join(
        broadcast_if_small(split_offsets), _SPLIT_KEY
    ).withColumn("record_no", F.col("read_order") + F.col("shift"))
    is_multiline_file = F.col("is_wrapped")
    merged_records = scratch.materialize(
        _merge_multiline_records(numbered_lines.filter(is_multiline_file), scratch),
        ["target_table"],
    )

    text = F.col("line")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    all_records = union_all([numbered_lines.filter(~is_multiline_file), merged_records])
    return all_records.select(*FILE_KEY, "record_no", record.alias("record"), TOO_LONG)


def _read_lines(spark: SparkSession, export_dir: str, manifest: Manifest) -> DataFrame:
    """Read all lines, tagging each with its file `split` and its read order within that split."""
    patterns = {table: f"{export_dir}/{pattern}" for table, pattern in manifest.items()}
    if missing := [
        pattern for pattern in patterns.values() if not find_last_match(spark, pattern)
    ]:
        raise FileNotFoundError(f"no file matches {', '.join(missing)}")
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return union_all(
        spark.read.text(pattern, lineSep="\n").select(
            F.lit(table.name).alias("target_table"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("read_order"),
            (quote_count % 2).alias("flip"),
            F.col("value").alias("line"),
        )
        for table, pattern in patterns.items()
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's quote state and its offset (`shift`) from read order to line number."""
    file_window = Window.partitionBy(FILE_KEY)
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_offsets = lines.groupBy(*_SPLIT_KEY).agg(
        (
            F.zeroifnull(F.sum(F.count("*")).over(preceding_window))
            + 1
            - F.min("read_order")
        ).alias("shift"),
        F.zeroifnull(F.sum(F.sum("flip")).over(preceding_window)).alias("flips_before"),
        F.sum(F.sum("flip")).over(file_window).alias("flips_in_file"),
    )
    return split_offsets.withColumn("is_wrapped", F.col("flips_in_file") > 0)


def _merge_multiline_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Concatenate the lines of each multiline record.

    Quote state toggles alternately open and close a multiline record. Lines from an unclosed quote
    onward stay separate records, and the first of them is malformed.
    """
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("record_no")
    toggle_count = F.col("flips")
    closing_toggle = F.when(toggle_count % 2 == 1, toggle_count + 1).when(
        F.col("flip") == 1, toggle_count
    )
    record_group_id = F.when(closing_toggle <= F.col("flips_in_file"), closing_toggle)
    lines_with_counts = lines.withColumn(
        "flips", F.col("flips_before") + F.sum("flip").over(split_window)
    )
    flagged_lines = _flag_oversized_records(
        lines_with_counts.withColumn("joint", record_group_id), scratch
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("record_no", "line")))["line"]
    merged_records = (
        flagged_lines.filter(F.isnotnull("joint"))
        .groupBy(*FILE_KEY, "joint")
        .agg(
            F.min("record_no").alias("record_no"),
            F.array_join(sorted_lines, "\n").alias("line"),
        )
    )
    records = union_all([flagged_lines.filter(F.isnull("joint")), merged_records])
    return records.select(*FILE_KEY, "record_no", "line", TOO_LONG)


def _flag_oversized_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    record_groups = lines.dropna(subset="joint").groupBy(*FILE_KEY, "joint")
    size_bytes = F.sum(F.octet_length("line") + 1)
    record_sizes = record_groups.agg(
        size_bytes.alias("bytes"), F.min("record_no").alias("first_line")
    )
    oversized = scratch.materialize(
        record_sizes.filter(F.col("bytes") > LONGEST_RECORD_BYTES)
    )
    return lines.join(
        broadcast_if_small(oversized), [*FILE_KEY, "joint"], "left"
    ).withColumns(
        {
            "joint": F.when(F.isnull("bytes"), F.col("joint")),
            TOO_LONG: F.col("record_no") == F.col("first_line"),
        }
    )
