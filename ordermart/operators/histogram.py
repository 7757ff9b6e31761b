"""Equal-width histograms for integer columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.ratios import integer_divide
from ordermart.operators.frames import union_all


def compute_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Return `bin`, `lower_edge`, `upper_edge` and `count` per bin; empty if all values are null.

    Bins span the minimum to the maximum, or a unit-width range if all values are equal. Each bin
    includes its lower edge, and the last also includes its upper edge. Binning uses integer
    arithmetic, so a value exactly on an edge is never rounded into the previous bin.
    """
    # Double the values so the 0.5 padding around a single distinct value stays an integer.
    doubled = df.select((F.col(column).cast("bigint") * 2).alias("value")).dropna()
    frequencies = doubled.groupBy("value").count()
    low, high = F.min("value"), F.max("value")
    padding = (low == high).cast("int")
    extent = doubled.agg(
        F.struct(
            (low - padding).alias("start"), (high - low + 2 * padding).alias("width")
        )
    ).scalar()

    start = F.col("extent.start")
    width = F.col("extent.width")
    bin_index = F.least(
        integer_divide((F.col("value") - start) * bins, width), F.lit(bins - 1)
    )
    binned = frequencies.withColumn("extent", extent).select(
        bin_index.alias("bin"), "count"
    )
    all_bins = df.sparkSession.range(bins, numPartitions=1).toDF("bin")
    bin_counts = (
        union_all([binned, all_bins]).groupBy("bin").agg(F.sum("count").alias("count"))
    )
    return (
        bin_counts.withColumn("extent", extent)
        .filter(start.isNotNull())
        .select(
            F.col("bin").cast("int"),
            ((start + F.col("bin") * width / bins) / 2).alias("lower_edge"),
            ((start + (F.col("bin") + 1) * width / bins) / 2).alias("upper_edge"),
            F.zeroifnull("count").alias("count"),
        )
    )
