"""Weighted source mixing with a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words. Each source's documents are
shuffled and split into fixed-size blocks up to its target, where the last block is truncated. There
is one slot per block. Slots are ranked by the fractional part of their number times the golden
ratio, and each source is assigned a contiguous range of ranks, one per block. Every source
therefore meets its target, however small, and any consecutive run of slots, not just the whole mix,
is within a few slots of the target proportions. A source's k-th slot holds its k-th block.

All steps are DataFrame operations. Running totals are computed in slices, so no single task has to
process all of a source's documents or slots, or the full list of sources.
"""

from collections.abc import Sequence
from decimal import Decimal
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.ratios import integer_divide
from ordermart.llm.corpus import deterministic_uniform, sanitized_text, words
from ordermart.operators.joins import broadcast_if_small, lookup
from ordermart.operators.running import add_running_totals, add_sliced_running_totals
from ordermart.sources.scratch import materialize

MAX_EPOCHS = 3
BLOCK_WORDS = 2048

# The fractional part of the golden ratio. Decimal keeps its multiples exact for any slot.
_GOLDEN_RATIO_STEP = Decimal("0.618033988749894848")


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size` in words, materialized for reuse.

    Null text has size 0. Rows are deduplicated by `doc_id`, keeping the longest.
    """
    size_struct = F.struct(
        F.size(words(sanitized_text())).cast("long").alias("size"), "source"
    )
    sizes = documents.select("doc_id", size_struct.alias("sized"))
    deduplicated = sizes.groupBy("doc_id").agg(F.max("sized").alias("sized"))
    return materialize(deduplicated.select("doc_id", "sized.source", "sized.size"))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = sizes.select("source").distinct()
    ranked = add_running_totals(
        sources, [F.col("source").asc_nulls_last()], {"rank": F.lit(1)}
    )
    weight = F.get(
        F.lit(list(map(float, cycle))), ((F.col("rank") - 1) % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return each `source` with its `source_size` and the `target` number of words to sample.

    A total of `budget` times the corpus size is allocated by weight. Each source is capped at
    `max_epochs` times its size, and the excess is redistributed to the others by weight. Null is
    treated as a regular source. Sources without a positive weight get 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    joined = lookup(
        totals, weights.select("source", "weight"), "source", "left", nulls_match=True
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_epochs

    # Sources reach their caps in this order. `rate` is the words per unit of weight if exactly the
    # preceding sources are capped. Any wrong cutoff underestimates it, so take the maximum.
    order = [F.try_divide(cap, weight).asc_nulls_last(), F.col("source")]
    sources = add_running_totals(
        joined, order, {"words": F.col("source_size"), "weights": weight}
    )
    remaining_words = budget * F.col("words_total") - (
        max_epochs * F.col("words") - cap
    )
    rate = F.try_divide(
        remaining_words, F.col("weights_total") - F.col("weights") + weight
    )
    (words_per_weight,) = (
        sources.filter(weight > 0).agg(F.zeroifnull(F.max(rate))).first()
    )
    target = F.least(cap, weight * words_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def mix_sources(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = BLOCK_WORDS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix, listing per `slot` how many `words` of a `doc_id` to read from `first_word`.

    `first_word` is zero-based, `position` is the offset within the slot's block, and `epoch` is the
    number of earlier passes over the `source`. Each source contributes its `target`, rounded to
    whole words. Long documents span multiple blocks, and those without words are excluded. The
    result is deterministic for a given input and `seed`, regardless of partitioning.
    """
    quotas = targets.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    block_count = integer_divide(F.col("quota") + block_words - 1, F.lit(block_words))
    ranges = add_running_totals(quotas, ["source"], {"upto": block_count})
    sources = materialize(ranges.withColumn("since", F.col("upto") - block_count))
    (slot_count,) = sources.agg(F.zeroifnull(F.max("upto"))).first()

    documents = lookup(
        sizes.filter(F.col("size") > 0), sources, "source", nulls_match=True
    )
    spans = _blocks(
        _with_shuffled_offsets(documents, sizes.count(), seed), block_words, max_epochs
    )
    scheduled = spans.join(_schedule_slots(sources, slot_count), ["since", "block"])
    return scheduled.select(
        "slot", "position", "source", "epoch", "doc_id", "size", "first_word", "words"
    )


def count_sampled_words(sizes: DataFrame, mix: DataFrame) -> DataFrame:
    """Add `taken` to `sizes`: the number of words sampled from each document, including repeats."""
    sampled_counts = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return lookup(sizes, sampled_counts, "doc_id", "left", nulls_match=True).fillna(
        0, "taken"
    )


def get_mixed_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Return full rows of `documents` in mix order, once for each time they are sampled.

    A document truncated by its source's quota is included if at least half of it was sampled.
    """
    occurrences = mix.groupBy("doc_id", "size", "epoch").agg(
        F.min(F.struct("slot", "position")).alias("place"),
        F.sum("words").alias("words"),
    )
    positions = materialize(
        occurrences.filter("2 * words >= size").select("doc_id", "place")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    sampled = lookup(rows, broadcast_if_small(positions), "doc_id", nulls_match=True)
    return sampled.orderBy("place.slot", "place.position").select("row.*")


def _schedule_slots(sources: DataFrame, slot_count: int) -> DataFrame:
    """Assign each `slot` a source (keyed by `since`) and a `block` index within that source."""
    width = isqrt(slot_count) + 1
    phase = ((F.col("slot") + 1).cast("decimal(18, 0)") * F.lit(_GOLDEN_RATIO_STEP)) % 1
    phases = (
        sources.sparkSession.range(slot_count).toDF("slot").withColumn("turn", phase)
    )
    binned_phases = phases.withColumn(
        "arc", F.floor(F.col("turn") * width).cast("long")
    )

    # Raw phases can miss a short range, whereas their ranks cover every point exactly once.
    ordered = add_sliced_running_totals(
        binned_phases, "arc", ["turn", "slot"], {"rank": F.lit(1)}
    )
    slots = materialize(ordered.select("slot", (F.col("rank") - 1).alias("point")))

    # Range join on equal-width bins, which hold equal numbers of points and so avoid skew.
    bins = _steps(F.col("since"), F.col("upto"), width)
    ranges = sources.select("since", "upto", F.explode(bins).alias("cell"))
    binned_slots = slots.withColumn(
        "cell", integer_divide(F.col("point"), F.lit(width))
    )
    joined = binned_slots.join(ranges, "cell").filter("since <= point AND point < upto")

    runs = joined.select(
        "slot", "since", integer_divide(F.col("slot"), F.lit(width)).alias("run")
    )
    ranked = add_sliced_running_totals(
        runs, "run", ["slot"], {"rank": F.lit(1)}, within=["since"]
    )
    return ranked.select("slot", "since", (F.col("rank") - 1).alias("block"))


def _with_shuffled_offsets(
    documents: DataFrame, document_count: int, seed: int
) -> DataFrame:
    """Add each document's starting word `offset` within a random ordering of its source."""
    randomized = documents.withColumn(
        "draw", deterministic_uniform(F.lit(seed), "doc_id")
    )
    sliced = randomized.withColumn(
        "run", F.floor(F.col("draw") * (isqrt(document_count) + 1))
    )
    with_totals = add_sliced_running_totals(
        sliced, "run", ["draw", "doc_id"], {"through": F.col("size")}, within=["since"]
    )
    return with_totals.withColumn("offset", F.col("through") - F.col("size"))


def _blocks(documents: DataFrame, block_size: int, max_epochs: int) -> DataFrame:
    """Concatenate each source's epochs up to its `quota` and split them into blocks."""
    epochs = documents.withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    end = F.least(start + F.col("size"), "quota")
    spans = epochs.filter(start < end).withColumn(
        "block", F.explode(_steps(start, end, block_size))
    )
    block_start = F.col("block") * block_size
    span_start = F.greatest(start, block_start)
    return spans.withColumns(
        {
            "position": span_start - block_start,
            "first_word": span_start - start,
            "words": F.least(end, block_start + block_size) - span_start,
        }
    )


def _steps(start: Column, end: Column, width: int) -> Column:
    """Return the indices of the bins of size `width` that overlap `[start, end)`."""
    return F.sequence(
        integer_divide(start, F.lit(width)), integer_divide(end - 1, F.lit(width))
    )
