"""Per-language interpolated modified Kneser-Ney character models (Chen and Goodman, 1998).

The model is a distributed table that is never collected on one machine. To score a corpus, texts
are partitioned into shards of bounded size. Each shard emits the distinct keys it needs, fetches
their entries with a join, and scores its texts locally. An n-gram therefore costs one row per
shard, regardless of its frequency.

Each n-gram is bit-packed into an integer, with a nonzero code per character. In the model, that
`key` maps to the n-gram's discounted probability, and the key `-1 - context` maps to the context's
backoff weight. Character n-grams need no word segmentation, so all scripts are handled the same
way.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.arrays import slice_texts_by_bytes
from ordermart.llm.characters import CharacterStream, accumulate_run_totals
from ordermart.llm.corpus import sanitized_text
from ordermart.operators.joins import broadcast_if_small, lookup
from ordermart.sources.scratch import Scratch, materialize

ORDER = 4
SHARD_BYTES = 16 * 2**20

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BATCH_BYTES = 2**20
_ENTRY_SCHEMA = "struct<key: long, value: float>"


@dataclass(frozen=True)
class CharacterModel:
    """A table of `lang`, `key` and `value`, for n-grams of up to `order` characters."""

    entries: DataFrame
    order: int


def language_key() -> Column:
    """Return the `lang` join key, treating null and the empty string as one extra language."""
    return F.coalesce("lang", F.lit("")).alias("lang")


def bits_per_character(order: int) -> int:
    """Return the bit width of each character in a key. Code points that overflow it wrap around."""
    return min(63 // order, 21)


def train_model(trusted_df: DataFrame, order: int = ORDER) -> CharacterModel:
    """Train a model for each `lang` on all of its `text`, without pruning."""
    if not 2 <= order <= 7:
        raise ValueError("the order must be from 2 to 7")
    texts = trusted_df.select(language_key(), sanitized_text()).filter(
        F.col("text") != ""
    )
    with Scratch(trusted_df.sparkSession) as scratch:
        counts = scratch.materialize(
            _compute_adjusted_counts(_count_ngrams(texts, order), order)
        )
        with_discounts = lookup(counts, _estimate_discounts(counts), ["lang", "length"])
        discount = F.get("discounts", (F.least("count", F.lit(3)) - 1).cast("int"))
        context = F.shiftright("gram", bits_per_character(order))
        # Window partitions are bounded: a context has at most one row per character.
        window = Window.partitionBy("lang", context)
        total = F.sum("count").over(window)
        backoff_mass = F.sum(discount).over(window)
        estimates = with_discounts.select(
            "lang",
            F.struct("gram", (F.col("count") - discount) / total)
            .cast(_ENTRY_SCHEMA)
            .alias("own"),
            F.struct(-1 - context, backoff_mass / total)
            .cast(_ENTRY_SCHEMA)
            .alias("context"),
            (F.col("gram") == F.min("gram").over(window)).alias("is_first"),
        )
        entries = F.array_compact(
            F.array("own", F.when(F.col("is_first"), F.col("context")))
        )
        return CharacterModel(
            materialize(estimates.select("lang", F.inline(entries))), order
        )


def score_perplexity(
    documents: DataFrame, model: CharacterModel, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Score each row's `text` and return `doc_id`, `lang` and `perplexity`.

    Perplexity is infinite for null or empty text; otherwise it is null if the model lacks the
    language. Duplicate rows are each scored. Texts are shuffled once, and both passes reuse that
    shuffle.
    """
    order = model.order

    def get_required_keys(shard: pa.Table) -> pa.Table:
        ngrams = _count_batch_ngrams(shard["text"], order)["gram"].to_numpy()
        keys = np.concatenate(
            [keys for pair in _keys_by_order(ngrams, order) for keys in pair]
        )
        unique_keys = pc.unique(pa.array(keys))
        columns = {
            name: pa.repeat(shard[name][0], len(unique_keys))
            for name in ("lang", "shard")
        }
        return pa.table({**columns, "key": unique_keys})

    def score_shard(shard: pa.Table, entries: pa.Table) -> pa.Table:
        has_model = len(entries) > 0
        values = (
            _compute_perplexities(shard["text"], entries, order)
            if has_model
            else pa.nulls(len(shard))
        )
        scores = pc.if_else(pc.equal(shard["text"], ""), np.inf, values)
        return shard.select(["doc_id", "lang"]).append_column("perplexity", scores)

    texts = documents.select(
        F.col("doc_id").cast("long"), language_key(), sanitized_text()
    )
    shards = _assign_shards(texts, shard_bytes).groupBy("lang", "shard")
    required_keys = shards.applyInArrow(
        get_required_keys, "lang string, shard long, key long"
    )
    shard_entries = lookup(required_keys, model.entries, ["lang", "key"]).groupBy(
        "lang", "shard"
    )
    cogrouped = shards.cogroup(shard_entries)
    return cogrouped.applyInArrow(
        score_shard, "doc_id long, lang string, perplexity double"
    )


def _assign_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    num_shards = F.floor(F.sum(F.octet_length("text") + 16) / shard_bytes) + 1
    shard_counts = materialize(texts.groupBy("lang").agg(num_shards.alias("shards")))
    joined = lookup(texts, broadcast_if_small(shard_counts), "lang")
    return joined.withColumn("shard", F.pmod(F.xxhash64("doc_id"), "shards")).drop(
        "shards"
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts = _count_batch_ngrams(lang_texts, order)
                yield from counts.append_column(
                    "lang", pa.repeat(lang, len(counts))
                ).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "gram long, count long, lang string"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _compute_adjusted_counts(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for each shorter `length`.

    A continuation count is the number of distinct characters that precede an n-gram.
    """

    def suffix(length: int) -> Column:
        return F.col("gram").bitwiseAND(
            (1 << bits_per_character(order) * min(length, order)) - 1
        )

    suffixes = [
        F.struct(
            F.lit(n).alias("length"),
            suffix(n).alias("gram"),
            suffix(n + 1).alias("extended"),
        )
        for n in range(1, order + 1)
    ]
    count = F.when(F.col("length") == order, F.sum("count")).otherwise(
        F.count_distinct("extended")
    )
    exploded = ngram_counts.select("lang", "count", F.inline(F.array(*suffixes)))
    return exploded.groupBy("lang", "length", "gram").agg(count.alias("count"))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    histogram = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    base_discount = F.try_divide(histogram[1], histogram[1] + 2 * histogram[2])
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
        estimate = k - (k + 1) * base_discount * F.try_divide(
            histogram[k + 1], histogram[k]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    return counts.groupBy("lang", "length").agg(F.array(*discounts).alias("discounts"))


def _iter_streams(
    texts: pa.Array, order: int
) -> Iterator[tuple[slice, CharacterStream]]:
    """Yield each batch's row slice and character stream, with NULs marking text boundaries."""
    for rows in slice_texts_by_bytes(texts, _BATCH_BYTES):
        yield rows, CharacterStream(
            texts[rows].to_pylist(), separator="\0" * (order - 1)
        )


def _iter_ngrams(stream: CharacterStream, order: int) -> Iterator[tuple[int, pa.Array]]:
    bits = bits_per_character(order)
    for start, code_points in stream.windows(
        lookahead=order - 1, size=2 * _BATCH_BYTES
    ):
        char_codes = code_points % np.uint32(2**bits - 1) + 1
        ngrams = np.zeros(len(char_codes) - order + 1, np.int64)
        for offset in range(order):
            ngrams <<= bits
            ngrams |= char_codes[offset:][: len(ngrams)]
        yield start, pa.array(ngrams)


def _count_batch_ngrams(texts: pa.Array, order: int) -> pa.Table:
    windows = (
        ngrams
        for _, stream in _iter_streams(texts, order)
        for _, ngrams in _iter_ngrams(stream, order)
    )
    partial_counts = pa.Table.from_struct_array(
        pa.chunked_array(map(pc.value_counts, windows))
    )
    counts = partial_counts.group_by("values", use_threads=False).aggregate(
        [("counts", "sum")]
    )
    return pa.table({"gram": counts["values"], "count": counts["counts_sum"]})


def _keys_by_order(
    ngrams: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams' suffix keys and context keys for each order, starting with unigrams."""
    bits = bits_per_character(order)
    for length in range(1, order + 1):
        suffix = ngrams & ((1 << bits * length) - 1)
        yield suffix, -1 - (suffix >> bits)


def _compute_perplexities(texts: pa.Array, entries: pa.Table, order: int) -> np.ndarray:
    entries = entries.sort_by("key")
    model_keys = entries["key"].to_numpy()
    values = entries["value"].to_numpy()

    def get_values(keys: np.ndarray, default: float) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        indices = np.searchsorted(model_keys[:-1], unique_keys)
        return np.where(model_keys[indices] == unique_keys, values[indices], default)[
            inverse
        ]

    entropies = np.zeros(len(texts))
    for rows, stream in _iter_streams(texts, order):
        for start, ngrams in _iter_ngrams(stream, order):
            encoded = ngrams.dictionary_encode()
            probs = np.full(
                len(encoded.dictionary), 1 / (2 ** bits_per_character(order) - 1)
            )
            for suffix, context in _keys_by_order(encoded.dictionary.to_numpy(), order):
                probs = get_values(suffix, 0) + get_values(context, 1) * probs
            neg_log_probs = (-np.log(probs)).take(encoded.indices.to_numpy())
            accumulate_run_totals(entropies[rows], stream.borders, start, neg_log_probs)
        entropies[rows] /= np.diff(stream.borders)
    return np.exp(entropies)
