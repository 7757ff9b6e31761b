"""Document quality filtering based on divergence from per-language reference distributions.

Menus, markup, all-caps text and keyword lists differ from prose in their distribution of character
classes or common words. Both histograms of a document are compared with its language's reference
using Jensen-Shannon distance. References are computed from the corpus itself as the median
proportion of each bin, which is robust to a minority of low-quality documents. If the language is
unknown or too rare to have a reference, character classes fall back to the corpus-wide reference.
Only DataFrame operations are used, and document text is never shuffled.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.corpus import sanitized_text, words
from ordermart.llm.text_counts import COUNT_COLUMNS, with_text_counts
from ordermart.operators.joins import broadcast_if_small, lookup
from ordermart.sources.scratch import Scratch, materialize

# Non-uppercase letters and whitespace, which make up most of any prose.
PLAIN_CHARACTER_PATTERN = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"

# Uppercase letters, digits and sentence punctuation. Unclassified characters go in a remainder bin.
CHARACTER_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"[.,;:?!'\"()\p{Pd}\p{Pi}\p{Pf}。、，]",
)

# Only words up to this length are candidates for the common word list.
MAX_COMMON_WORD_LENGTH = 5


@dataclass(frozen=True)
class DivergenceRules:
    """Thresholds for dropping a document.

    A document fails the base rules if it has fewer than `least_words` words or more than
    `most_repeated_percent` of its words are in repeats. Otherwise it fails if a distance exceeds
    its threshold by more than the sampling noise expected for its length. A reference, per language
    or corpus-wide, requires `least_reference_documents` distinct documents that pass the base rules.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    common_words: int = 16
    character_distance: float = 0.17
    word_distance: float = 0.25
    least_reference_documents: int = 10


def classify_by_divergence(
    documents: DataFrame, rules: DivergenceRules = DivergenceRules()
) -> DataFrame:
    """Compute text counts, distances and a `kept` flag for each (`doc_id`, `lang`, `text`) row.

    Returns `doc_id`, the `with_text_counts` columns, `base_failed`, `character_distance`,
    `word_distance` and `kept`. Null text is treated as empty and fails the length check. A distance
    is null, and does not affect `kept`, if the base rules fail or there is no corpus-wide reference.
    If `lang` is null or has no reference, the corpus-wide character reference is used and
    `word_distance` is null. Duplicate rows are each classified but count once toward a reference.
    Ties in word frequency are broken by code point.
    """
    texts = documents.select("doc_id", "lang", sanitized_text())
    with Scratch(documents.sparkSession) as scratch:
        common_words = broadcast_if_small(
            scratch.materialize(_find_common_words(texts, rules.common_words))
        )
        profiles = materialize(
            _build_profiles(lookup(texts, common_words, "lang", "left"), rules)
        )
    references = materialize(_build_reference_distributions(profiles, rules))

    joined = lookup(profiles, broadcast_if_small(references), "lang", "left")
    character_shares = F.coalesce(
        "character_shares", _corpus_character_shares(profiles, rules)
    )
    with_references = joined.withColumn("character_shares", character_shares)
    is_kept, distances = ~F.col("base_failed"), []
    for feature, threshold in (
        ("character", rules.character_distance),
        ("word", rules.word_distance),
    ):
        counts = F.col(f"{feature}_counts")
        divergence = F.when(
            ~F.col("base_failed"), jensen_shannon(counts, F.col(f"{feature}_shares"))
        )
        distances.append(F.sqrt(divergence).alias(f"{feature}_distance"))
        is_kept &= F.coalesce(
            divergence - _expected_sampling_divergence(counts) <= threshold**2,
            F.lit(True),
        )
    return with_references.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", *distances, is_kept.alias("kept")
    )


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon divergence (squared distance) of two histograms, from 0 to 1 bit."""

    def bin_divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
                for x in (p, q)
            )
            / 2
        )

    return F.abs(_total(F.zip_with(_shares(left), _shares(right), bin_divergence)))


def _expected_sampling_divergence(counts: Column) -> Column:
    """Return the expected divergence of a sample from its source distribution.

    The sample size is always the word count, as characters within a word are not independent.
    """
    return F.try_divide(F.size(counts) - 1, 8 * log(2) * F.col("n_words"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _shares(counts: Column) -> Column:
    totals = F.array_repeat(_total(counts), F.size(counts))
    return F.zip_with(counts, totals, lambda count, total: F.try_divide(count, total))


def _filter_short_words(all_words: Column) -> Column:
    return F.filter(all_words, lambda word: F.length(word) <= MAX_COMMON_WORD_LENGTH)


def _find_common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` words by document frequency for each `lang`, as the `common` column.

    Texts are hashed into 64 buckets and words are ranked by bucket coverage first, so a heavily
    duplicated text cannot push its own words to the top.
    """
    bucket_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("text"), F.lit(64))
    )
    distinct_words = F.explode(
        F.array_distinct(_filter_short_words(words(F.col("text"))))
    )
    occurrences = (
        texts.dropna(subset="lang")
        .withColumn("lot", bucket_mask)
        .withColumn("word", distinct_words)
    )
    word_stats = occurrences.groupBy("lang", "word").agg(
        F.struct(F.bit_count(F.bit_or("lot")), F.count("*")).alias("spread")
    )
    is_alphabetic = F.col("word").rlike(r"^[\p{L}\p{M}]+$")
    # Spark applies the top-N limit within each task before shuffling for this window.
    window = Window.partitionBy("lang").orderBy(
        is_alphabetic.desc(), F.desc("spread"), "word"
    )
    top_words = word_stats.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top_n
    )
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )


def _build_profiles(texts: DataFrame, rules: DivergenceRules) -> DataFrame:
    """Compute each text's counts and its character and word histograms, with remainder bins last."""
    non_plain_chars = F.col("marked")
    short_words = F.col("short")
    n_words = F.col("n_words")
    features = with_text_counts(texts).withColumns(
        {
            "marked": F.regexp_replace("text", PLAIN_CHARACTER_PATTERN, ""),
            "short": _filter_short_words(F.col("words")),
        }
    )
    character_counts = F.array(
        F.length("text") - F.col("word_chars"),
        F.col("word_chars") - F.length(non_plain_chars),
        *(
            F.regexp_count(non_plain_chars, F.lit(pattern))
            for pattern in CHARACTER_CLASS_PATTERNS
        ),
    )
    remaining_words = [
        F.array_remove(short_words, F.get("common", i))
        for i in range(rules.common_words)
    ]
    word_counts = F.array(
        *(
            F.size(short_words) - F.array_size(remaining)
            for remaining in remaining_words
        )
    )
    too_repetitive = (
        100 * F.col("n_repeat_words") > rules.most_repeated_percent * n_words
    )
    histograms = features.withColumns(
        {"character_counts": character_counts, "word_counts": word_counts}
    )
    return histograms.select(
        "doc_id",
        "lang",
        *COUNT_COLUMNS,
        ((n_words < rules.least_words) | too_repetitive).alias("base_failed"),
        _append_remainder_bin("character_counts", F.length("text")),
        _append_remainder_bin("word_counts", n_words),
    )


def _append_remainder_bin(column: str, total: Column) -> Column:
    counts = F.transform(column, lambda count: F.coalesce(count.cast("long"), F.lit(0)))
    remainder = total - _total(F.array_compact(column)).cast("long")
    return F.array_append(counts, remainder).alias(column)


def _corpus_character_shares(profiles: DataFrame, rules: DivergenceRules) -> Column:
    """Return the character reference across all languages, or null if there are too few documents."""
    pooled = _build_reference_distributions(
        profiles.withColumn("lang", F.lit("")), rules
    )
    reference = pooled.select("character_shares").first()
    return F.lit(reference[0] if reference else None).cast("array<double>")


def _build_reference_distributions(
    profiles: DataFrame, rules: DivergenceRules
) -> DataFrame:
    """Compute the median bin proportions of both histograms for each `lang` with enough documents."""
    bins_by_feature = {
        "character": len(CHARACTER_CLASS_PATTERNS) + 3,
        "word": rules.common_words + 1,
    }
    valid_profiles = profiles.filter(~F.col("base_failed")).drop("doc_id").distinct()
    shares = valid_profiles.select(
        "lang",
        *(
            _shares(F.col(f"{feature}_counts")).alias(feature)
            for feature in bins_by_feature
        ),
    )
    # The median aggregate stores one count per distinct value, so rounding bounds its state size.
    medians = [
        F.array(
            *(F.median(F.rint(F.col(feature)[i] * 10_000)) for i in range(n_bins))
        ).alias(f"{feature}_shares")
        for feature, n_bins in bins_by_feature.items()
    ]
    references = shares.groupBy("lang").agg(F.count("*").alias("documents"), *medians)
    return references.filter(
        F.col("documents") >= rules.least_reference_documents
    ).drop("documents")
