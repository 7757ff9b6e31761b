"""A quality classifier that keeps documents whose perplexity is similar to that of trusted text.

Noise has much higher perplexity than prose, and repetitive text much lower. The typical range
varies by language, so thresholds are calibrated per language from the quantiles of held-out
trusted documents.
"""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.corpus import in_fold
from ordermart.llm.kneser_ney import ORDER, score_perplexity, train_model
from ordermart.operators.joins import broadcast_if_small, lookup, semi_join
from ordermart.sources.scratch import Scratch, materialize

QUANTILES = (0.05, 0.95)

# Widen the quantile bounds by this factor, since some trusted text also falls outside them.
MARGIN = 1.5

# One in this many trusted documents is held out from training to calibrate the thresholds.
CALIBRATION_FOLDS = 5


def classify_by_perplexity(
    documents: DataFrame,
    trusted_df: DataFrame,
    quantiles: tuple[float, float] = QUANTILES,
    margin: float = MARGIN,
    order: int = ORDER,
) -> DataFrame:
    """Classify each document and return `doc_id`, `perplexity`, `low`, `high` and `kept`.

    `documents` must have `doc_id`, `lang` and `text`, and `trusted_df` lists the `doc_id` of
    high-quality documents. Thresholds are inclusive. Null or empty text has null perplexity and is
    rejected. A null `lang` is treated as a regular language. Languages with too few trusted
    documents for training and calibration get null thresholds, and their rows are kept. Duplicate
    rows are each classified.
    """
    texts = documents.select("doc_id", "lang", "text")
    is_held_out = in_fold(0, CALIBRATION_FOLDS)
    perplexity = F.col("perplexity")
    with Scratch(documents.sparkSession) as scratch:
        trusted_ids = scratch.materialize(trusted_df.select("doc_id"))
        model = train_model(semi_join(texts, trusted_ids.filter(~is_held_out)), order)
        scored = materialize(score_perplexity(texts, model))
        calibration_df = semi_join(
            scored.filter(perplexity < inf), trusted_ids.filter(is_held_out)
        )
        # An exact percentile keeps a count per distinct value, so round to bound its state.
        low, high = (
            F.exp(F.percentile(F.round(F.ln(perplexity), 3), q)) for q in quantiles
        )
        bounds = (low / margin).alias("low"), (high * margin).alias("high")
        thresholds = calibration_df.groupBy("lang").agg(*bounds)
        joined = lookup(
            scored, broadcast_if_small(materialize(thresholds)), "lang", "left"
        )

    is_in_range = perplexity.between(F.col("low"), F.col("high"))
    is_kept = F.coalesce(is_in_range, perplexity < inf, F.lit(True))
    finite = F.when(perplexity < inf, perplexity)
    return joined.select(
        "doc_id", finite.alias("perplexity"), "low", "high", is_kept.alias("kept")
    )
