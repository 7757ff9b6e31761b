"""Language identification for multilingual texts (Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over the character n-grams of its words. A text is split
into short chunks, each assumed to be monolingual, and expectation-maximisation (EM) estimates the
maximum-likelihood language proportions. Adding a language always improves the fit slightly, so the
reported set is selected by likelihood with a per-language penalty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_texts_by_bytes,
)
from ordermart.llm.characters import CharacterStream, accumulate_run_totals
from ordermart.llm.corpus import sample_labelled_documents, sanitized_text

UNDETERMINED = "und"
SAMPLE_ROWS = 8000
SAMPLE_BYTES = 32 * 2**20

# The model is shipped to every task, and takes 128 MB at this limit.
MAX_LANGUAGES = 512

# Log-likelihood gain required per extra language, scaled by the log of the text's chunk count.
PENALTY = 8.0

CHUNK_LENGTH = 32
_NGRAM_PARAMS = {"lengths": range(1, 4), "bits": 16, "categories": "LM"}
_EM_STEPS = 8

# Interpolation weight of the pooled distribution, which covers n-grams unseen in a language.
_SMOOTHING = 0.01

# Cap, in nats, on the evidence against a language from one chunk, such as a quoted name.
_MAX_EVIDENCE = 25

_SHARES_TYPE = pa.map_(pa.string(), pa.float64())
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "shares": _SHARES_TYPE}
)


@dataclass(frozen=True)
class LanguageModel:
    """A `log_probabilities` matrix: one row per n-gram hash, one column per `languages` entry."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array, penalty: float = PENALTY) -> pa.Array:
        """Return the `lang`, `score` and `shares` of each text."""
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        valid_rows = pc.indices_nonzero(pc.match_substring_regex(texts, r"\pL"))
        valid_texts = texts.take(valid_rows if self.languages else valid_rows[:0])
        for batch in slice_texts_by_bytes(valid_texts, 2**19):
            log_likelihoods, offsets = self._stretches(valid_texts[batch].to_pylist())
            shares, scores = infer_mixtures(log_likelihoods, offsets, penalty)
            batch_rows = valid_rows[batch].to_pylist()
            for row, weights, score in zip(
                batch_rows, shares.T.tolist(), scores, strict=True
            ):
                langs = [
                    pair
                    for pair in zip(self.languages, weights, strict=True)
                    if pair[1] > 0
                ]
                langs.sort(key=lambda pair: -pair[1])
                results[row] = (langs[0][0], score, langs)
        return pa.array(results, _RESULT_TYPE)

    def _stretches(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihoods by language and chunk, and each text's offsets into the chunks."""
        stream = CharacterStream(texts)
        offsets = lengths_to_offsets(-(-np.diff(stream.borders) // CHUNK_LENGTH))
        text_indices = offsets_to_parent_indices(offsets)
        char_offsets = (
            np.arange(len(text_indices)) - offsets[text_indices]
        ) * CHUNK_LENGTH
        chunk_bounds = np.append(
            stream.borders[text_indices] + char_offsets, stream.borders[-1]
        )
        totals = np.zeros((len(text_indices), len(self.languages)), np.float32)
        for start, hashes in stream.subwords(**_NGRAM_PARAMS):
            log_probs = sum(
                self.log_probabilities.take(buckets, axis=0) for buckets in hashes
            )
            accumulate_run_totals(totals, chunk_bounds, start, log_probs)
        # Average over n-gram lengths, since they carry redundant evidence.
        return (
            np.ascontiguousarray(totals.T, np.float64) / len(_NGRAM_PARAMS["lengths"]),
            offsets,
        )


def train_language_model(
    documents: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Train an n-gram model on a bounded sample of `text`, roughly balanced by `lang`."""
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    sample = sample_labelled_documents(documents, labels, sample_rows, sample_bytes)
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    languages = sorted(sample["label"].unique().to_pylist())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"cannot learn {len(languages)} languages; the most is {MAX_LANGUAGES}"
        )

    counts = np.zeros((len(languages), 2 ** _NGRAM_PARAMS["bits"]), np.float32)
    for lang_counts, language in zip(counts, languages, strict=True):
        texts = sample.filter(pc.field("label") == language)["text"].to_pylist()
        for _, hashes in CharacterStream(texts).subwords(**_NGRAM_PARAMS):
            lang_counts[1:] += np.bincount(
                np.concatenate(hashes), minlength=len(lang_counts)
            )[1:]
        lang_counts /= max(lang_counts.sum(), 1)
    smoothed = (1 - _SMOOTHING) * counts + _SMOOTHING * counts.sum(axis=0) / max(
        len(languages), 1
    )
    # N-grams unseen in every language contribute nothing to the log-likelihood.
    log_probs = np.log(smoothed, out=np.zeros_like(smoothed), where=smoothed > 0)
    return LanguageModel(languages, np.ascontiguousarray(log_probs.T))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Classify each row's `text` and return `doc_id`, the primary `lang`, `score` and `shares`.

    The score is the primary language's share times its confidence against the excluded languages.
    Ties are broken in code point order. Text that is null or has no letters gets `und`, a score of
    0 and no shares, as does all text if the model has no languages. Duplicate rows are each scored.
    """

    @F.arrow_udf("struct<lang: string, score: double, shares: map<string, double>>")
    def identify(texts: pa.Array) -> pa.Array:
        return model.identify(texts, penalty)

    predictions = documents.select("doc_id", identify(sanitized_text()).alias("found"))
    return predictions.select("doc_id", "found.*")


def infer_mixtures(
    log_likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Infer shares (language x text) and scores from log-likelihoods (language x chunk)."""
    relative = np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -_MAX_EVIDENCE)
    likelihoods = np.exp(relative)
    monolingual_fit = np.add.reduceat(relative, offsets[:-1], axis=1)
    full_shares, _ = _run_em(likelihoods, offsets, np.ones_like(monolingual_fit))
    rank = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)

    shares = (rank == 0).astype(float)
    best_fit = (monolingual_fit * (rank == 0)).sum(axis=0)
    cost = penalty * np.log1p(np.diff(offsets))
    for num_extra in range(1, len(log_likelihoods)):
        candidate_shares, fit = _run_em(
            likelihoods, offsets, full_shares * (rank <= num_extra)
        )
        is_better = fit - num_extra * cost > best_fit
        if not is_better.any():
            break
        # Freeze texts whose penalised fit did not improve, even if others keep iterating.
        shares = np.where(is_better, candidate_shares, shares)
        best_fit = np.where(is_better, fit - num_extra * cost, np.inf)

    top = shares.argmax(axis=0), np.arange(len(best_fit))
    odds = np.exp(np.minimum(monolingual_fit - monolingual_fit[top], _MAX_EVIDENCE)) * (
        shares == 0
    )
    return shares, np.minimum(shares[top], 1) / (1 + odds.sum(axis=0))


def _run_em(
    likelihoods: np.ndarray, offsets: np.ndarray, initial_shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each text's shares and log-likelihood. Zero initial shares stay zero."""
    chunk_counts = np.diff(offsets)
    shares = initial_shares / initial_shares.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(shares, chunk_counts, axis=1)
        marginal = joint.sum(axis=0)
        shares = np.add.reduceat(joint / marginal, offsets[:-1], axis=1) / chunk_counts
    return shares, np.add.reduceat(np.log(marginal), offsets[:-1])
