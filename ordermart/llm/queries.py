"""Queries that run each operator over a full corpus directory and return a simple result schema."""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import mixing
from ordermart.llm.arrays import flatten_strings, flatten_lists
from ordermart.llm.bpe import encode_documents
from ordermart.llm.byte_bpe import ByteBpe
from ordermart.llm.corpus import in_fold, read_table
from ordermart.llm.divergence import classify_by_divergence
from ordermart.llm.embedding_dedup import find_near_duplicate_vectors
from ordermart.llm.jaccard_join import find_near_duplicate_groups
from ordermart.llm.language import identify_languages, train_language_model
from ordermart.llm.perplexity_filter import classify_by_perplexity
from ordermart.llm.secrets import SECRET_PATTERNS, find_secrets
from ordermart.llm.segments import tokenizer_path
from ordermart.llm.token_counts import TokenizerFile, count_tokens
from ordermart.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from ordermart.operators.joins import lookup
from ordermart.sources.scratch import resolve_output_dir

SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2, 1."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    sampled_counts = mixing.count_sampled_words(
        sizes, mixing.mix_sources(sizes, targets)
    )
    with_targets = lookup(sampled_counts, targets, "source", nulls_match=True)
    return with_targets.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or too divergent from their language."""
    classified = classify_by_divergence(read_table(spark, data_dir, "documents"))
    distance_cols = ["character_distance", "word_distance"]
    return classified.select(*classified.drop(*distance_cols).columns, *distance_cols)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all secret spans per document, with counts and a digest of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(fields, ",")

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages in each document, holding out a quarter for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    return identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "shares",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to its near-duplicate group and mark which one to keep."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens and flag documents over the context limit. Uses a fresh cache by default."""
    tokenizer = TokenizerFile.read(tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer, resolve_output_dir(spark, cache_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    bpe = ByteBpe.read(tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def summarize_tokens(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        fields = {
            "n_tokens": pa.array(np.diff(offsets)),
            "ids_sha256": _compute_digests(
                ids.to_numpy().astype("<i4", copy=False), offsets
            ),
            "decoded_sha256": _compute_digests(*flatten_strings(bpe.decode(id_lists))),
        }
        return pa.record_batch(fields).to_struct_array()

    encoded = encode_documents(read_table(spark, data_dir, "documents"), bpe)
    return encoded.withColumn("summary", summarize_tokens("ids")).select(
        "doc_id", "summary.*"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity, using those labelled high quality as the trusted set."""
    trusted_df = read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return classify_by_perplexity(read_table(spark, data_dir, "documents"), trusted_df)


def _compute_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    digests = [
        sha256(values[start:end]).hexdigest() for start, end in pairwise(offsets)
    ]
    return pa.array(digests, pa.string())
