"""Pipeline that converts a directory of raw documents into token IDs for training.

Each stage consumes the full output of the previous stage. Results are materialized as Parquet in
the session's shared checkpoint directory, so losing an executor never recomputes an earlier stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import mixing
from ordermart.llm.bpe import encode_documents
from ordermart.llm.byte_bpe import ByteBpe
from ordermart.llm.corpus import read_table
from ordermart.llm.jaccard_join import remove_near_duplicates
from ordermart.llm.queries import ENCODING_TOKENIZER, SOURCE_WEIGHTS
from ordermart.llm.secrets import redact_secrets
from ordermart.llm.segments import tokenizer_path
from ordermart.llm.toxicity import train_toxicity, remove_toxic_documents
from ordermart.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop the documents it flags."""
    return remove_toxic_documents(
        docs, train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return remove_near_duplicates(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders without dropping any documents."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.get_mixed_documents(docs, mixing.mix_sources(sizes, targets))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its `doc_id`, token `ids` and `n_tokens`."""
    encoded = encode_documents(docs, ByteBpe.read(tokenizer_path(ENCODING_TOKENIZER)))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
