"""Distributed BPE encoding by tree concatenation, and decoding of token IDs.

Long texts are recursively bisected without regard to token boundaries. The leaves are encoded in
parallel tasks and merged bottom-up, re-encoding around each split point (`ByteBpe.concatenate`).
Even text without whitespace can therefore be distributed and still produce exact token IDs.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ordermart.llm.arrays import slice_texts_by_bytes
from ordermart.llm.byte_bpe import ByteBpe
from ordermart.llm.corpus import limit_arrow_batch_size, sanitized_text
from ordermart.llm.segments import BATCH_BYTES

MAX_LEAF_LENGTH = 2**16

_IDS_FIELD = StructField("ids", ArrayType(IntegerType()))


def encode_documents(
    documents_df: DataFrame, bpe: ByteBpe, leaf_length: int = MAX_LEAF_LENGTH
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`) row, returning `doc_id` and the `ids` of the full text.

    Null and empty texts produce empty lists, and duplicate rows are preserved. Special token
    strings are encoded as special tokens. Only texts over `leaf_length` bytes are shuffled.
    """
    limit_arrow_batch_size(documents_df.sparkSession)
    texts_df = documents_df.select("doc_id", sanitized_text())
    is_long = F.octet_length("text") > leaf_length
    encoded_short_df = _encode_texts(texts_df.filter(~is_long), bpe)
    return encoded_short_df.unionByName(
        _encode_long_texts(texts_df.filter(is_long), bpe, leaf_length)
    )


def decode_ids(ids: Column, bpe: ByteBpe) -> Column:
    """Decode token IDs to text, including special tokens. Null decodes to an empty string."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return bpe.decode(id_lists)

    return decode(ids)


def _encode_texts(texts_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Replace the `text` column with its token `ids`.

    As a scalar UDF, the encoder shares a Python worker with a downstream Arrow UDF that is the
    sole consumer of its output, avoiding a round trip through the JVM.
    """

    @F.arrow_udf(_IDS_FIELD.dataType)
    def encode(batch: pa.Array) -> pa.Array:
        ids = [
            bpe.encode(batch[row_slice])
            for row_slice in slice_texts_by_bytes(batch, BATCH_BYTES)
        ]
        return pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks()

    return texts_df.withColumn("ids", encode("text")).drop("text")


def _encode_long_texts(
    texts_df: DataFrame, bpe: ByteBpe, leaf_length: int
) -> DataFrame:
    def merge_leaves(leaves: pa.Table) -> pa.Table:
        chunks = [ids.values.to_numpy() for ids in leaves.sort_by("leaf")["ids"]]
        ids = pa.array([bpe.concatenate(chunks)], pa.list_(pa.int32()))
        return leaves.select(["doc_id", "copies"])[:1].append_column("ids", ids)

    # The digest distinguishes texts that share an ID. Duplicates are encoded once, then replicated.
    hashed_df = texts_df.withColumn("digest", F.sha2("text", 256))
    leaves_df = _split_into_leaves(hashed_df, leaf_length)
    deduplicated_df = leaves_df.groupBy(*leaves_df.columns).agg(
        F.count("*").alias("copies")
    )
    schema = StructType(
        [*deduplicated_df.select("doc_id", "copies").schema, _IDS_FIELD]
    )
    merged_df = (
        _encode_texts(deduplicated_df, bpe)
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_leaves, schema)
    )
    replicated_df = merged_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated_df.select("doc_id", "ids")


def _split_into_leaves(texts_df: DataFrame, leaf_length: int) -> DataFrame:
    """Split each text into one row per leaf, with its index in `leaf` and its content in `text`."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, text in enumerate(batch["text"]):
                chunks = _bisect_text(text.as_py(), leaf_length)
                keys = batch.drop_columns("text").take([row_index] * len(chunks))
                indexed_keys = keys.append_column(
                    "leaf", pa.array(range(len(chunks)), pa.int32())
                )
                yield indexed_keys.append_column("text", pa.array(chunks))

    schema = (
        StructType([*texts_df.drop("text").schema])
        .add("leaf", "integer")
        .add("text", "string")
    )
    return texts_df.mapInArrow(split_batches, schema)


def _bisect_text(text: str, max_length: int) -> list[str]:
    if len(text) <= max_length:
        return [text]
    middle = len(text) // 2
    return _bisect_text(text[:middle], max_length) + _bisect_text(
        text[middle:], max_length
    )
