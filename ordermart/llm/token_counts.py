"""Count tokens with a persistent cache, so that each distinct text is encoded only once.

The cache is a Parquet table of content digests and token counts, partitioned by a digest of the
tokenizer file and library version. Each run joins its text digests against that partition, encodes
each distinct cache miss once, and appends the new counts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.llm.arrays import lengths_to_offsets, slice_texts_by_bytes
from ordermart.llm.corpus import sanitized_text
from ordermart.llm.segments import BATCH_BYTES, SegmentMemo, split_segments
from ordermart.operators.frames import empty_frame
from ordermart.operators.joins import lookup, prefilter
from ordermart.sources.files import get_size_bytes
from ordermart.sources.scratch import Scratch, materialize

TokenCounter = Callable[[pa.Array], np.ndarray | list[int]]

_CACHE_SCHEMA = "digest binary, n_tokens long"
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, sent to tasks in place of its path."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a SentencePiece `.model` file or a Hugging Face tokenizers `.json` file."""
        if Path(path).suffix not in (".model", ".json"):
            raise ValueError(f"{path} is neither a .model nor a .json file")
        return cls(Path(path).read_bytes(), Path(path).suffix == ".model")

    @property
    def version(self) -> str:
        """A digest of the file and library version, which determine a given text's token count."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        library_version = f"{library.__name__} {library.__version__}\n"
        return sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> TokenCounter:
        """Build a function that returns the token count of each text."""
        return (_piece_counter if self.is_sentencepiece else _json_counter)(
            self.content
        )


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row's `text`.

    No special tokens are added and nothing is truncated. Normalization does not affect the counts:
    null becomes the empty string (0 tokens), and invalid UTF-8 bytes become U+FFFD. Duplicate rows
    are preserved. Runs may share `cache_dir`, but not concurrently.
    """
    spark = documents.sparkSession
    partition_path = f"{cache_dir}/tokenizer={tokenizer.version}"
    texts = documents.select("doc_id", sanitized_text())
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    doc_digests = materialize(texts.select("doc_id", n_bytes, "digest"))

    with Scratch(spark) as scratch:
        uncached_digests = (
            doc_digests.select("digest")
            .distinct()
            .join(_read_cache(spark, partition_path), "digest", "anti")
        )
        misses = scratch.materialize(uncached_digests)
        if miss_count := misses.count():
            # Drop cache hits and deduplicate ahead of the only shuffle that includes the text.
            candidate_texts = prefilter(
                texts.select("digest", "text"), misses, miss_count
            )
            uncached_texts = candidate_texts.dropDuplicates(["digest"]).join(
                misses, "digest", "semi"
            )
            _compute_token_counts(uncached_texts, tokenizer).write.mode(
                "append"
            ).parquet(partition_path)
    return lookup(doc_digests, _read_cache(spark, partition_path), "digest").drop(
        "digest"
    )


def _read_cache(spark: SparkSession, partition_path: str) -> DataFrame:
    if not get_size_bytes(spark, partition_path):
        return empty_frame(spark, StructType.fromDDL(_CACHE_SCHEMA))
    return spark.read.schema(_CACHE_SCHEMA).parquet(partition_path).distinct()


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = tokenizer.counter()
        for batch in batches:
            for rows in slice_texts_by_bytes(batch["text"], BATCH_BYTES):
                counts = pa.array(counter(batch["text"][rows]), pa.int64())
                yield pa.record_batch(
                    {"digest": batch["digest"][rows], "n_tokens": counts}
                )

    return texts.mapInArrow(count_partition_tokens, _CACHE_SCHEMA)


def _json_counter(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_batch_tokens(texts: pa.Array) -> list[int]:
        return [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in texts.to_pylist()
        ]

    return count_batch_tokens


def _piece_counter(content: bytes) -> TokenCounter:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode_and_count(texts: list[str]) -> list[int]:
        return [len(ids) for ids in model.encode(texts, num_threads=1)]

    if not _encodes_word_by_word(model):
        return lambda texts: encode_and_count(texts.to_pylist())

    def count_segment_tokens(segments: pa.Array) -> pa.Array:
        # Strip each segment's leading space. The model adds it back unless the remainder is empty.
        stripped = pc.utf8_slice_codeunits(segments, 1).to_pylist()
        return pa.array(
            [n_tokens or 1 for n_tokens in encode_and_count(stripped)], pa.int64()
        )

    cache = SegmentMemo(pa.int64())

    def count_batch_tokens(texts: pa.Array) -> np.ndarray:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        segments, offsets = split_segments(prefixed)
        return np.diff(
            lengths_to_offsets(cache(segments, count_segment_tokens).to_numpy())[
                offsets
            ]
        )

    return count_batch_tokens


def _encodes_word_by_word(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether normalization only adds a leading space and no piece crosses a word's end."""
    probe = " A  \N{LATIN SMALL LIGATURE FI}\t\N{NO-BREAK SPACE}e\N{COMBINING ACUTE ACCENT} "
    pieces = model.id_to_piece(list(range(len(model))))
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARKER)
    crosses_word_boundary = any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    )
    return preserves_text and _SPACE_MARKER in pieces and not crosses_word_boundary
