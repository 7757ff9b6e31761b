"""Test token counts against the tokenizer libraries, and cache hit and miss handling."""

from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm.queries import token_counts
from ordermart.llm.segments import SegmentMemo, tokenizer_path
from ordermart.llm.token_counts import TokenizerFile, count_tokens
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [*"  \n\t▁\xa0éр漢7.", "  ", "the", "ing", "<s>", "<|endoftext|>"]


def reference_token_counts(file_name, texts):
    path = str(tokenizer_path(file_name))
    if file_name == SENTENCEPIECE_MODEL:
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


@pytest.mark.parametrize(
    "file_name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_tokenizer_library(file_name):
    rng = Random(8)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(TEXT_FRAGMENTS, k=n % 25)) for n in range(2000)),
    ]
    counter = TokenizerFile.read(tokenizer_path(file_name)).counter()
    assert list(counter(pa.array(texts))) == reference_token_counts(file_name, texts)


def test_segment_cache_returns_correct_results_when_full():
    cache = SegmentMemo(pa.int64(), capacity=40)
    for texts in (["a", "bb", "a"], ["ccc" * 20, "bb"], [], ["dddd", "a", "ccc" * 20]):
        lengths = cache(pa.array(texts, pa.large_string()), pc.binary_length)
        assert lengths.to_pylist() == list(map(len, texts))


def test_token_counts_handle_edge_case_long_and_duplicate_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(50_000), "one"]
    ids = [None, *range(1, 11), 3]
    documents(spark, texts, ids=ids).write.parquet(f"{tmp_path}/documents.parquet")
    coalesced_texts = [text or "" for text in texts]
    reference_rows = zip(
        ids,
        coalesced_texts,
        reference_token_counts(SENTENCEPIECE_MODEL, coalesced_texts),
        strict=True,
    )
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 4096)
        for doc_id, text, n_tokens in reference_rows
    ]
    assert_same_rows(token_counts(spark, str(tmp_path)), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_appended_rows(texts, file_name=SENTENCEPIECE_MODEL):
        existing_files = set(tmp_path.glob("*/*.parquet"))
        tokenizer = TokenizerFile.read(tokenizer_path(file_name))
        counts_df = count_tokens(documents(spark, texts), tokenizer, str(tmp_path))
        assert_same_rows(
            counts_df.drop("n_bytes"),
            enumerate(reference_token_counts(file_name, texts)),
        )
        new_files = set(tmp_path.glob("*/*.parquet")) - existing_files
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    assert count_appended_rows(["a b", "a b", "12345"]) == 2
    assert count_appended_rows(["12345", "new", "new"]) == 1
    assert count_appended_rows(["new", "a b"]) == 0
    assert count_appended_rows(["12345"], "byte_bpe_50k.json") == 1
