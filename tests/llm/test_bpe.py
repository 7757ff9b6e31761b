"""Tests that BPE matches the tokenizers library regardless of how a text is chunked."""

from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm.bpe import decode_ids, encode_documents
from ordermart.llm.byte_bpe import ByteBpe
from ordermart.llm.queries import ENCODING_TOKENIZER, bpe_round_trip
from ordermart.llm.segments import SegmentMemo, tokenizer_path
from tests.helpers import assert_same_rows, get_physical_plan, read_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

ALPHABETS = [
    [*"  \n\t\u2003\x1c\x85'sé漢\U0001f6007!", "ll", "the"],
    ["<|endoftext|>", "<|", "endoftext", "|>", " "],
    list("etaoin"),
    [*"ab \n", "\0"],
    ["a"] * 300 + ["b"],
    ["="] * 500 + ["-"],
    [" ", "\n"],
    list("0123456789"),
    list("漢字かな"),
]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.read(tokenizer_path(ENCODING_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path(ENCODING_TOKENIZER)))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_ids_match_reference_tokenizer(bpe, library):
    rng = Random(9)
    texts = [
        "".join(rng.choices(alphabet, k=n % 30))
        for alphabet in ALPHABETS
        for n in range(300)
    ]
    texts += [
        f"a{chr(n)}'s {chr(n)} "
        for n in range(0, 0x32000, 37)
        if not 0xD800 <= n < 0xE000
    ]
    texts += [library.decode([token_id]) for token_id in range(0, 50_256, 7)]
    assert bpe.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_concatenated_chunks_match_full_text_encoding(bpe, library, alphabet):
    rng = Random(10)
    for _ in range(15):
        text = "".join(rng.choices(alphabet, k=3000))
        offsets = [0, *sorted(rng.sample(range(len(text)), 8)), len(text)]
        encoded_chunks = [
            np.array(reference_token_ids(library, text[a:b]), np.int32)
            for a, b in pairwise(offsets)
        ]
        assert bpe.concatenate(encoded_chunks).tolist() == reference_token_ids(
            library, text
        )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(bpe, library):
    rng = Random(11)
    id_lists = [
        rng.choices([*range(300), 50_256, 50_257, 99_999], k=n % 12) for n in range(500)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert bpe.decode(pa.array([*id_lists, None, [None, -5]])).to_pylist() == [
        *expected,
        "",
        "",
    ]


def test_round_trips_edge_case_long_and_duplicate_rows(spark, bpe, library):
    unspaced_texts = ["a" * 100_001, generate_text(5000, 2, "cc").replace(" ", "")]
    long_texts = [
        generate_text(9000),
        generate_text(9000),
        generate_text(9000, 1),
        *unspaced_texts,
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts]
    ids = [*range(10), 10, 10, 10, 11, None]
    encoded_df = encode_documents(
        documents(spark, texts, ids=ids), bpe, leaf_length=3000
    )
    expected = [
        (doc_id, reference_token_ids(library, text), text or "")
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert_same_rows(
        encoded_df.withColumn("text", decode_ids(F.col("ids"), bpe)), expected
    )


@pytest.mark.parametrize(
    "texts", [[], [""], ["\0"], ["x" * 2000, "plain words", "<|endoftext|>"]]
)
def test_encodes_fully_cached_and_edge_case_batches(bpe, library, texts):
    expected = [reference_token_ids(library, text) for text in texts]
    for _ in range(2):
        assert bpe.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_cache_keeps_leading_segments_when_first_batch_exceeds_capacity():
    cache_misses = []

    def compute_lengths(segments):
        cache_misses.append(segments.to_pylist())
        return pc.binary_length(segments)

    cache = SegmentMemo(pa.int64(), capacity=20)
    segments = pa.array(["a", "bb", "a", "ccc"], pa.large_string())
    assert [cache(segments, compute_lengths).to_pylist() for _ in range(2)] == [
        [1, 2, 1, 3]
    ] * 2
    assert cache_misses == [["a", "bb", "ccc"], ["ccc"]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.read(tokenizer_path("word_bpe_49k.json"))


def test_corpus_digests_match_reference(spark, sample_dir, library):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = np.array(reference_token_ids(library, row["text"]), "<u4")
        digests = (
            sha256(ids).hexdigest(),
            sha256((row["text"] or "").encode()).hexdigest(),
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, sample_dir), expected)


def test_encode_and_digest_udfs_are_chained_in_one_worker(spark, sample_dir, capsys):
    assert "summary(encode(" in get_physical_plan(
        bpe_round_trip(spark, sample_dir), capsys
    )
