"""Secret detection and redaction tests. All keys and passwords are fake and grant no access."""

import re
from hashlib import sha256
from random import Random

import pytest

from ordermart.llm.queries import secret_scan
from ordermart.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    find_random_tokens,
    infer_encoding,
)
from ordermart.llm.secrets import find_secrets, redact_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

FAKE_KEY = "".join(Random(1).choices("".join(ENCODINGS["base62"]), k=40))
NON_SECRETS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/defaults",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "how-to-bake-sourdough-bread-in-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Ab1" * 20,
    "-" * 40,
]
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_match_brute_force_reference(spark, tmp_path):
    rng = Random(4)
    fragments = [
        *'token API_KEY ſecret = " AKIA 0A1B2C3 deadbeef \U0001f511'.split(),
        ": ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        f"{generate_text(200_000)} passwd='{'a1' * 8}'",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        collect_sorted_by_id(secret_scan(spark, str(tmp_path))), texts, strict=True
    ):
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind, *_ in RULES
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex)[^,]+", row.spans) == serialized_spans


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(
    spark, tmp_path
):
    texts = [f"é Token = '{'0a' * 8}'", "password = elevenchars"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    detected, too_short = collect_sorted_by_id(secret_scan(spark, str(tmp_path)))
    assert (detected.spans, too_short.spans) == ("assign:2:27,hex:11:27", "")
    assert detected.base_sha256 == sha256(b"assign:2:27,hex:11:27").hexdigest()


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_detects_random_tokens_in_every_encoding(encoding):
    rng = Random(5)
    alphabet = "".join(ENCODINGS[encoding])
    assert infer_encoding(alphabet) == encoding
    tokens = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    assert sum(
        bool(find_random_tokens([token], 0.05)) for token in tokens
    ) >= 0.95 * len(tokens)


def test_non_secret_tokens_are_not_flagged():
    assert [token for token in NON_SECRETS if find_random_tokens([token], 0.05)] == []
    assert find_random_tokens([*NON_SECRETS, FAKE_KEY], 0.05) == [len(NON_SECRETS)]


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("00a0aa00" * 6, "symbol uniformity"),
        ("3141592653589793238462643383279502884197", "class uniformity"),
        ("0f7a3c9b1e5d8a2f6c4b" * 2, "runs"),
        ("0123456789abcdef" * 3, "serial correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    assert run_randomness_tests(token, "hex")[test] < 0.001


def test_detection_requires_longer_tokens_among_many_candidates():
    assert find_random_tokens([FAKE_KEY[:22]], 0.05) == [0]
    long_key = "".join(Random(6).choices("".join(ENCODINGS["base62"]), k=80))
    assert find_random_tokens([FAKE_KEY[:22], long_key, *NON_SECRETS * 20], 0.05) == [1]


def test_spans_use_code_point_offsets_and_cover_duplicate_rows(spark):
    docs_df = documents(
        spark, [f"\U0001f511 {FAKE_KEY}."] * 2 + [f"token={FAKE_KEY}"], ids=[1, 1, None]
    )
    spans = [
        list(map(tuple, row.spans))
        for row in collect_sorted_by_id(find_secrets(docs_df))
    ]
    assert spans == [[("assign", 6, 46)], [("random", 2, 42)], [("random", 2, 42)]]


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_spans_fully_cover_keys_embedded_in_paths(spark, encoding):
    rng = Random(7)
    alphabet = "".join(ENCODINGS[encoding])
    paths = [
        "example.com/reset-password/",
        f"{NON_SECRETS[3]}/",
        "nightly_backup_archive-",
    ] * 100
    texts = [f"{path}{''.join(rng.choices(alphabet, k=40))}/confirm" for path in paths]
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts)))
    covered = [
        any(
            span.start <= len(path) and len(path) + 40 <= span.end for span in row.spans
        )
        for path, row in zip(paths, rows, strict=True)
    ]
    assert sum(covered) >= 0.95 * len(texts)


def test_redacts_key_and_preserves_surrounding_path(spark):
    texts = [f"é example.com/reset-password/{FAKE_KEY}/confirm", "/".join(NON_SECRETS)]
    redacted = [
        row.text
        for row in collect_sorted_by_id(redact_secrets(documents(spark, texts)))
    ]
    assert redacted == [texts[0].replace(FAKE_KEY, "<SECRET>"), texts[1]]


def test_redaction_changes_only_secrets(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, f'é token = "x{"0a" * 10}.y" and {FAKE_KEY}']
    )
    redacted_df = redact_secrets(docs_df)
    assert collect_sorted_by_id(redacted_df)[:-1] == collect_sorted_by_id(docs_df)[:-1]
    assert (
        collect_sorted_by_id(redacted_df)[-1].text
        == 'é token = "<SECRET>" and <SECRET>'
    )
    assert not any(row.spans for row in find_secrets(redacted_df).collect())
