"""Detect and redact credentials in text.

Three regex patterns match known secret formats. Any other long token is flagged if it passes the
tests in `randomness`, with the false discovery rate controlled per document. Each document's result
is therefore independent of the others, and scanning needs no shuffle. A token that is not random
as a whole, such as a path, is split on its separators and its parts are tested as well.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.corpus import sanitized_text
from ordermart.llm.randomness import find_random_tokens

# Secret kind -> (regex whose capture group is the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"

# The randomness tests cannot distinguish shorter tokens from ordinary words.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"

# A key embedded in a longer token is alphanumeric, base64 or base64url.
_PLAIN_PART = re.compile(r"[A-Za-z0-9]{20,}")
_JOINED_PARTS = re.compile(r"[A-Za-z0-9+/]{20,}"), re.compile(r"[A-Za-z0-9_-]{20,}")

# A word between separators almost always belongs to the surrounding path rather than the key.
_PATH_WORD = re.compile(
    r"[+/_-]?(?<![A-Za-z0-9])[A-Za-z][a-z]{3,}(?![A-Za-z0-9])[+/_-]?"
)

FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "<SECRET>"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The location of a secret as zero-based code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each row's full `text` and return its `doc_id` and the `spans` of any secrets.

    Spans are sorted by start offset, with ties in `SECRET_PATTERNS` order and random tokens last.
    Spans of different kinds may overlap, but a random token inside a pattern match is dropped.
    Null and empty texts have no spans. Duplicate rows are preserved.

    An assignment's span covers only its value, or starts at its keyword if `whole_matches` is set.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan(texts, false_discovery_rate, whole_matches)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return documents.select("doc_id", find_spans(sanitized_text()).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, merging overlapping spans.

    All rows, columns and other characters are preserved. Null text stays null.
    """

    # Most texts contain no secrets, so only the redacted ones are sent back to the JVM.
    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, spans in _scan(texts, false_discovery_rate).items():
            redacted[row] = _redact_spans(texts[row].as_py(), spans, placeholder)
        return pa.array(redacted, texts.type)

    text = F.make_valid_utf8("text")
    return documents.withColumn("text", F.coalesce(redact_or_null(text), text))


def _scan(
    texts: pa.Array, false_discovery_rate: float, whole_matches: bool = False
) -> dict[int, list[Span]]:
    """Return secret spans keyed by row index, omitting rows that have none."""
    spans_by_row = defaultdict(list)
    group = 0 if whole_matches else 1
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for row, matches in _iter_matches(texts, pattern):
            spans_by_row[row] += [
                Span(kind, *m.span(group)) for m in matches if len(m[1]) >= min_length
            ]
    for row, matches in _iter_matches(texts, CANDIDATE_PATTERN):
        spans_by_row[row] += _find_random_spans(matches, false_discovery_rate)
    return {
        row: list(_sort_and_deduplicate_spans(spans))
        for row, spans in spans_by_row.items()
        if spans
    }


def _find_random_spans(
    tokens: list[re.Match], false_discovery_rate: float
) -> list[Span]:
    """Return merged spans for one text's random tokens and the random parts of its other tokens."""
    text = tokens[0].string

    def filter_random(ranges: list[tuple[int, int]]) -> set[tuple[int, int]]:
        indices = find_random_tokens(
            [text[start:end] for start, end in ranges], false_discovery_rate
        )
        return {ranges[index] for index in indices}

    token_ranges = [token.span() for token in tokens]
    random_ranges = filter_random(token_ranges)
    refined_ranges = []
    for bounds in token_ranges:
        refined_ranges += (
            [bounds]
            if bounds in random_ranges
            else _find_candidate_parts(text, *bounds) or [bounds]
        )
    if refined_ranges != token_ranges:
        random_ranges |= filter_random(refined_ranges)

    spans = []
    for start, end in sorted(random_ranges):
        if spans and start < spans[-1].end:
            spans[-1] = spans[-1]._replace(end=max(end, spans[-1].end))
        else:
            spans.append(Span(RANDOM_KIND, start, end))
    return spans


def _find_candidate_parts(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of each delimited part of a token that could be a key."""
    token = text[start:end]
    masked_token = _PATH_WORD.sub(lambda match: " " * len(match[0]), token)
    parts = [*_PLAIN_PART.finditer(token)]
    parts += [
        part for pattern in _JOINED_PARTS for part in pattern.finditer(masked_token)
    ]
    return sorted({(start + part.start(), start + part.end()) for part in parts})


def _iter_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, list[re.Match]]]:
    """Yield (row index, matches) per matching row, prefiltering with Arrow's much faster regex."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, list(re.finditer(pattern, texts[row].as_py(), re.ASCII))


def _sort_and_deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != RANDOM_KIND or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    unredacted_parts, position = [], 0
    for span in spans:
        if span.start >= position:
            unredacted_parts.append(text[position : span.start])
        position = max(position, span.end)
    return placeholder.join([*unredacted_parts, text[position:]])
