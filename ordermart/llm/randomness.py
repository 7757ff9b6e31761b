"""Statistical tests that distinguish randomly generated tokens from words, names and paths.

A token's encoding is inferred as the smallest common alphabet that contains its symbols. Four tests
check whether the symbols could be independent, uniform draws from that alphabet, and Fisher's
method combines their p-values. The combined statistic stays small for random tokens of any length,
but grows with each character of natural text. A token is flagged as random if natural text of the
same length would be very unlikely to produce such a low statistic.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from math import erfc, log, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes of each encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}

# Increase in Fisher's statistic per character of a camel-case name. Words and paths add twice this.
SURPRISE_PER_CHARACTER = 1.0

# The fraction of truly random tokens that the combined test rejects.
TEST_SIGNIFICANCE_LEVEL = 0.001

# Degrees of freedom of Fisher's statistic for four tests.
_DEGREES_OF_FREEDOM = 8


def infer_encoding(token: str) -> str | None:
    """Return the name of the smallest encoding containing all of the token's symbols, or None."""
    symbols = set(token)
    matches = (
        name for name, classes in ENCODINGS.items() if symbols <= set("".join(classes))
    )
    return next(matches, None)


def run_randomness_tests(token: str, encoding: str) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis that the token is random."""
    classes = ENCODINGS[encoding]
    alphabet = "".join(classes)
    symbol_to_class = {
        symbol: i for i, symbols in enumerate(classes) for symbol in symbols
    }
    values = [alphabet.index(symbol) for symbol in token]
    class_ids = [symbol_to_class[symbol] for symbol in token]
    class_probs = [len(symbols) / len(alphabet) for symbols in classes]
    return {
        "symbol uniformity": _uniformity_p_value(
            values, [1 / len(alphabet)] * len(alphabet)
        ),
        # The per-symbol test has low power on short tokens, but class counts are large enough.
        "class uniformity": _uniformity_p_value(class_ids, class_probs),
        "runs": _runs_p_value(class_ids, class_probs),
        "serial correlation": _serial_correlation_p_value(values, len(alphabet)),
    }


def natural_text_p_value(token: str) -> float:
    """Return the p-value under the null hypothesis of natural text, or 1 if clearly not random."""
    encoding = infer_encoding(token)
    if encoding is None:
        return 1.0
    statistic = sum(
        -2 * log(max(p, 1e-300)) for p in run_randomness_tests(token, encoding).values()
    )
    if _chi_squared_tail(statistic, _DEGREES_OF_FREEDOM) < TEST_SIGNIFICANCE_LEVEL:
        return 1.0
    # The square root of a non-central chi-squared variable is approximately normal with variance 1.
    expected = _DEGREES_OF_FREEDOM - 1 + SURPRISE_PER_CHARACTER * len(token)
    return _normal_tail(sqrt(expected) - sqrt(statistic))


def find_random_tokens(tokens: Sequence[str], false_discovery_rate: float) -> list[int]:
    """Return the indices of the tokens classified as random.

    Uses the Benjamini-Hochberg procedure weighted by token length, so many short words consume
    little of the error budget available to a long key.
    """
    total_length = sum(map(len, tokens))
    ranked = sorted(
        (natural_text_p_value(token) / len(token), i) for i, token in enumerate(tokens)
    )
    while ranked and ranked[-1][0] > len(ranked) * false_discovery_rate / total_length:
        ranked.pop()
    return sorted(index for _, index in ranked)


def _uniformity_p_value(values: list[int], probs: list[float]) -> float:
    length = len(values)
    squares = sum(
        count**2 / (length * probs[value]) for value, count in Counter(values).items()
    )
    return _chi_squared_tail(max(squares - length, 0), len(probs) - 1)


def _runs_p_value(class_ids: list[int], class_probs: list[float]) -> float:
    num_pairs = len(class_ids) - 1
    p_pair, p_triple = (sum(prob**power for prob in class_probs) for power in (2, 3))
    variance = num_pairs * p_pair * (1 - p_pair) + 2 * (num_pairs - 1) * (
        p_triple - p_pair**2
    )
    transitions = sum(first != second for first, second in pairwise(class_ids))
    return 2 * _normal_tail(
        abs(transitions - num_pairs * (1 - p_pair)) / sqrt(variance)
    )


def _serial_correlation_p_value(values: list[int], alphabet_size: int) -> float:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    products = sum(
        (first - mean) * (second - mean) for first, second in pairwise(values)
    )
    return 2 * _normal_tail(abs(products) / (variance * sqrt(len(values) - 1)))


def _normal_tail(z_score: float) -> float:
    return erfc(z_score / sqrt(2)) / 2


def _chi_squared_tail(statistic: float, dof: int) -> float:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail(((statistic / dof) ** (1 / 3) - 1 + variance) / sqrt(variance))
