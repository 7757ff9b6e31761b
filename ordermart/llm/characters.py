"""Vectorized character n-gram hashing, using a window size independent of text length."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

from ordermart.llm.arrays import lengths_to_offsets

# Characters per window, small enough for the arrays to fit in the CPU cache.
WINDOW_SIZE = 2**16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class CharacterStream:
    """Concatenated texts, each prefixed with `separator`. `borders` holds their offsets."""

    def __init__(self, texts: Sequence[str], separator: str = " ") -> None:
        self.borders = lengths_to_offsets(
            np.array([len(separator) + len(text) for text in texts])
        )
        self._characters = separator.join(["", *texts])
        self._filler = separator[0]

    def windows(
        self, lookahead: int, size: int = WINDOW_SIZE
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window's start offset and code points, plus `lookahead` extra characters."""
        for start in range(0, len(self._characters), size):
            length = min(size, len(self._characters) - start) + lookahead
            window = self._characters[start : start + length].ljust(
                length, self._filler
            )
            yield start, np.frombuffer(window.encode("utf-32-le"), np.uint32)

    def subwords(
        self, lengths: range, bits: int, categories: str
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield each window's start offset and, for each length, the n-gram hash at every position.

        Words are lowercased runs of characters in the Unicode `categories`. An n-gram may start
        or end with a word boundary; n-grams that cross a boundary hash to 0.
        """
        for start, code_points in self.windows(lookahead=lengths[-1]):
            char_codes = _map_word_characters(code_points, categories)
            size = len(char_codes) - lengths[-1]
            is_word_char = char_codes > 0
            hash_state = np.ones(size, np.uint32)
            is_valid_ngram = is_word_char[:size]
            hashes = []
            for length in range(1, lengths[-1] + 1):
                hash_state = (
                    hash_state + char_codes[length - 1 :][:size]
                ) * _HASH_MULTIPLIER
                if length == 2:
                    is_valid_ngram = is_valid_ngram | is_word_char[1:][:size]
                elif length > 2:
                    is_valid_ngram = is_valid_ngram & is_word_char[length - 2 :][:size]
                if length in lengths:
                    hashes.append((hash_state >> np.uint32(32 - bits)) * is_valid_ngram)
            yield start, hashes


def accumulate_run_totals(
    totals: np.ndarray, offsets: np.ndarray, start: int, values: np.ndarray
) -> None:
    """Add a window's values to the per-run totals in place. Runs must be non-empty."""
    start_run = np.searchsorted(offsets, start, side="right") - 1
    stop_run = np.searchsorted(offsets, start + len(values))
    local_offsets = np.maximum(offsets[start_run:stop_run] - start, 0)
    totals[start_run:stop_run] += np.add.reduceat(
        values, local_offsets, dtype=totals.dtype
    )


def _map_word_characters(code_points: np.ndarray, categories: str) -> np.ndarray:
    indices = code_points.astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(indices))
    lookup_table = np.zeros(unique_code_points[-1] + 1, np.uint32)
    lookup_table[unique_code_points] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
        for character in map(chr, unique_code_points.tolist())
    ]
    return lookup_table.take(indices)
