"""Segment-level caching, so that each distinct word is tokenized once per task.

In common BPE tokenizers, a token never spans a word and the following space. Texts can be split at
those boundaries without changing their tokenization, and most resulting segments are cache hits.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm.arrays import unflatten_strings, flatten_strings

# Texts are tokenized in batches of this many bytes.
BATCH_BYTES = 4 * 2**20

# Per-string overhead of an Arrow array's offset buffer.
_OFFSET_BYTES = 8

# Characters tokenizers treat as whitespace: Unicode whitespace and the SentencePiece space marker.
_WHITE_SPACE = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{LOWER ONE EIGHTH BLOCK}",
]
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _WHITE_SPACE]
)


def tokenizer_path(file_name: str, directory: str | None = None) -> Path:
    """Return the path to a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], file_name)


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space known to follow a word; return the segments and per-text offsets."""
    data, text_offsets = flatten_strings(texts)
    space_positions = np.flatnonzero(data[1:] == ord(" ")) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~_MAY_END_WHITE_SPACE[data[space_positions - 1]]]] = (
        True
    )
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return unflatten_strings(data, segment_offsets), np.searchsorted(
        segment_offsets, text_offsets
    )


class SegmentMemo:
    """Cache one value of Arrow type `kind` per segment, up to `capacity` bytes of segments.

    There is no eviction: the earliest segments are retained, and these will include the common ones.
    """

    def __init__(self, kind: pa.DataType, capacity: int = 16 * 2**20) -> None:
        self._capacity = capacity
        self._known = pa.array([], pa.large_string())
        self._answers = pa.array([], kind)

    def __call__(
        self, segments: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each segment, passing only cache misses to `encode`."""
        n_cached = len(self._known)
        # Dictionary encoding preserves first-seen order, so cached segments keep their indices.
        dict_array = pa.concat_arrays([self._known, segments]).dictionary_encode()
        values = pa.concat_arrays(
            [self._answers, encode(dict_array.dictionary[n_cached:])]
        )
        sizes = pc.binary_length(dict_array.dictionary).to_numpy() + _OFFSET_BYTES
        n_retained = np.searchsorted(sizes.cumsum(), self._capacity, side="right")
        self._known, self._answers = (
            dict_array.dictionary[:n_retained],
            values[:n_retained],
        )
        return values.take(dict_array.indices[n_cached:])
