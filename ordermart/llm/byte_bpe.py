"""Executor-side byte-level BPE tokenizer: encoding, decoding and merging token sequences."""

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from ordermart.llm.arrays import (
    unflatten_lists,
    lengths_to_offsets,
    unflatten_strings,
    flatten_strings,
    flatten_lists,
    slice_by_size,
)
from ordermart.llm.segments import SegmentMemo, split_segments

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a vocabulary file; the rest map to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

# tiktoken backtracks, so longer segments fall back to `tokenizers`, which has no such limit.
_MAX_FAST_SEGMENT_LENGTH = 1000

# Registered as a special token in tiktoken, so no other token can span it.
_SEPARATOR = "\0"

# Enough for common words. A larger cache uses far more memory with no further speedup.
_CACHE_BYTES = 2 * 2**20

# Decoding uses about 30 bytes per token, so limit the number of tokens per batch.
_BATCH_TOKENS = 2**19

# Splitting a text affects the pre-tokenization of at most this many adjacent characters.
_PATTERN_LOOKAHEAD = 4


class ByteBpe:
    """Byte-level BPE tokenizer that matches `tokenizers` output for any file `read` accepts."""

    def __init__(
        self, definition: str, tokens: list[bytes], special_tokens: dict[str, int]
    ) -> None:
        self._definition = definition
        self._tokens = tokens
        self._specials = special_tokens
        self._margin = _PATTERN_LOOKAHEAD + max(
            (len(token.encode()) for token in special_tokens), default=0
        )

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Load a `.json` tokenizer, rejecting any that alters text or needs more than merges."""
        definition = Path(path).read_text("utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE that leaves texts as they are"
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = config["model"]["vocab"] | special_tokens
        extra_code_points = count(256)
        byte_decoder = {
            b if b in _PRINTABLE_BYTES else next(extra_code_points): b
            for b in range(256)
        }
        tokens = [b""] * (max(vocab.values()) + 1)
        for token_text, token_id in vocab.items():
            token_bytes = (
                token_text.encode()
                if token_text in special_tokens
                else bytes(map(byte_decoder.get, map(ord, token_text)))
            )
            tokens[token_id] = token_bytes
        return cls(definition, tokens, special_tokens)

    def __reduce__(self) -> tuple:
        return type(self), (self._definition, self._tokens, self._specials)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        segments, segment_offsets = split_segments(texts)
        ids, id_offsets = flatten_lists(self._memo(segments, self._encode_each))
        return unflatten_lists(ids, id_offsets[segment_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list to text. Unknown IDs are skipped and invalid UTF-8 becomes U+FFFD."""
        lengths = np.diff(flatten_lists(id_lists)[1])
        texts = [
            self._decode_at_once(id_lists[row_slice])
            for row_slice in slice_by_size(lengths, _BATCH_TOKENS)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Recursively merge the token IDs of consecutive chunks into those of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a growing window around the split point until both of its ends are unchanged.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is. Once the
        window matches each side over more tokens than a split can affect, every pair comes from
        a valid encoding.
        """
        ids = np.concatenate([left, right])
        margin = self._margin
        radius = 4 * margin
        while True:
            start = self._character_start(ids, max(len(left) - radius, 0))
            stop = self._character_start(ids, min(len(left) + radius, len(ids)))
            old_ids = ids[start:stop].tolist()
            new_ids = self._encode_one(
                b"".join(self._tokens[token_id] for token_id in old_ids).decode()
            )
            left_matches = start == 0 or new_ids[: 2 * margin] == old_ids[: 2 * margin]
            right_matches = (
                stop == len(ids) or new_ids[-2 * margin :] == old_ids[-2 * margin :]
            )
            if left_matches and right_matches:
                return np.concatenate(
                    [ids[:start], np.array(new_ids, ids.dtype), ids[stop:]]
                )
            radius *= 2

    def _character_start(self, ids: np.ndarray, position: int) -> int:
        """Move `position` back until its token starts on a UTF-8 character boundary."""
        while 0 < position < len(ids) and self._tokens[ids[position]][0] & 0xC0 == 0x80:
            position -= 1
        return position

    def _decode_at_once(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        token_ids = ids.fill_null(-1).to_numpy()
        data, token_offsets = flatten_strings(
            self._table.take(token_ids.clip(-1, len(self._tokens)) + 1)
        )
        byte_strings = (
            unflatten_strings(data, token_offsets[offsets])
            .view(pa.large_binary())
            .to_pylist()
        )
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        needs_fallback = pc.greater(
            pc.binary_length(segments), _MAX_FAST_SEGMENT_LENGTH
        )
        for reserved_token in (_SEPARATOR, *self._specials):
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(segments, reserved_token)
            )
        fast_ids = self._encode_quickly(segments.filter(pc.invert(needs_fallback)))
        fallback_ids = pa.array(
            map(self._encode_one, segments.filter(needs_fallback).to_pylist()),
            fast_ids.type,
        )
        restore_indices = pc.rank(needs_fallback, tiebreaker="first").to_numpy() - 1
        return pa.concat_arrays([fast_ids, fallback_ids]).take(restore_indices)

    def _encode_quickly(self, segments: pa.Array) -> pa.Array:
        """Encode separator-terminated segments in one call and split the IDs at the separators."""
        joined_text = _SEPARATOR.join([*segments.to_numpy(zero_copy_only=False), ""])
        ids = self._quick.encode_to_numpy(joined_text, allowed_special="all").view(
            np.int32
        )
        separator_indices = np.flatnonzero(ids == len(self._tokens))
        return unflatten_lists(
            np.delete(ids, separator_indices),
            lengths_to_offsets(np.diff(separator_indices, prepend=-1) - 1),
        )

    def _encode_one(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    @cached_property
    def _memo(self) -> SegmentMemo:
        return SegmentMemo(pa.list_(pa.int32()), _CACHE_BYTES)

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        """A tiktoken encoder with the same merges, ranked by token ID; 5x as fast on words."""
        special_ids = set(self._specials.values())
        ranks = {
            token: token_id
            for token_id, token in enumerate(self._tokens)
            if token and token_id not in special_ids
        }
        special_tokens = {_SEPARATOR: len(self._tokens)}
        return tiktoken.Encoding(
            "quick",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _table(self) -> pa.Array:
        """ID-to-bytes lookup table, with an empty entry at each end for out-of-range IDs."""
        return pa.array([b"", *self._tokens, b""], pa.large_binary())


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
        and merged_ids == sorted(set(merged_ids))
    )
