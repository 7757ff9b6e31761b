"""Build word shingles and count how many are unique to each document.

Most shingles in a corpus are unique, and one row per shingle would shuffle several times the corpus
size, so they are packed as four-byte fingerprints instead. Two occurrences prove that a shingle is
shared, so each batch emits at most two, regardless of how many of its documents contain it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ordermart.llm.arrays import (
    unflatten_lists,
    lengths_to_offsets,
    flatten_lists,
    offsets_to_parent_indices,
    slice_by_size,
    find_run_offsets,
    slice_texts_by_bytes,
)

# Approximate maximum bytes of source text per fingerprint bucket.
BUCKET_BYTES = 16 * 2**20

# A shingle's sort key stores its row index in the low bits, which caps the rows per batch.
_ROW_BITS = 16
_BATCH_BYTES = 4 * 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_FINGERPRINT_SCHEMA = "bucket long, ids array<long>, sent array<int>, sizes array<int>, fingerprints binary"
_PARTIAL_COUNTS_SCHEMA = (
    "lot long, ids array<long>, sizes array<int>, unique array<int>"
)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one but fewer
    than `width` words produces a single shingle.
    """
    tokens, token_offsets = flatten_lists(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    dict_array = tokens.dictionary_encode()
    vocabulary = dict_array.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[token_offsets]

    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(
        hashes[dict_array.indices.to_numpy()[is_word]], np.repeat(offsets[1:], width), 0
    )
    shingles = np.zeros(max(len(padded) - width, 0), np.uint64)
    for position in range(width):
        shingles += padded[position:][: len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)

    starts = offsets[:-1] + width * np.arange(len(texts))
    word_counts = np.diff(offsets)
    ends = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    signed_shingles = shingles.view(np.int64)
    sorted_shingles = (
        np.sort(signed_shingles[start:end])
        for start, end in zip(starts, ends, strict=True)
    )
    return [
        doc_shingles[find_run_offsets(doc_shingles)[:-1]]
        for doc_shingles in sorted_shingles
    ]


def shingle_set(text: Column, width: int) -> Column:
    """Apply `build_shingle_sets` to a non-null text column."""

    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        slices = slice_texts_by_bytes(texts, _BATCH_BYTES)
        shingle_sets = [
            shingles
            for rows in slices
            for shingles in build_shingle_sets(texts[rows], width)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    return compute_shingles(text)


def count_shingles(
    texts: DataFrame, width: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return `n_shingles` per `doc_id` and a lower bound on how many are `unique` to its `text`.

    Fingerprint collisions can make `unique` slightly too low, but never too high. For a duplicated
    ID, `unique` is 0 and `n_shingles` is the maximum across its rows.
    """
    (total_bytes,) = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    bucket_bits = (total_bytes // bucket_bytes).bit_length() + 1

    def pack_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + (
                _BATCH_BYTES >> _ROW_BITS
            )
            for rows in slice_by_size(sizes, _BATCH_BYTES):
                shingle_sets = build_shingle_sets(batch["text"][rows], width)
                yield from _bucket_fingerprints(
                    batch["doc_id"][rows].to_numpy(), shingle_sets, bucket_bits
                )

    def compute_partial_counts(bucket: pa.Table) -> pa.Table:
        return _partition_by_document(
            _count_unique_in_bucket(bucket), lot_bits=max(bucket_bits - 2, 1)
        )

    partial_counts = (
        texts.mapInArrow(pack_fingerprints, _FINGERPRINT_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(compute_partial_counts, _PARTIAL_COUNTS_SCHEMA)
    )
    return partial_counts.groupBy("lot").applyInArrow(
        _sum_document_counts, "doc_id long, n_shingles long, unique long"
    )


def _bucket_fingerprints(
    doc_ids: np.ndarray, shingle_sets: list[np.ndarray], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed fingerprints per bucket, then a row of per-document totals.

    The totals are each document's shingle count (`sizes`) and emitted fingerprint count (`sent`).
    """
    sizes = np.array([len(doc_shingles) for doc_shingles in shingle_sets], np.int32)
    shingles = np.concatenate(shingle_sets).view(np.uint64)
    rows = offsets_to_parent_indices(lengths_to_offsets(sizes))
    keys = np.sort(shingles >> _ROW_BITS << _ROW_BITS | rows.view(np.uint64))
    is_third_or_later = (keys[2:] ^ keys[:-2]) >> _ROW_BITS == 0
    keys = np.concatenate([keys[:2], keys[2:][~is_third_or_later]])
    buckets = (keys >> 64 - bucket_bits).view(np.int64)
    rows = keys.astype(np.uint16)

    # Sort by row within each bucket so that each document is listed only once per bucket.
    row_order = np.argsort(rows, kind="stable")
    downcast_buckets = buckets[row_order].astype(np.min_scalar_type(2**bucket_bits))
    sort_order = row_order[np.argsort(downcast_buckets, kind="stable")]
    rows = rows[sort_order]
    fingerprints = (keys[sort_order] >> _ROW_BITS).astype(np.uint32)
    run_offsets = find_run_offsets(buckets << _ROW_BITS | rows)
    bucket_offsets = find_run_offsets(buckets)
    bucket_run_offsets = np.searchsorted(run_offsets, bucket_offsets)
    buffers = [
        None,
        pa.py_buffer((bucket_offsets * 4).astype(np.int32)),
        pa.py_buffer(fingerprints),
    ]
    yield pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]],
            "ids": unflatten_lists(doc_ids[rows[run_offsets[:-1]]], bucket_run_offsets),
            "sent": unflatten_lists(
                np.diff(run_offsets).astype(np.int32), bucket_run_offsets
            ),
            "sizes": pa.nulls(len(bucket_offsets) - 1, pa.list_(pa.int32())),
            "fingerprints": pa.Array.from_buffers(
                pa.binary(), len(bucket_offsets) - 1, buffers
            ),
        }
    )
    yield pa.record_batch(
        {
            "bucket": [xxh3_64_intdigest(doc_ids) % 2**bucket_bits],
            "ids": [doc_ids],
            "sent": [np.bincount(rows, minlength=len(doc_ids)).astype(np.int32)],
            "sizes": [sizes],
            "fingerprints": pa.nulls(1, pa.binary()),
        }
    )


def _count_unique_in_bucket(bucket: pa.Table) -> pa.Table:
    """Return partial counts that sum to each document's `unique`: emitted minus shared shingles."""
    totals = bucket.filter(bucket["sizes"].is_valid())
    doc_ids, sizes, emitted_counts = (
        pc.list_flatten(totals[name]) for name in ("ids", "sizes", "sent")
    )

    packed_rows = bucket.filter(bucket["fingerprints"].is_valid())
    source_ids, counts = (
        pc.list_flatten(packed_rows[name]).to_numpy() for name in ("ids", "sent")
    )
    fingerprints = np.frombuffer(
        b"".join(packed_rows["fingerprints"].to_pylist()), np.int32
    )
    keys = np.sort(
        fingerprints.astype(np.int64) << 32
        | offsets_to_parent_indices(lengths_to_offsets(counts))
    )
    overlapping_ids = source_ids[keys[~_is_unique(keys >> 32)].astype(np.uint32)]
    overlapping_ids, shared_counts = np.unique(overlapping_ids, return_counts=True)

    names = ["ids", "sizes", "unique"]
    adjustments = [
        overlapping_ids,
        pa.nulls(len(overlapping_ids), pa.int32()),
        -shared_counts.astype(np.int32),
    ]
    return pa.concat_tables(
        [
            pa.table([doc_ids, sizes, emitted_counts], names),
            pa.table(adjustments, names),
        ]
    )


def _partition_by_document(partial_counts: pa.Table, lot_bits: int) -> pa.Table:
    """Hash-partition partial counts by document ID into one packed row per partition (`lot`).

    Packing is needed because every bucket may produce a row for every document.
    """
    partition_ids = (
        partial_counts["ids"].to_numpy().view(np.uint64) * _HASH_MULTIPLIER
        >> 64 - lot_bits
    ).view(np.int64)
    sort_order = np.argsort(partition_ids)
    offsets = find_run_offsets(partition_ids[sort_order])
    rows = partial_counts.take(sort_order)
    packed = {
        name: unflatten_lists(rows[name].combine_chunks(), offsets)
        for name in rows.column_names
    }
    return pa.table({"lot": partition_ids[sort_order[offsets[:-1]]], **packed})


def _sum_document_counts(lot: pa.Table) -> pa.Table:
    rows = pa.table(
        {name: pc.list_flatten(lot[name]) for name in ("ids", "sizes", "unique")}
    )
    aggregations = [("sizes", "max"), ("sizes", "count"), ("unique", "sum")]
    totals = rows.group_by("ids", use_threads=False).aggregate(aggregations)
    n_unique = pc.if_else(pc.equal(totals["sizes_count"], 1), totals["unique_sum"], 0)
    n_shingles = totals["sizes_max"].cast(pa.int64())
    return pa.table(
        {"doc_id": totals["ids"], "n_shingles": n_shingles, "unique": n_unique}
    )


def _is_unique(sorted_values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return is_boundary[1:] & is_boundary[:-1]
