"""Joins that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.ratios import integer_divide
from ordermart.functions.sql_text import format_column_list, quoted
from ordermart.operators.frames import literal_frame
from ordermart.sources.scratch import materialize

# Maximum key hashes to broadcast: 16 MB raw, and under 100 MB as a broadcast relation.
BROADCAST_KEY_LIMIT = 2_000_000

# Equivalent limit for rows containing a file path and a few numeric columns.
BROADCAST_ROW_LIMIT = 400_000

# A Bloom filter with this many words is under 200 MB when broadcast. Its false positive rate is
# 1% at 16 million keys and 1 in 3 at BLOOM_KEY_LIMIT.
BLOOM_WORD_LIMIT = 4_000_000
BLOOM_KEY_LIMIT = 100_000_000

# Bloom filter size in words when the key count is unknown. Only non-zero words are broadcast.
SPLIT_WORDS = 2**20

# Target rows per salt: a few hundred megabytes, which one task can join in seconds.
ROWS_PER_SALT = 2_000_000

# Keys are counted in this many hash buckets, bounding each task's output at any key cardinality.
MAX_COUNTED_GROUPS = 2**14

# Consecutive positions per salt. With 32-bit positions, a key has at most 2**18 salts.
POSITIONS_PER_SALT = 2**14


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows` to a `lookup_df` with at most one row per key, splitting hot keys across tasks.

    No broadcast is forced: Spark broadcasts the lookup table if it is small enough, and otherwise
    splits skewed partitions of `rows`. In a plain join, Spark skips this skew optimization when
    the lookup table comes directly from an aggregation on the join key, or the result feeds one,
    because those steps share a partitioning.

    Joining on the key's hash gives the join its own shuffles, which Spark is free to split. A
    single integer also sorts much faster than strings. The actual keys are compared afterwards,
    so hash collisions do not affect the result.
    """
    key = [on] if isinstance(on, str) else list(on)
    if mismatched := [
        c for c in key if rows.schema[c].dataType != lookup_df.schema[c].dataType
    ]:
        raise TypeError(
            f"{mismatched} would hash differently on the two sides; cast one of them"
        )
    aliases = {name: f"_found_{name}" for name in key}
    same_hash = f"xxhash64({format_column_list(key)}) = xxhash64({format_column_list(aliases.values())})"
    same_key = [
        _range_equality_sql(name, alias, nulls_match) for name, alias in aliases.items()
    ]
    condition = F.expr(" AND ".join([same_hash, *same_key]))
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _range_equality_sql(left_col: str, right_col: str, nulls_match: bool) -> str:
    """Express `=` as a range so Spark won't use it as a join key. Arrays make it null-safe."""
    left, right = (
        f"array({quoted(n)})" if nulls_match else quoted(n)
        for n in (left_col, right_col)
    )
    return f"{left} >= {right} AND {left} <= {right}"


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    position: str,
    source: DataFrame,
) -> DataFrame:
    """Run a left `lookup` salted by `position`, which must be unique within each key.

    Salting by position bounds the number of rows per key and salt, even when they compress too
    well for Spark to detect the skew. Rows of `lookup_df` are replicated only for keys with
    positions outside the first salt's range.

    `source` must contain all keys and positions in `rows` and should be cheaper to read. If all its
    positions fit in the first salt, as Parquet statistics usually show, a plain lookup is used.
    """
    salt = F.zeroifnull(integer_divide(F.col(position), F.lit(POSITIONS_PER_SALT)))
    overflow = source.filter(
        ~F.col(position).between(1 - POSITIONS_PER_SALT, POSITIONS_PER_SALT - 1)
    )
    if overflow.isEmpty():
        return lookup(rows, lookup_df, on, "left")
    extra_salts = materialize(
        overflow.groupBy(*on).agg(F.collect_set(salt).alias("_salts"))
    )
    all_salts = F.explode(
        F.array_append(F.coalesce("_salts", F.array()), F.lit(0).cast("bigint"))
    )
    replicated = (
        lookup(lookup_df, extra_salts, on, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return lookup(
        rows.withColumn("_salt", salt), replicated, [*on, "_salt"], "left"
    ).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROW_LIMIT else df


def count_salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_key: Sequence[str],
    source: DataFrame,
) -> DataFrame:
    """Run a left `lookup`, salting each key in proportion to its row count in `source`.

    Spark detects skew by compressed size, which can miss hot keys. Counting is reliable but costs
    a scan of the keys, so use this for tables with more than `ROWS_PER_SALT` rows. Keys are counted
    and salted per hash bucket. If no bucket is too large, a plain lookup is used.
    """
    num_salts = F.col("_salts")
    bucket = F.pmod(F.xxhash64(*on), F.lit(MAX_COUNTED_GROUPS))
    required_salts = F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    salt_counts = source.groupBy(bucket.alias("_group")).agg(required_salts)
    skewed = salt_counts.filter(num_salts > 1).collect()
    if not skewed:
        return lookup(rows, lookup_df, on, "left")
    skewed_df = F.broadcast(
        literal_frame(rows.sparkSession, skewed, salt_counts.schema)
    )
    rows, lookup_df = (
        df.join(skewed_df, bucket == F.col("_group"), "left")
        .drop("_group")
        .fillna(1, "_salts")
        for df in (rows, lookup_df)
    )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*row_key), num_salts)).drop(
        "_salts"
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return lookup(salted, replicated, [*on, "_salt"], "left").drop("_salt")


def prefilter(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Drop most `rows` that have no match in `keys`, without shuffling them.

    This saves a later join from shuffling a large table to match far fewer keys. Depending on
    `key_count`, the row count of `keys`, either the key hashes or a Bloom filter is broadcast.
    Above `BLOOM_KEY_LIMIT`, all rows are returned and filtering is left to the later join.
    """
    key_hash = F.xxhash64(*keys.columns)
    if key_count <= BROADCAST_KEY_LIMIT:
        hashes = F.broadcast(keys.select(key_hash.alias("_wanted")))
        return rows.join(hashes, key_hash == F.col("_wanted"), "semi")
    if key_count > BLOOM_KEY_LIMIT:
        return rows

    hashes = keys.select(key_hash.alias("_hash"))
    word_count = min(key_count // 4 + 1, BLOOM_WORD_LIMIT)
    return rows.join(*_build_bloom_filter(hashes, keys.columns, word_count), "semi")


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches, shuffling neither.

    Rows with the same key stay together. The Bloom filter has a fixed size, so false positives
    become increasingly common with tens of millions of keys.
    """
    return _split_by_bloom_filter(
        rows, keys.columns, keys.select(F.xxhash64(*keys.columns).alias("_hash"))
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates and rows with unique keys. Only hashes are shuffled."""
    hash_counts = rows.groupBy(F.xxhash64(*map(quoted, key)).alias("_hash")).count()
    return _split_by_bloom_filter(rows, key, hash_counts.filter(F.col("count") > 1))


def _split_by_bloom_filter(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    bloom_filter, may_match = _build_bloom_filter(hashes, key, SPLIT_WORDS)
    return rows.join(bloom_filter, may_match, "semi"), rows.join(
        bloom_filter, may_match, "anti"
    )


def _build_bloom_filter(
    hashes: DataFrame, key: Sequence[str], word_count: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter and the join condition that tests `key` for membership."""

    # Each key sets three bits in one 64-bit word, so a membership test is a join on the word index.
    def locate_bits(key_hash: str) -> tuple[Column, Column]:
        bits = [
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 46, 52)
        ]
        return F.expr(f"pmod({key_hash}, {word_count})"), F.expr(" | ".join(bits))

    word_index, mask = locate_bits("_hash")
    words = F.broadcast(
        hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = locate_bits(f"xxhash64({format_column_list(key)})")
    return words, (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )


def semi_join(rows: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the `rows` whose integer key is in `stored_keys`, shuffling few or no other rows."""
    return _filter_by_key_bitmap(rows, stored_keys, "semi")


def anti_join(rows: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the `rows` whose integer key is null or not in `stored_keys`."""
    return _filter_by_key_bitmap(rows, stored_keys, "anti")


def _filter_by_key_bitmap(
    rows: DataFrame, stored_keys: DataFrame, how: str
) -> DataFrame:
    """Filter rows without shuffling them by broadcasting a key bitmap, if it is small enough.

    Each word covers 64 consecutive integers, and only non-zero words are stored. The bitmap is
    exact, never has more words than keys, and can hold over 100 million consecutive keys.
    """
    (key,) = stored_keys.columns
    key_value = F.col(key).cast("long")
    word_index = F.shiftright(key_value, 6)
    bit_offset = key_value.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bitmap = stored_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    if bitmap.count() <= BROADCAST_KEY_LIMIT:
        condition = [
            word_index == bitmap["_word"],
            mask.bitwiseAND(bitmap["_bits"]) != 0,
        ]
        return rows.join(F.broadcast(bitmap), condition, how)

    keys = stored_keys.select(F.col(key).cast(rows.schema[key].dataType).alias(key))
    candidates = prefilter(rows, keys, keys.count()) if how == "semi" else rows
    return candidates.join(keys, key, how).select(*map(quoted, rows.columns))


def blocked_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], block_rows: int = 256
) -> DataFrame:
    """Run a many-to-many inner join, salting each key in proportion to its row count in `right`.

    `right` is hashed into blocks of about `block_rows` rows and `left` is replicated to each block.
    This spreads a hot key's output, which Spark cannot predict from input size, across many tasks.
    """
    num_blocks = F.col("_blocks")
    block_counts = right.groupBy(*on).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    hot_keys = materialize(block_counts.filter(num_blocks > 1))
    left, right = (
        lookup(df, hot_keys, on, "left").fillna(1, "_blocks") for df in (left, right)
    )
    replicated = left.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    salted = right.withColumn("_block", F.pmod(F.xxhash64(*right.columns), num_blocks))
    # Force a sort-merge join: a broadcast would keep a left row's copies in the task that read it.
    return replicated.join(salted.hint("merge"), [*on, "_block"]).drop(
        "_block", "_blocks"
    )
