"""Skew-tolerant joins for data in which one SKU or site accounts for a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from stockwright.sizes import fits_broadcast
from stockwright.sources.workspace import materialize

# A key with at least this share of the rows is a hot key, so there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.001
# A single task merges all per-partition sketches, so their number must be capped. All rows are still read.
MOST_SKETCHES = 8192
PAIRS_PER_TASK = 2**20
# A Bloom filter with four keys per 64-bit word has a false positive rate of about 0.5%, rising once it hits the size cap.
KEYS_PER_WORD, MOST_WORDS = 4, 2**21


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    derived: bool = False,
) -> DataFrame:
    """Join a large DataFrame, ``rows``, to a lookup ``table`` with one row, or a small fixed number, per key.

    A table that is known to be small is broadcast. Otherwise a frequent-items sketch detects the hot keys:
    their rows are broadcast-joined to the matching subset of the table, and only the remaining, evenly distributed
    rows are shuffled. This scans ``rows`` more than once, so pass ``derived=True`` to materialize them if they are
    expensive to compute. ``how`` must be an inner join or any kind of left join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    _require_same_types(rows, table, join_keys)
    if not fits_broadcast(table):
        table = materialize(table)
    if fits_broadcast(table):
        return rows.join(broadcast(table), join_keys, how)

    rows = materialize(rows) if derived else rows
    key_hash = xxhash64(*join_keys)
    (hot_hashes,) = (
        rows.select(key_hash.alias("key"))
        .coalesce(MOST_SKETCHES)
        .freqItems(["key"], HOT_SHARE)
        .first()
    )
    is_hot = key_hash.isin(hot_hashes)
    hot_joined = rows.where(is_hot).join(broadcast(table.where(is_hot)), join_keys, how)
    return hot_joined.unionByName(rows.where(~is_hot).join(table, join_keys, how))


def _require_same_types(
    rows: DataFrame, table: DataFrame, join_keys: list[str]
) -> None:
    if rows.select(join_keys).dtypes != table.select(join_keys).dtypes:
        raise TypeError(f"the keys {join_keys} must have the same types on both sides")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for a materialized ``table`` and non-matches that can skip the join shuffle.

    Rows are checked, without a shuffle, against a broadcast Bloom filter of the table's keys, which has no false
    negatives. If the table itself is small enough to broadcast, the filter is skipped and all rows are possible matches.
    """
    _require_same_types(rows, table, list(on))
    if fits_broadcast(table):
        return rows, rows.where(lit(False))
    num_words = min(table.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    bitmask = reduce(
        Column.bitwiseOR,
        [expr(f"shiftleft(1L, int(_hash >> {6 * n} & 63))") for n in range(4)],
    )

    def with_bloom_bits(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", xxhash64(*on))
        return hashed.withColumns(
            {"_word": pmod(shiftright("_hash", 24), num_words), "_bits": bitmask}
        )

    bloom_filter = materialize(
        with_bloom_bits(table).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    probed = with_bloom_bits(rows).join(broadcast(bloom_filter), "_word", "left")
    may_match = zeroifnull("_set").bitwiseAND(col("_bits")) == col("_bits")
    return probed.where(may_match).select(rows.columns), probed.where(
        ~may_match
    ).select(rows.columns)


def bloom_semi_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to a materialized ``table`` that matches few of them.

    A Bloom filter removes almost all non-matching rows before the shuffle.
    """
    return split_by_bloom_filter(rows, table, on)[0].join(table, list(on), "left_semi")


def salted_join(
    rows: DataFrame, right: DataFrame, on: str, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys. Each side is scanned twice.

    For a key with over ``pairs_per_task`` pairs, ``rows`` is split into salt buckets and ``right`` is replicated to each.
    """
    left_counts, right_counts = (
        side.groupBy(on).agg(count("*").alias(name))
        for side, name in ((rows, "own"), (right, "their"))
    )
    num_buckets = least("own", ceil(col("own") / pairs_per_task * col("their")))
    hot_keys = materialize(
        left_counts.join(right_counts, on)
        .select(on, num_buckets.alias("_shares"))
        .where("_shares > 1")
    )
    salted, replicated = (
        lookup_join(side, hot_keys, on, "left").fillna({"_shares": 1})
        for side in (rows, right)
    )
    salted = salted.withColumn("_salt", pmod(xxhash64(*rows.columns), "_shares"))
    replicated = replicated.withColumn(
        "_salt", explode(sequence(lit(0), col("_shares") - 1))
    )
    return salted.join(replicated, [on, "_shares", "_salt"]).drop("_shares", "_salt")


def enrich_with_catalog(
    rows: DataFrame,
    catalog: DataFrame,
    *columns: str,
    how: str = "inner",
    derived: bool = False,
) -> DataFrame:
    """Add catalog columns to rows of any grain. Unknown SKUs are dropped unless ``how`` is ``left``."""
    return lookup_join(
        rows, catalog.select("sku_id", *columns), "sku_id", how, derived=derived
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(aggregates)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
