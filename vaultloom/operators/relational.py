"""Skew-tolerant joins, aggregations and unions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.session import is_broadcastable

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys. With a million keys, the
# false positive rate is about 6%.
BLOOM_FILTER_WORDS = 1 << 18


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup`` table with few rows per key.

    The join is null-safe. Spark splits a skewed join only if both sides come directly from a shuffle,
    which a lookup table aggregated on the join key does not. Null-safe keys partition differently from
    any aggregate, so both sides are shuffled for the join and a hot key is spread over many tasks.
    """
    key_aliases = {column: f"_index_{column}" for column in on}
    condition = F.expr(
        " AND ".join(f"`{left}` <=> `{right}`" for left, right in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> list[DataFrame]:
    """Split ``rows`` into possible null-safe matches and definite non-matches for the materialized ``keys``.

    Only the first part needs a shuffle to join with ``keys``. Rows are tested at scan time against a broadcast
    Bloom filter that sets one bit per key. If ``keys`` is broadcastable, all rows are in the first part.
    """
    if is_broadcastable(keys) or rows.select(*on).dtypes != keys.select(*on).dtypes:
        return [rows]
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), BLOOM_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return [
        rows.join(bloom_filter, might_match, how) for how in ("left_semi", "left_anti")
    ]


def among(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left semi join ``rows`` to ``keys``. Null keys never match.

    If ``keys`` is a small materialized table, Spark filters the rows at scan time without a shuffle.
    If it is large, a Bloom filter removes most non-matching rows before the shuffle.
    """
    keys = keys.select(*on)
    return (
        split_by_bloom_filter(rows, keys, on)[0]
        .join(keys, list(on), "left_semi")
        .select(*rows.columns)
    )


def max_row_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    *aggregates: Column,
) -> DataFrame:
    """Return the ``order_by`` values of the highest-sorting row in each group. Nulls sort lowest."""
    max_rows = rows.groupBy(*group_by).agg(
        F.max(F.struct(*order_by)).alias("_best"), *aggregates
    )
    return max_rows.select(*group_by, "_best.*", *max_rows.columns[len(group_by) + 1 :])


def upsert(existing: DataFrame, updates: DataFrame, on: Sequence[str]) -> DataFrame:
    """Replace existing rows whose key matches an update, and insert the remaining updates."""
    return lookup_join(existing, updates.select(*on), on, "left_anti").unionByName(
        updates
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined, *others = dfs
    for df in others:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def explode_labels(
    rows: DataFrame, column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per condition it satisfies, with that condition's label in ``column``."""
    labels = F.array(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
    return rows.withColumn(column, F.explode(labels)).filter(F.col(column).isNotNull())
