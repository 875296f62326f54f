"""SimHash fingerprinting and near-duplicate search, using only DataFrame operations.

Based on Charikar (2002) and Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
A text's terms are its distinct word bigrams. Each is weighted by its length, so bigrams of short, common
words contribute little. For each of the 64 bits, a term adds or subtracts its weight according to its
hash, and the signs of the sums form the fingerprint. The fingerprint depends only on the text.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.frames import temp_column_name, materialize
from vaultloom.llm.texts import WORD_PATTERN
from vaultloom.operators.relational import lookup_join, union_by_name
from vaultloom.session import create_literal_df

BITS = 64
HALF = BITS // 2
MAX_WEIGHT = 15
# Number of blocks in addition to the radius. With 3 and a radius of 3 there are 20 tables, each keyed by about 32 bits.
KEY_BLOCKS = 3
TABLE_SCHEMA = "parent int, number int, key long, skipped array<long>"


def simhash(docs: DataFrame, *keys: str) -> DataFrame:
    """Return the keys and a 64-bit ``fingerprint`` for each distinct combination of ``keys`` and ``text``.

    Case and the type of whitespace are ignored. A null text or one without words gets 0, and a tied
    vote gives a 0 bit. Keys may be null. Votes are aggregated map-side, so only one row per text is
    shuffled.
    """
    text_hash_col, terms_col, term_col, votes_col = (
        temp_column_name() for _ in range(4)
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    df = docs.select(
        *keys,
        F.xxhash64(F.coalesce("text", F.lit(""))).alias(text_hash_col),
        words.alias(terms_col),
    )
    df = df.withColumn(terms_col, _weighted_term_hashes(F.col(terms_col))).select(
        *keys, text_hash_col, F.explode_outer(terms_col).alias(term_col)
    )
    df = df.fillna({term_col: 0}).withColumn(votes_col, F.xxhash64(term_col))
    weight = F.col(term_col).bitwiseAND(MAX_WEIGHT)
    # Each sum packs the vote counts for two bits into its lower and upper halves.
    packed_sums = [
        F.sum(F.shiftrightunsigned(votes_col, bit).bitwiseAND(1 << HALF | 1) * weight)
        for bit in range(HALF)
    ]
    totals = df.groupBy(*keys, text_hash_col).agg(
        F.array(*packed_sums).alias(votes_col), F.sum(weight).alias(term_col)
    )
    has_majority = f"(shiftright({votes_col}[bit % {HALF}], bit - bit % {HALF}) & {(1 << HALF) - 1}) * 2 > {term_col}"
    fingerprint = f"aggregate(sequence(0, {BITS - 1}), 0L, (bits, bit) -> bits | shiftleft(bigint({has_majority}), bit))"
    return totals.withColumn("fingerprint", F.expr(fingerprint)).drop(
        text_hash_col, votes_col, term_col
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, radius: int = 3, max_bucket_size: int = 2048
) -> DataFrame:
    """Return all pairs of distinct fingerprints within the Hamming ``radius``, with ``fingerprint < other``."""
    neighbours = _find_neighbours(
        _deduplicate_fingerprints(fingerprints.withColumn("doc_id", F.lit(0))),
        radius,
        max_bucket_size,
    )
    return neighbours.select(
        "fingerprint", F.explode("near.fingerprint").alias("other")
    ).filter("fingerprint < other")


def with_near_duplicate_stats(
    fingerprints: DataFrame, radius: int = 3, max_bucket_size: int = 2048
) -> DataFrame:
    """Add near-duplicate statistics to rows with ``doc_id`` and ``fingerprint``, without enumerating pairs.

    ``n_near`` counts the other rows within the Hamming ``radius``, including duplicates. ``first_near_id``
    is the minimum id within the radius, including the row's own. Both are null for a null fingerprint.
    ``max_bucket_size`` limits the work per task and does not affect the result.
    """
    deduplicated = _deduplicate_fingerprints(fingerprints)
    neighbour_stats = _find_neighbours(
        deduplicated, radius, max_bucket_size
    ).selectExpr(
        "fingerprint",
        "aggregate(near.copies, 0L, (total, copies) -> total + copies) AS copies",
        "array_min(near.first_id) AS first_id",
    )
    stats = union_by_name(deduplicated, neighbour_stats).groupBy("fingerprint")
    stats = stats.agg(
        (F.sum("copies") - 1).alias("n_near"), F.min("first_id").alias("first_near_id")
    )
    return lookup_join(
        fingerprints.drop("n_near", "first_near_id"), stats, ["fingerprint"]
    )


def _weighted_term_hashes(words: Column) -> Column:
    """Return the distinct term hashes, with weights packed into the lowest bits. The last word forms a unigram."""

    def hash_term(word: Column, next_word: Column) -> Column:
        length = F.octet_length(word) + F.coalesce(F.octet_length(next_word), F.lit(0))
        return (
            F.xxhash64(word, next_word)
            .bitwiseAND(~MAX_WEIGHT)
            .bitwiseOR(F.least(length, F.lit(MAX_WEIGHT)))
        )

    return F.array_distinct(
        F.zip_with(
            words, F.slice(words, 2, F.greatest(F.size(words), F.lit(0))), hash_term
        )
    )


def _deduplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    groups = fingerprints.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    return materialize(
        groups.agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")),
        "fingerprints",
    )


class _Table(NamedTuple):
    """A hash table that buckets fingerprints by the bits in the ``key`` mask.

    A pair may share a bucket in several tables. It is reported only in the first: the table where it
    differs in every block that was ``skipped`` when choosing the key's blocks.
    """

    key: int
    skipped: tuple[int, ...]

    def refined(self, radius: int) -> Iterator["_Table"]:
        """Yield tables with longer keys, such that each near pair in a bucket still collides in at least one."""
        free_bits = [bit for bit in range(BITS) if not self.key >> bit & 1]
        num_blocks = min(radius + KEY_BLOCKS, len(free_bits))
        block_masks = [
            sum(_to_signed(1 << bit) for bit in free_bits[offset::num_blocks])
            for offset in range(num_blocks)
        ]
        for key_blocks in (
            combinations(range(num_blocks), num_blocks - radius)
            if num_blocks > radius
            else ()
        ):
            skipped = [
                block_masks[block]
                for block in range(key_blocks[-1])
                if block not in key_blocks
            ]
            yield _Table(
                reduce(
                    int.__or__, [block_masks[block] for block in key_blocks], self.key
                ),
                (*self.skipped, *skipped),
            )


def _to_signed(value: int) -> int:
    return value - (value >> (BITS - 1) << BITS)


def _find_neighbours(
    distinct_fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return rows with a ``fingerprint`` and a partial ``near`` list; across rows, each neighbour appears once.

    Two fingerprints within the radius differ in at most ``radius`` blocks, so they match on the key of
    at least one table. Oversized buckets are split using additional tables over their remaining bits.
    """
    if not 0 <= radius <= BITS // 4:
        raise ValueError(f"The radius must lie between 0 and {BITS // 4}.")
    # A bucket with too few bits left to split holds at most 2 ** radius fingerprints.
    max_bucket_size = max(max_bucket_size, 1 << radius)
    pending = distinct_fingerprints.select(
        F.lit(0).alias("parent"), F.struct("*").alias("member")
    )
    parents, results = {0: _Table(0, ())}, []
    while parents:
        tables = [
            (parent_id, table)
            for parent_id, parent_table in parents.items()
            for table in parent_table.refined(radius)
        ]
        table_specs = [
            (parent_id, table_id, *table)
            for table_id, (parent_id, table) in enumerate(tables)
        ]
        table_specs = F.broadcast(
            create_literal_df(
                distinct_fingerprints.sparkSession, table_specs, TABLE_SCHEMA
            )
        )
        entries = pending.join(table_specs, "parent").selectExpr(
            "number", "member.fingerprint & key AS bucket", "member"
        )
        bucket_sizes = entries.groupBy("number", "bucket").count().filter("count > 1")
        collisions = materialize(
            lookup_join(entries, bucket_sizes, ["number", "bucket"], "inner"), "buckets"
        )
        buckets = collisions.filter(F.col("count") <= max_bucket_size).groupBy(
            "number", "bucket"
        )
        results.append(
            _compare_within_buckets(
                buckets.agg(F.collect_list("member").alias("members")).join(
                    table_specs, "number"
                ),
                radius,
            )
        )
        pending = collisions.filter(F.col("count") > max_bucket_size).selectExpr(
            "number AS parent", "member"
        )
        parents = {
            parent_id: tables[parent_id][1]
            for (parent_id,) in pending.select("parent").distinct().collect()
        }
    return union_by_name(*results)


def _compare_within_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    xor_expr = "(one.fingerprint ^ other.fingerprint)"
    is_near = f"bit_count{xor_expr} BETWEEN 1 AND {radius} AND forall(skipped, block -> ({xor_expr} & block) != 0)"
    neighbours_expr = f"named_struct('fingerprint', one.fingerprint, 'near', filter(members, other -> {is_near}))"
    return buckets.selectExpr(
        f"inline_outer(transform(members, one -> {neighbours_expr}))"
    ).filter("size(near) > 0")
