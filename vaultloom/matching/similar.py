"""Trigram Jaccard similarity join using prefix filtering.

Similar texts differ in few trigrams, so with trigrams sorted by ascending frequency, their prefixes must overlap
(Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Each
text is shuffled to one bucket per prefix trigram, and the prefix length depends only on its trigram count.
Buckets emit only candidate pairs near or above the threshold, whose exact similarity is then computed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.rows import is_live
from vaultloom.functions.text import extract_digits
from vaultloom.matching.buckets import ROUNDING, generate_candidate_batches
from vaultloom.model import CLIENT
from vaultloom.operators.relational import lookup_join
from vaultloom.session import collect_bounded, materialize

# Size of the trigram hash space. Collisions can add false positives, but never cause false negatives.
CODES = 1 << 15

# Buckets above this size may be skewed by a common value, such as a placeholder name. They are split
# on additional trigrams if that is cheaper than pairwise comparison.
CROWD = 16

# Minimum signature bits per trigram, so that the signatures of long texts do not saturate.
SIGNATURE_BITS = 4

# Target total trigram count for each shard of buckets during candidate generation.
SHARD_TRIGRAMS = 1_000_000
SHARDS_PER_TASK = 8


def get_live_identities(satellite: DataFrame) -> DataFrame:
    """Return the distinct identity strings of live clients: lowercase name, a space, and phone digits."""
    name_col, phone_col = CLIENT.satellite_identity
    identity_text = F.concat(
        F.lower(name_col), F.lit(" "), extract_digits(phone_col)
    ).alias("text")
    return satellite.filter(is_live()).select(identity_text).dropna().distinct()


def _extract_trigrams(text_col: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text_col, F.lit("(?s)(?=(...)).")))


def _rank_trigrams(hashed_df: DataFrame) -> DataFrame:
    """Replace each row's ``trigrams`` hash codes with their frequency ranks, sorted rarest first."""
    counts = np.zeros(CODES, np.int64)
    for code, count in collect_bounded(
        hashed_df.select(F.explode("trigrams")).groupBy("col").count(),
        "codes of trigrams",
    ):
        counts[code] = count
    ranks = counts.argsort(kind="stable").argsort().astype(np.int16)

    @F.arrow_udf("array<smallint>")
    def map_codes_to_ranks(hash_codes: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            hash_codes.offsets, ranks[hash_codes.values.to_numpy()]
        )

    return hashed_df.withColumn(
        "trigrams", F.sort_array(map_codes_to_ranks("trigrams"))
    )


def _size_class_sql(trigrams: str) -> str:
    """Build the SQL expression for a trigram count's size class. A signature has ``4 ** size_class`` 64-bit words."""
    return f"int(greatest(1, ceil(log(4, least({trigrams} * {SIGNATURE_BITS}, {CODES}) / 64))))"


def generate_candidate_pairs(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs from rows with a unique ``id`` and a ``text`` of at least three characters.

    The result includes every pair that meets the similarity threshold.
    """
    hash_codes = F.transform(
        _extract_trigrams("text"),
        lambda trigram: F.pmod(F.xxhash64(trigram), CODES).cast("smallint"),
    )
    hashed_df = materialize(
        texts_df.select(F.col("id").cast("bigint"), hash_codes.alias("trigrams")),
        "trigrams",
    )
    max_unmatched_sql = f"int(size(trigrams) * {1 - threshold}D + {ROUNDING})"
    num_shards = (
        hashed_df.selectExpr(
            f"sum(size(trigrams) * ({max_unmatched_sql} + 1L))"
        ).first()[0]
        or 0
    ) // SHARD_TRIGRAMS + 1
    # Each pair is compared in the size class of its shorter text.
    size_classes_sql = f"sequence({_size_class_sql(f'(size(trigrams) - {max_unmatched_sql})')}, {_size_class_sql('size(trigrams)')})"
    bucket_members_df = (
        _rank_trigrams(hashed_df)
        .selectExpr("*", f"explode({size_classes_sql}) AS size_class")
        .selectExpr("id", "trigrams", "shiftleft(1, 2 * size_class) AS words")
        .selectExpr("*", f"explode(sequence(0, {max_unmatched_sql})) AS skipped")
        .withColumn("shard", F.expr(f"trigrams[skipped] % {num_shards}"))
    )

    def generate_shard_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from generate_candidate_batches(
            pa.Table.from_batches(batches), threshold, CROWD
        )

    num_partitions = max(
        num_shards // SHARDS_PER_TASK,
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    shard_groups = bucket_members_df.repartition(
        num_partitions, "words", "shard"
    ).groupBy("words", "shard")
    return shard_groups.applyInArrow(
        generate_shard_candidates, "left_id bigint, right_id bigint"
    ).distinct()


def find_similar_texts(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Given distinct ``text`` values, return the pairs whose trigram Jaccard similarity is at least ``threshold``."""
    texts_df = materialize(
        texts_df.filter("length(text) >= 3").withColumn(
            "id", F.monotonically_increasing_id()
        ),
        "texts",
    )
    pairs_df = generate_candidate_pairs(texts_df, threshold)
    for side in ("left", "right"):
        pairs_df = lookup_join(
            pairs_df,
            texts_df.selectExpr(f"id AS {side}_id", f"text AS {side}_text"),
            [f"{side}_id"],
            "inner",
        )
    # Repartition explicitly: Spark sizes partitions by bytes, which underestimates the cost of scoring.
    pairs_df = pairs_df.repartition(
        int(pairs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "left_id",
        "right_id",
    )
    left_trigrams = _extract_trigrams("left_text")
    right_trigrams = _extract_trigrams("right_text")
    similarity = F.size(F.array_intersect(left_trigrams, right_trigrams)) / F.size(
        F.array_union(left_trigrams, right_trigrams)
    )
    # Explode a single-element array to block predicate pushdown, which would compute the similarity twice.
    scored_df = pairs_df.select(
        F.least("left_text", "right_text").alias("left_text"),
        F.greatest("left_text", "right_text").alias("right_text"),
        F.array(similarity).alias("similarity"),
    ).withColumn("similarity", F.explode("similarity"))
    return scored_df.filter(F.col("similarity") >= threshold)
