"""Guard against missing or truncated extracts.

A satellite load treats absent keys as deleted, so a failed extract would delete a whole source. These
functions operate on the rows of ``satellite.diff_snapshot`` where the snapshot and satellite differ.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.rows import is_live
from vaultloom.model import CLIENT, SOURCE, Entity
from vaultloom.operators.relational import lookup_join, union_by_name

# A source is incomplete if more than this fraction of its live keys is absent from a snapshot.
MAX_ABSENT_RATIO = 0.5


def absent_keys(
    satellite: DataFrame, diff: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Return each key missing from the snapshot, once per source in which it is live."""
    live = satellite.filter(is_live()).select(SOURCE, entity.key)
    return lookup_join(
        live, diff.filter("vanished").select(entity.key), [entity.key], "left_semi"
    ).distinct()


def find_incomplete_sources(
    satellite: DataFrame,
    absent: DataFrame,
    entity: Entity = CLIENT,
    max_absent_ratio: float = MAX_ABSENT_RATIO,
) -> DataFrame:
    """Return the sources that exceed ``max_absent_ratio``, with their live and absent key counts."""
    live_counts = (
        satellite.filter(is_live())
        .groupBy(SOURCE)
        .agg(F.count_distinct(entity.key).alias("live_keys"))
    )
    source_counts = live_counts.join(
        absent.groupBy(SOURCE).agg(F.count("*").alias("absent_keys")), SOURCE
    )
    return source_counts.filter(
        F.col("absent_keys") > F.col("live_keys") * max_absent_ratio
    )


def classify_changes(
    diff: DataFrame,
    absent: DataFrame,
    incomplete_sources: Collection[int],
    entity: Entity = CLIENT,
) -> DataFrame:
    """Classify each changed or absent key as ``insert``, ``delete`` or ``withheld``, per source."""
    inserts = diff.filter("changed").selectExpr(
        f"delivered_by AS {SOURCE}", entity.key, "'insert' AS outcome"
    )
    outcome = F.when(
        F.col(SOURCE).isin(list(incomplete_sources)), "withheld"
    ).otherwise("delete")
    return union_by_name(inserts, absent.withColumn("outcome", outcome))


def withhold_deletions(
    diff: DataFrame, outcomes: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Clear the ``vanished`` flag for keys that ``classify_changes`` marked as withheld."""
    withheld = (
        outcomes.filter("outcome = 'withheld'").select(entity.key, "outcome").distinct()
    )
    return diff.join(withheld, entity.key, "left").withColumn(
        "vanished", F.expr("vanished AND outcome IS NULL")
    )
