"""Build an SCD Type 2 dimension for any entity delivered as a change log instead of snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.rows import all_not_null
from vaultloom.model import VALID_FROM, VALID_TO
from vaultloom.operators.intervals import end_or_open
from vaultloom.operators.relational import max_row_per_group
from vaultloom.operators.windows import Timeline, lead, apply_with_skew_handling, lag


def build_dimension_from_log(
    change_log: DataFrame,
    key: Sequence[str],
    at: str,
    attributes: Sequence[str],
    sequence: str,
) -> DataFrame:
    """Return one row per interval in which an entity's attributes are unchanged.

    Entries with the same key and timestamp are deduplicated, keeping the highest ``sequence``.
    """
    state = F.struct(*attributes)

    def build_versions(entries: DataFrame, timeline: Timeline) -> DataFrame:
        states = timeline.read(
            max_row_per_group(entries, [*key, at], [sequence, *attributes]),
            before=lag(state),
        )
        return timeline.read(
            states.filter(~state.eqNullSafe(F.col("before"))), next_start=lead(at)
        )

    versions = apply_with_skew_handling(
        change_log.filter(all_not_null([*key, at])), key, at, build_versions
    )
    return versions.select(
        *key,
        F.col(at).alias(VALID_FROM),
        end_or_open("next_start").alias(VALID_TO),
        *attributes
    )
