"""The SCD Type 2 dimension: each master's attributes for each validity interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import after_ghost_year, literal
from vaultloom.functions.rows import is_live, audit_columns
from vaultloom.model import (
    CHANGE_TYPE,
    CLIENT,
    OPEN_END,
    VALID_FROM,
    VALID_TO,
    Entity,
    Run,
)
from vaultloom.operators.relational import lookup_join, union_by_name
from vaultloom.operators.same_as import with_master


def select_first_members(
    versions: DataFrame, link: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """For each master and timestamp, return the smallest member key with a version starting at that time."""
    members = with_master(versions.select(entity.key, VALID_FROM), link, entity)
    return members.groupBy(entity.key, VALID_FROM).agg(
        F.min(entity.member).alias(entity.member)
    )


def with_member_attributes(
    intervals: DataFrame, versions: DataFrame, entity: Entity = CLIENT
) -> DataFrame:
    """Add version attributes to each interval, joining on member key and start time."""
    attributes = versions.select(
        F.col(entity.key).alias(entity.member),
        VALID_FROM,
        *[F.col(a.in_satellite).alias(a.in_dimension) for a in entity.attributes],
    )
    enriched = lookup_join(attributes, intervals, [entity.member, VALID_FROM], "inner")
    return enriched.select(
        entity.key, VALID_FROM, VALID_TO, *entity.dimension_attributes
    )


def diff_against_pit(
    dimension: DataFrame,
    pit: DataFrame,
    link: DataFrame,
    satellite: DataFrame,
    entity: Entity = CLIENT,
) -> DataFrame:
    """Return the intervals that differ between the dimension and the point-in-time (PIT) table.

    ``problem`` is one of the following; a load fixes the first two:

    * ``end_differs``: a dimension row's end date differs from the PIT row's.
    * ``pending``: the interval is missing from the dimension, and a member has a live version with the
      same start. The smallest such member key is returned; the master gets no priority.
    * ``lost``: the interval is missing from the dimension, and the versions that opened it are no longer live.
    * ``extra``: the interval exists only in the dimension.

    Ghost intervals need no dimension row. No attribute columns are read.
    """
    interval_key = [entity.key, VALID_FROM]
    rows = union_by_name(
        dimension.selectExpr(*interval_key, f"{VALID_TO} AS stored_end"),
        pit.select(*interval_key, VALID_TO),
    )
    end_dates = rows.groupBy(*interval_key).agg(
        F.expr(f"max({VALID_TO}) AS {VALID_TO}"),
        F.expr("min(stored_end) AS least_end"),
        F.expr("max(stored_end) AS greatest_end"),
    )
    end_dates_match = F.expr(
        f"least_end <=> {VALID_TO} AND greatest_end <=> {VALID_TO}"
    )
    mismatches = end_dates.filter(
        ~end_dates_match
        & (after_ghost_year(VALID_FROM) | F.col("least_end").isNotNull())
    )
    problem = f"""CASE WHEN {VALID_TO} IS NULL THEN 'extra' WHEN least_end IS NOT NULL THEN 'end_differs'
                       WHEN {entity.member} IS NOT NULL THEN 'pending' ELSE 'lost' END AS problem"""
    was_closed = (
        f"least_end != {literal(OPEN_END)} OR greatest_end != least_end AS was_closed"
    )
    with_members = mismatches.join(
        select_first_members(satellite.filter(is_live()), link, entity),
        interval_key,
        "left",
    )
    return with_members.selectExpr(
        *interval_key, problem, VALID_TO, entity.member, was_closed
    )


def get_end_date_updates(diff: DataFrame) -> DataFrame:
    """Return the updates from ``diff_against_pit`` that align stored end dates with the PIT table."""
    return diff.filter("problem = 'end_differs'").withColumn(
        CHANGE_TYPE, F.lit("update")
    )


def build_new_rows(
    diff: DataFrame, satellite: DataFrame, run: Run, entity: Entity = CLIENT
) -> DataFrame:
    """For each pending interval from ``diff_against_pit``, build one row per distinct live version of its member."""
    rows = with_member_attributes(
        diff.filter("problem = 'pending'"), satellite.filter(is_live()), entity
    ).distinct()
    return rows.withColumns({**audit_columns(run), CHANGE_TYPE: F.lit("insert")})
