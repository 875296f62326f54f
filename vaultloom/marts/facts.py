"""As-of joins between facts and the dimension version valid at their event time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.functions.hashing import vault_hash
from vaultloom.functions.instants import exclusive_end
from vaultloom.functions.rows import all_not_null
from vaultloom.model import CLIENT, VALID_FROM, VALID_TO, Entity
from vaultloom.operators.relational import lookup_join, union_by_name
from vaultloom.operators.windows import detect_skewed_keys, running_max
from vaultloom.session import materialize
from vaultloom.sources.warehouse import View

MASTER_KEY = "master_rk"


@dataclass(frozen=True)
class FactJoin:
    """Joins dimension ``attributes`` to facts by business id within the source ``oid`` and by event time."""

    id_column: str
    oid: int | None
    time_column: str
    attributes: Sequence[str]
    entity: Entity = CLIENT

    @property
    def added_columns(self) -> list[str]:
        return [MASTER_KEY, VALID_FROM, *self.attributes]

    def describe(self, facts: DataFrame, view: View, *, few: bool = False) -> DataFrame:
        """Enrich each fact with its master key and its version's start time and attributes, or nulls if unmatched.

        Set ``few`` for small inputs to prefilter the dimension to the masters that the facts reference.
        """
        key, member = self.entity.key, self.entity.member
        masters = view.read(self.entity.same_as).select(
            member, F.col(key).alias(MASTER_KEY)
        )
        linked_facts = materialize(
            lookup_join(self._with_member(facts), masters, [member]).drop(member),
            "facts",
        )
        versions = (
            view.read(self.entity.dimension)
            .withColumnRenamed(key, MASTER_KEY)
            .select(*self.added_columns, VALID_TO)
        )
        if few:
            versions = lookup_join(
                versions,
                linked_facts.select(MASTER_KEY).distinct(),
                [MASTER_KEY],
                "left_semi",
            )
            versions = materialize(versions, "versions")
        return with_valid_version(
            linked_facts, versions, self.time_column, self.attributes
        )

    def restate(self, facts: DataFrame, before: View, after: View) -> DataFrame:
        """Return the facts whose master or version changed in the single load between the two views.

        Facts are rejoined only if that load changed their member's link or their master's dimension rows.
        """
        entity = self.entity
        changed_masters = after.changes(entity.dimension).select(entity.key).distinct()
        links = union_by_name(
            after.changes(entity.same_as),
            lookup_join(
                after.read(entity.same_as), changed_masters, [entity.key], "inner"
            ),
        )
        members = materialize(links.select(entity.member).distinct(), "members")
        affected = lookup_join(
            self._with_member(facts), members, [entity.member], "left_semi"
        ).drop(entity.member)

        old_names = {name: f"old_{name}" for name in self.added_columns}
        comparison = self.describe(
            self.describe(affected, before, few=True).withColumnsRenamed(old_names),
            after,
            few=True,
        )
        return comparison.filter(
            " OR ".join(
                f"NOT {new_col} <=> {old_col}" for new_col, old_col in old_names.items()
            )
        )

    def _with_member(self, facts: DataFrame) -> DataFrame:
        with_oid = facts.withColumn("_oid", F.lit(self.oid))
        return with_oid.select(
            *facts.columns, vault_hash(self.id_column, "_oid").alias(self.entity.member)
        )


def with_valid_version(
    facts: DataFrame, versions: DataFrame, time_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Add the start time and attributes of the master's version that is valid at each fact's event time.

    This is the most recently started version, provided it has not expired. Ties on start time are
    broken by the greatest attributes, then the latest end time.

    Joining on the master key would pair each fact with the master's entire history. Instead, facts and
    versions are unioned and ordered by time, and the latest version is forward-filled onto each fact.
    For skewed keys, only the distinct timestamps are forward-filled and then joined back to the facts.
    """
    join_keys = [MASTER_KEY, time_column]
    is_fact = F.col("version").isNull()
    has_join_keys = all_not_null(join_keys)
    version = F.struct(VALID_FROM, *attributes, VALID_TO).alias("version")
    events = union_by_name(
        facts.filter(has_join_keys),
        versions.select(MASTER_KEY, F.col(VALID_FROM).alias(time_column), version),
    )

    skew = detect_skewed_keys(events, [MASTER_KEY], time_column)
    window = Window.partitionBy(MASTER_KEY).orderBy(
        time_column, F.col("version").asc_nulls_last()
    )
    latest = F.last("version", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    enriched = (
        (events.filter(~skew.condition) if skew else events)
        .withColumn("latest", latest)
        .filter(is_fact)
    )
    if skew:
        timestamps = (
            events.filter(skew.condition)
            .groupBy(*join_keys)
            .agg(F.max("version").alias("latest"))
        )
        version_lookup = skew.timeline.read(timestamps, latest=running_max("latest"))
        enriched = union_by_name(
            enriched,
            lookup_join(
                events.filter(skew.condition & is_fact), version_lookup, join_keys
            ),
        )

    is_valid = F.col(time_column) < exclusive_end(F.col(f"latest.{VALID_TO}"))
    version_cols = [
        F.when(is_valid, F.col(f"latest.{name}")).alias(name)
        for name in (VALID_FROM, *attributes)
    ]
    return union_by_name(
        enriched.select(*facts.columns, *version_cols), facts.filter(~has_join_keys)
    )
