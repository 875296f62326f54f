"""Build a same-as link with the trained matcher: blocking, scoring, clustering and master selection."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.rows import audit_columns
from vaultloom.learning import classifier
from vaultloom.learning.comparisons import REVIEWS, build_client_profiles, compare_pairs
from vaultloom.learning.supervised import score_pairs, split_name, train_matcher
from vaultloom.matching.components import with_group_masters
from vaultloom.model import CLIENT, HUB_KEY, Run
from vaultloom.operators.graph import connected_components
from vaultloom.operators.relational import lookup_join, union_by_name
from vaultloom.session import materialize
from vaultloom.sources.warehouse import Warehouse

LEARNED_LINK = CLIENT.table("same_as_learned", CLIENT.same_as.schema)

# Records that agree on all fields of a rule form a block. Each rule alone is strong evidence of a match,
# and together they tolerate any single wrong or missing attribute.
BLOCKING_RULES = (
    ("words", "phone", "birthday"),
    ("words", "birthday"),
    ("phone", "birthday"),
    ("words", "phone"),
    ("words", "first_phone"),
    ("words", "city", "age"),
    ("given", "city", "birthday"),
    ("family", "city", "birthday"),
    ("given", "phone"),
)

# Records in blocks up to this size are compared pairwise. In larger blocks, each record is compared
# with the one with the smallest key, and the block is then split on the next sub-blocking field.
SMALL_BLOCK_SIZE = 32
SUB_BLOCKING_FIELDS = ("year(profile.birthday)", "profile.city", "profile.birthday")

# The threshold is above 0.5 because clustering is transitive: one false positive merges two clusters.
MIN_SCORE = 0.8


def assign_blocks(profiles: DataFrame) -> DataFrame:
    """Return one row per record key and ``block`` it belongs to."""
    blocking_keys_sql = ", ".join(
        f"if({' AND '.join(f'{field} IS NOT NULL' for field in rule)}, xxhash64({rule_id}, {', '.join(rule)}), NULL)"
        for rule_id, rule in enumerate(BLOCKING_RULES)
    )
    records = profiles.select(CLIENT.key, "profile.*")
    return records.selectExpr(
        CLIENT.key, f"explode(array({blocking_keys_sql})) AS block"
    ).dropna()


def candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate a bounded number of candidate pairs per record, regardless of block size.

    Records with identical profiles are paired with their smallest key, which represents them in all blocks.
    """
    key = CLIENT.key
    digests = profiles.withColumn("digest", F.md5(F.to_json("profile")))
    representatives = digests.groupBy("digest").agg(
        F.min(key).alias("left_rk"), F.count("*").alias("records")
    )
    records = lookup_join(
        digests,
        materialize(representatives.filter("records > 1"), "copies"),
        ["digest"],
    )
    pairs = [
        records.filter(f"left_rk != {key}").selectExpr("left_rk", f"{key} AS right_rk")
    ]
    members = assign_blocks(records.filter(f"left_rk IS NULL OR left_rk = {key}"))
    for sub_blocking_field in (*SUB_BLOCKING_FIELDS, None):
        # Most blocks are singletons. Filter them out by count before shuffling any record keys.
        block_sizes = materialize(
            members.groupBy("block").count().filter("count > 1"), "blocks"
        )
        members = materialize(members.join(block_sizes, "block"), "blocks")
        small_blocks = members.filter(f"count <= {SMALL_BLOCK_SIZE}")
        large_blocks = members.filter(f"count > {SMALL_BLOCK_SIZE}")
        pivots = union_by_name(
            small_blocks.select("block", key),
            large_blocks.groupBy("block").agg(F.min(key).alias(key)),
        )
        block_pairs = lookup_join(
            members, pivots.withColumnRenamed(key, "left_rk"), ["block"], "inner"
        )
        pairs.append(
            block_pairs.filter(f"left_rk < {key}").selectExpr(
                "left_rk", f"{key} AS right_rk"
            )
        )
        if sub_blocking_field is None or large_blocks.isEmpty():
            break
        members = profiles.join(large_blocks, key).selectExpr(
            key, f"xxhash64(block, {sub_blocking_field}) AS block"
        )
    return union_by_name(*pairs).distinct()


def cluster_matches(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign each record a master: the oldest key, by ``since``, in its connected component of ``matches``."""
    components = connected_components(
        matches.select("left_rk", "right_rk")
    ).withColumnRenamed("node", CLIENT.key)
    members = records.join(components, CLIENT.key, "left").withColumn(
        "component", F.coalesce("component", CLIENT.key)
    )
    return with_group_masters(materialize(members, "members"), CLIENT.key)


def evaluate_link(link: DataFrame, reviews: DataFrame) -> classifier.QualityMetrics:
    """Evaluate the link against steward labels, treating a shared master as a predicted match."""
    for side in ("left", "right"):
        masters = link.selectExpr(
            f"{CLIENT.member} AS {side}_rk", f"{CLIENT.key} AS {side}_master"
        )
        reviews = lookup_join(reviews, masters, [f"{side}_rk"])
    predictions = reviews.selectExpr(
        "is_same", "nvl(int(left_master = right_master), 0) AS unified"
    )
    return classifier.evaluate_scores(predictions, "unified", "is_same")


def load_learned_link(
    warehouse: Warehouse, run: Run, test_from: datetime, min_score: float = MIN_SCORE
) -> None:
    """Train the matcher, then write a link covering every hub and satellite key, and its quality metrics.

    Unlike the standard link it has no chains or cycles: every master maps to itself.
    """
    view = warehouse.view()
    profiles = build_client_profiles(view.read(CLIENT.satellite))
    # Compare reviews and candidates in one pass to join the profiles twice instead of four times.
    comparisons = materialize(
        compare_pairs(
            union_by_name(view.read(REVIEWS), candidate_pairs(profiles)), profiles
        ),
        "pairs",
    )
    train_matcher(warehouse, comparisons, test_from)
    scored = score_pairs(warehouse, comparisons.filter("review_id IS NULL"))

    keys = union_by_name(
        profiles.select(CLIENT.key, "since"),
        view.read(CLIENT.hub).selectExpr(f"{HUB_KEY} AS {CLIENT.key}"),
    )
    records = keys.groupBy(CLIENT.key).agg(F.min("since").alias("since"))
    clusters = cluster_matches(
        records, scored.filter(F.col("match_score") >= min_score)
    )
    link = clusters.selectExpr(
        f"{CLIENT.key} AS {CLIENT.member}", f"master_rk AS {CLIENT.key}"
    )
    with warehouse.transaction() as tx:
        tx.replace(LEARNED_LINK, link.withColumns(audit_columns(run)))
        test_reviews = tx.read(REVIEWS).filter(split_name(test_from) == "test")
        classifier.write_quality_metrics(
            tx, LEARNED_LINK.name, evaluate_link(tx.read(LEARNED_LINK), test_reviews)
        )
