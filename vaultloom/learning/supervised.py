"""Supervised matching of client records, trained on pairs labeled by data stewards."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.learning import classifier
from vaultloom.learning.comparisons import (
    ATTRIBUTES,
    REVIEWS,
    build_client_profiles,
    compare_pairs,
)
from vaultloom.model import CLIENT
from vaultloom.session import materialize
from vaultloom.sources.warehouse import Warehouse

MATCH_MODEL = "client_match"


def split_name(test_from: datetime) -> Column:
    """Assign each review to "train" before ``test_from``, "test" from then on, or "undecided" if unlabeled."""
    is_before_cutoff = F.col("reviewed_at") < timestamp_literal(test_from)
    return (
        F.when(F.col("is_same").isNull(), "undecided")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )


def train_matcher(
    warehouse: Warehouse, comparisons: DataFrame, test_from: datetime
) -> None:
    """Train and save the matcher on the pairs labeled before ``test_from``."""
    examples = comparisons.filter(split_name(test_from) == "train").withColumn(
        "label", F.expr("int(is_same = 1)")
    )
    classifier.save_model(
        warehouse, MATCH_MODEL, classifier.train(examples, ATTRIBUTES)
    )


def score_pairs(warehouse: Warehouse, comparisons: DataFrame) -> DataFrame:
    """Add the saved matcher's ``match_score`` to compared pairs."""
    return classifier.score(
        classifier.load_model(warehouse.view(), MATCH_MODEL), comparisons, "match_score"
    )


def score_reviews(warehouse: Warehouse, test_from: datetime) -> DataFrame:
    """Train the matcher, score every review, and write quality metrics for the test split."""
    reviews = warehouse.read(REVIEWS)
    profiles = build_client_profiles(warehouse.read(CLIENT.satellite), reviews)
    comparisons = materialize(compare_pairs(reviews, profiles), "reviews")
    train_matcher(warehouse, comparisons, test_from)
    scored = score_pairs(warehouse, comparisons).withColumn(
        "split_name", split_name(test_from)
    )
    metrics = classifier.evaluate_scores(
        scored.filter("split_name = 'test'"), "match_score", "is_same"
    )
    with warehouse.transaction() as tx:
        classifier.write_quality_metrics(tx, MATCH_MODEL, metrics)
    return scored.select("review_id", "split_name", "match_score")
