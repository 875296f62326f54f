"""Machine learning queries for record matching and deletion risk prediction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultloom.learning import deletion_risk, supervised, unify, unsupervised
from vaultloom.learning.comparisons import REVIEWS
from vaultloom.model import CLIENT
from vaultloom.queries.common import AS_OF_TIME, NEXT_RUN
from vaultloom.sources.table_folder import create_scratch_warehouse

# Train/test cutoff: reviews labeled at or after this time are held out of training.
TEST_FROM = datetime(2024, 8, 1)


def match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each review with a matching model trained on data steward labels from before ``TEST_FROM``."""
    return supervised.score_reviews(
        create_scratch_warehouse(spark, folder, REVIEWS, CLIENT.satellite), TEST_FROM
    )


def match_model_unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    """Score each reviewed pair with an unsupervised matching model."""
    warehouse = create_scratch_warehouse(spark, folder, REVIEWS, CLIENT.satellite)
    return unsupervised.score_pairs_unsupervised(warehouse, warehouse.read(REVIEWS))


def learned_same_as_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a same-as link for all clients from the clusters merged by the matching model."""
    warehouse = create_scratch_warehouse(
        spark, folder, REVIEWS, CLIENT.hub, CLIENT.satellite
    )
    unify.load_learned_link(warehouse, NEXT_RUN, TEST_FROM)
    return warehouse.read(unify.LEARNED_LINK)


def deletion_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's predicted deletion risk as of ``AS_OF_TIME`` and the actual outcome."""
    warehouse = create_scratch_warehouse(spark, folder, CLIENT.satellite)
    deletion_risk.train_risk_model(warehouse, AS_OF_TIME)
    return deletion_risk.score_risk(warehouse, AS_OF_TIME)
