"""Training, scoring, persistence and evaluation of a logistic regression over categorical features."""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.model import Table
from vaultloom.operators.relational import union_by_name
from vaultloom.session import create_literal_df, materialize
from vaultloom.sources.warehouse import Transaction, View, Warehouse

HASHED_FEATURES = 2**14

# Strength of the Gaussian prior (L2 regularization) on each weight, in equivalent rows.
PRIOR_ROWS = 2.0

SCORE_DIGITS = 6
HISTOGRAM_BINS = 10_000

MODEL_QUALITY = Table(
    "model_quality",
    "model string, positives bigint, negatives bigint, auc double, precision double, recall double",
)


class QualityMetrics(NamedTuple):
    """Binary classification metrics. Precision and recall treat scores of 0.5 or higher as positive."""

    positives: int
    negatives: int
    auc: float | None
    precision: float | None
    recall: float | None


def train(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a model to rows with string ``features`` and a ``label`` of 0 or 1.

    One row with null features is added per label, so training succeeds even on empty input.
    """
    counts = examples.groupBy(*features, "label").agg(F.count("*").alias("weight"))
    pseudocounts = create_literal_df(
        examples.sparkSession, [(0, 1), (1, 1)], "label int, weight bigint"
    )
    # Sort within a single partition so the fitted weights are deterministic.
    patterns = materialize(
        union_by_name(counts, pseudocounts)
        .repartition(1)
        .sortWithinPartitions(*features, "label"),
        "patterns",
    )
    total_weight = patterns.agg(F.sum("weight")).first()[0]
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_ROWS / total_weight,
        standardization=False,
        tol=1e-4,
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(patterns))])


def score(model: PipelineModel, rows: DataFrame, score_column: str) -> DataFrame:
    """Add the predicted probability of label 1 as ``score_column``."""
    probability = F.round(vector_to_array("probability")[1], SCORE_DIGITS)
    return model.transform(rows).select(*rows.columns, probability.alias(score_column))


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save the model to a new folder and register it as the current version of ``name``."""
    folder = f"{warehouse.location}/_models/{name}/{uuid4().hex}"
    model.save(folder)
    with warehouse.transaction() as tx:
        tx.marks[f"model/{name}"] = folder


def load_model(view: View, name: str) -> PipelineModel:
    return PipelineModel.load(view.marks[f"model/{name}"])


def evaluate_scores(
    scored: DataFrame, score_column: str, label_column: str
) -> QualityMetrics:
    """Compute AUC, precision and recall from a per-label histogram of scores between 0 and 1."""
    label = F.col(label_column)
    histogram = (
        scored.groupBy(F.floor(F.col(score_column) * HISTOGRAM_BINS).alias("bin"))
        .agg(F.count_if(label == 1), F.count_if(label == 0))
        .collect()
    )
    positives = negatives = concordant_pairs = true_positives = predicted_positives = 0
    for bin_index, bin_positives, bin_negatives in sorted(histogram):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        if bin_index >= HISTOGRAM_BINS / 2:
            true_positives = true_positives + bin_positives
            predicted_positives = predicted_positives + bin_positives + bin_negatives

    def safe_divide(numerator: float, denominator: int) -> float | None:
        return numerator / denominator if denominator else None

    auc = safe_divide(concordant_pairs, positives * negatives)
    return QualityMetrics(
        positives,
        negatives,
        auc,
        safe_divide(true_positives, predicted_positives),
        safe_divide(true_positives, positives),
    )


def write_quality_metrics(tx: Transaction, name: str, metrics: QualityMetrics) -> None:
    tx.append(
        MODEL_QUALITY,
        create_literal_df(tx.spark, [(name, *metrics)], MODEL_QUALITY.schema),
    )
