"""Toxicity scoring with a convolutional network and per-language decision thresholds.

The network is trained on a sample of the labelled documents, with configurable size limits, and then
broadcast to score each full text without a shuffle. A score depends only on the text. The number of
training examples varies by language, so each language's threshold is tuned on all of its labelled
documents outside the training sample.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.llm.convnet import ConvNet, ConvNetConfig, hash_words, sigmoid, train
from vaultloom.llm.frames import with_batch_columns, attach, split_batches, materialize
from vaultloom.operators.relational import union_by_name

# Hold out one in N labelled texts from training, so some are always available for threshold tuning.
HOLDOUT_MODULUS = 10
THRESHOLD_STEPS = 1000


class ToxicityModel(NamedTuple):
    """A trained network, with the ``doc_id`` and ``text_hash`` of its training ``sample``."""

    net: ConvNet
    sample: DataFrame


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = 5000,
    max_bytes_per_label: int = 12 << 20,
    shape: ConvNetConfig = ConvNetConfig(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Distinct texts are sampled by hash until a label reaches ``max_rows_per_label`` or ``max_bytes_per_label``,
    which limit the data collected to the driver. Null ids, texts and labels are ignored, and conflicting
    labels resolve to 1. Without examples of both labels, every text gets the same score.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    labelled = (
        texts.withColumn("bytes", F.octet_length("text"))
        .drop("text")
        .join(_aggregate_labels(labels), "doc_id")
    )
    eligible = labelled.filter(
        (F.col("bytes") <= max_bytes_per_label)
        & (F.col("text_hash") % HOLDOUT_MODULUS != 0)
    )
    agg_exprs = F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    deduplicated = materialize(
        eligible.groupBy("text_hash", "bytes").agg(*agg_exprs), "labelled"
    )
    sample_order = F.xxhash64(F.lit(seed), "text_hash")
    sampled = union_by_name(
        *[
            deduplicated.filter(f"toxic = {label}")
            .orderBy(sample_order)
            .limit(max_rows_per_label)
            for label in (0, 1)
        ]
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy(sample_order)
    )
    sampled = sampled.withColumn("filled", cumulative_bytes).filter(
        F.col("filled") <= max_bytes_per_label
    )
    training_sample = materialize(
        sampled.select("doc_id", "text_hash", "toxic"), "sample"
    )

    collected = (
        texts.join(F.broadcast(training_sample), ["doc_id", "text_hash"])
        .distinct()
        .toArrow()
    )
    hashed_texts = [
        text
        for batch in split_batches(collected.to_batches())
        for text in hash_words(batch["text"])
    ]
    sort_indices = np.argsort(collected["text_hash"].to_numpy())
    targets = collected["toxic"].to_numpy()
    return ToxicityModel(
        train(
            [hashed_texts[i] for i in sort_indices], targets[sort_indices], shape, seed
        ),
        training_sample,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1 to each row. Null texts and texts without terms all get the same low score."""
    broadcast_net = docs.sparkSession.sparkContext.broadcast(tuple(model.net))

    def score_batch(texts: pa.Array) -> Sequence:
        net = ConvNet(*broadcast_net.value)
        return [sigmoid(np.array([net.logit(text) for text in hash_words(texts)]))]

    return with_batch_columns(docs, score_batch, "score double", "text")


def flag_toxic(
    scored: DataFrame, labels: DataFrame, model: ToxicityModel, min_examples: int = 10
) -> DataFrame:
    """Add the per-language ``threshold`` and a ``flagged`` column to rows with ``doc_id``, ``lang`` and ``score``.

    The threshold maximizes F1 on the labelled rows outside the training sample; ties go to the value
    closest to 0.5. A language with fewer than ``min_examples`` of either label falls back to the global
    threshold across all languages, and then to 0.5. A null ``lang`` is treated as its own language.
    """
    holdout_labels = _aggregate_labels(labels).join(model.sample, "doc_id", "left_anti")
    score_bin = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    )
    holdout_scores = scored.select("doc_id", "lang", score_bin.alias("step")).join(
        holdout_labels, "doc_id"
    )
    histogram = holdout_scores.groupBy("lang", "step").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("rows")
    )
    histogram = materialize(histogram, "scores")
    global_best = _select_best_thresholds(
        histogram.withColumn("lang", F.lit("")), min_examples
    ).first()
    joined, lookup_col = attach(
        scored,
        materialize(_select_best_thresholds(histogram, min_examples), "thresholds"),
        {"lang": F.col("lang")},
    )
    threshold = F.coalesce(
        F.col(lookup_col)["threshold"],
        F.lit(global_best.threshold if global_best else 0.5),
    )
    return joined.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    ).drop(lookup_col)


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    toxic = F.col("toxic").cast("int")
    return (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )


def _select_best_thresholds(histogram: DataFrame, min_examples: int) -> DataFrame:
    steps_expr = f"explode(sequence(0L, {THRESHOLD_STEPS - 1})) AS step"
    grid = (
        histogram.select("lang")
        .distinct()
        .selectExpr("lang", steps_expr, "0L AS toxic", "0L AS rows")
    )
    lang_window = Window.partitionBy("lang")
    totals = {
        "all_toxic": F.sum("toxic").over(lang_window),
        "all_rows": F.sum("rows").over(lang_window),
    }
    has_min_examples = F.least(
        "all_toxic", F.col("all_rows") - F.col("all_toxic")
    ) >= max(min_examples, 1)
    cumulative_window = lang_window.orderBy(F.desc("step"))
    f1 = (
        2
        * F.sum("toxic").over(cumulative_window)
        / (F.sum("rows").over(cumulative_window) + F.col("all_toxic"))
    )
    threshold = (F.col("step") / THRESHOLD_STEPS).alias("threshold")
    candidates = (
        union_by_name(histogram, grid)
        .withColumns(totals)
        .filter(has_min_examples)
        .select("lang", f1.alias("f1"), threshold)
    )
    best = F.max(F.struct("f1", -F.abs(F.col("threshold") - 0.5), "threshold"))
    return candidates.groupBy("lang").agg(best["threshold"].alias("threshold"))
