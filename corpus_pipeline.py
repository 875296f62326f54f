"""Pipeline that filters, deduplicates and samples raw documents into a training mix.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Extra columns pass through, empty input
produces empty output, and nulls and duplicate rows are handled as described in each stage's docstring.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm.decontamination import drop_leaks, find_leaks
from vaultloom.llm.frames import materialize
from vaultloom.llm.jaccard_join import JaccardJoin
from vaultloom.llm.language_id import filter_by_language, train_language_model
from vaultloom.llm.mixing import mix_sources
from vaultloom.llm.queries import cyclic_weights, read
from vaultloom.llm.repeated_passages import deduplicate_passages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or is not confidently classified as a language in ``lang``.

    Classification uses only the text, so a row's own ``lang`` label may be null or incorrect.
    """
    return filter_by_language(docs, train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (5-word shingle Jaccard similarity >= 0.8), keeping the lowest ID per component.

    Duplicate rows are reduced to one. Rows without words never match and are retained.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).survivors()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages also found under a lower ID, drop documents this empties, and recompute ``n_chars``."""
    deduped_df = deduplicate_passages(docs, window=50)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least half of any item in the ``benchmark`` table."""
    return drop_leaks(docs, find_leaks(docs, read(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times, numbered in ``copy``, to match cyclic source weights 1, 2, 3 (nulls last)."""
    return mix_sources(docs, cyclic_weights)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
