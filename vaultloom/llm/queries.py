"""Query entry points for each operator, taking a session and a directory of ``<table>.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.llm.cross_entropy import cross_entropy_difference
from vaultloom.llm.decontamination import find_leaks, flag_leaks
from vaultloom.llm.frames import materialize
from vaultloom.llm.jaccard_join import JaccardJoin
from vaultloom.llm.language_id import identify_language, train_language_model
from vaultloom.llm.main_text import extract_main_text
from vaultloom.llm.mixing import plan_mix
from vaultloom.llm.repeated_bytes import remove_repeated_bytes
from vaultloom.llm.repeated_passages import remove_repeated_passages
from vaultloom.llm.toxicity import flag_toxic, score_toxicity, train_toxicity_model
from vaultloom.session import configure_session


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        f"{str(folder).rstrip('/')}/{table}.parquet"
    )


def cyclic_weights(sources: list[str | None]) -> list[int]:
    """Assign the weights 1, 2 and 3 to sources in round-robin order."""
    return [position % 3 + 1 for position in range(len(sources))]


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix with cyclic source weights."""
    plan = plan_mix(read(spark, sf_dir, "documents"), cyclic_weights)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    docs = read(spark, sf_dir, "documents")
    return flag_leaks(docs, find_leaks(docs, read(spark, sf_dir, "benchmark")))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read(spark, sf_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document; return counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read(spark, sf_dir, "documents").select("doc_id", "text"), window=50
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once; return counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read(spark, sf_dir, "documents").select("doc_id", "text"), length=200
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(
        read(spark, sf_dir, "documents"), shingle_words=3, threshold=0.9
    ).components()


def target_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between models of the high-quality subset and the full corpus."""
    high_quality_labels = read(spark, sf_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read(spark, sf_dir, "documents"), high_quality_labels
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% ``held_out`` split from training.

    ``predicted`` uses a fixed threshold of 0.5, while ``flagged`` uses a per-language threshold.
    """
    docs = read(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    train_labels = read(spark, sf_dir, "labels").filter(~held_out)
    model = train_toxicity_model(docs, train_labels)
    scored = materialize(
        score_toxicity(docs, model).select("doc_id", "lang", "score"), "scores"
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return flag_toxic(scored, train_labels, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )
