"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training aggregates the n-gram counts of all labelled texts into a fixed-size table. Scoring broadcasts
the log-likelihoods and multiplies them by each batch's sparse n-gram counts, so no text is shuffled.
Text is lowercased, and each run of non-letter characters is collapsed to a single space.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm.arrays import HASH_BASE, lengths_to_offsets, run_starts, top_bits
from vaultloom.llm.frames import with_batch_columns, count_buckets, temp_column_name

UNDETERMINED = "und"

# Allows 128 languages at the default number of features and caps the broadcast at 64 MB.
MAX_CELLS = 1 << 24
LETTERS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: the log prior and n-gram feature log-likelihoods of each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int
    feature_bits: int


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = 4,
    feature_bits: int = 17,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model on the rows with non-null ``text`` and ``lang``. Duplicate rows are each counted.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all features.
    Unlike additive smoothing, this penalizes an unseen n-gram equally in high- and low-resource languages.
    """
    labelled_df = docs.select("lang", "text").dropna()
    max_languages = MAX_CELLS >> feature_bits
    language_counts = sorted(
        labelled_df.groupBy("lang").count().take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; use fewer feature bits."
        )
    languages = [language for language, _ in language_counts]
    language_offsets = {
        language: i << feature_bits for i, language in enumerate(languages)
    }

    def iter_buckets(chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        offsets = np.array(
            [language_offsets[language] for language in chunk["lang"].to_pylist()]
        )
        for ngram_rows, features in _iter_ngram_features(
            *_extract_letters(chunk["text"]), max_ngram_length, feature_bits
        ):
            yield offsets[ngram_rows] + features

    ngram_counts = count_buckets(
        labelled_df, iter_buckets, len(languages) << feature_bits
    ).reshape(-1, 1 << feature_bits)
    frequencies = ngram_counts.astype(np.float32) / ngram_counts.sum(
        axis=1, keepdims=True
    ).clip(1).astype(np.float32)
    log_likelihoods = np.log(
        (1 - smoothing) * frequencies + smoothing / (1 << feature_bits)
    )
    doc_counts = np.array([count for _, count in language_counts])
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        max_ngram_length,
        feature_bits,
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add each text's most likely language as ``language_col`` and its posterior probability as ``score_col``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    max_ngram_length = model.longest_gram
    feature_bits = model.feature_bits

    def predict(texts: pa.Array) -> Sequence:
        if not len(log_priors):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        code_points, row_indices = _extract_letters(texts)
        log_scores = np.zeros((len(log_priors), len(texts)))
        for ngram_rows, features in _iter_ngram_features(
            code_points, row_indices, max_ngram_length, feature_bits
        ):
            starts = run_starts(ngram_rows)
            for language_scores, weights in zip(log_scores, broadcast_weights.value):
                language_scores[ngram_rows[starts]] += np.add.reduceat(
                    weights.take(features), starts, dtype=np.float64
                )
        # Every n-gram length covers the same text, so average over lengths to avoid overcounting evidence.
        log_scores = log_scores / max_ngram_length + log_priors[:, None]
        posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
        has_letters = np.diff(run_starts(row_indices), append=len(row_indices)) > 1
        return (
            labels[np.where(has_letters, log_scores.argmax(axis=0), -1)],
            posterior * has_letters,
        )

    return with_batch_columns(
        docs, predict, f"`{language_col}` string, `{score_col}` double", "text"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the original rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts without letters are always dropped.
    If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language_col = temp_column_name()
    score_col = temp_column_name()
    allowed_languages = [
        language
        for language in (model.languages if languages is None else languages)
        if language != UNDETERMINED
    ]
    scored_df = identify_language(docs, model, language_col, score_col)
    return scored_df.filter(
        F.col(language_col).isin(allowed_languages) & (F.col(score_col) >= min_score)
    ).drop(language_col, score_col)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all texts, with one space around each letter run, and their row indices."""
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    row_indices = np.repeat(np.arange(len(padded), dtype=np.int32), np.diff(offsets))
    return (
        np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask],
        row_indices[keep_mask],
    )


def _iter_ngram_features(
    code_points: np.ndarray,
    row_indices: np.ndarray,
    max_ngram_length: int,
    feature_bits: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hashed feature index of every n-gram, in size-bounded chunks sorted by row."""
    for start in range(0, len(code_points), LETTERS_PER_CHUNK):
        chunk = slice(start, start + LETTERS_PER_CHUNK + max_ngram_length - 1)
        chunk_chars = code_points[chunk].astype(np.uint64)
        chunk_rows = row_indices[chunk]
        hashes = np.zeros(min(len(chunk_chars), LETTERS_PER_CHUNK), np.uint64)
        for offset in range(min(max_ngram_length, len(chunk_chars))):
            count = min(len(hashes), len(chunk_chars) - offset)
            hashes = (
                hashes[:count] + chunk_chars[offset : offset + count]
            ) * np.uint64(HASH_BASE)
            same_row = chunk_rows[:count] == chunk_rows[offset : offset + count]
            yield chunk_rows[:count][same_row], top_bits(hashes, feature_bits)[same_row]
