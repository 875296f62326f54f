"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.session import create_literal_df

Rows = list[tuple[int | None, str | None]]

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "anchor",
    "count",
    "digest",
    "draw",
    "first",
    "node",
    "rows",
    "size",
    "start",
    "text_hash",
    "a.b c",
)


def random_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> Rows:
    """Return edge cases: null, empty, periodic and very long texts; null, negative and shared IDs; duplicate rows."""
    shared_text = " ".join(random_words(901, 70))
    long_doc_words = random_words(902, 60_000, 10**6)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "solo"),
        (9005, "SOLO\n"),
        (9006, "naïve café 日本語 \U0001f642 \x00 " * 12),
        (9007, "ha " * 400),
        (9008, "ha\n" * 90 + "ho"),
        (-5, "lead " + shared_text),
        (None, shared_text + " tail"),
        (None, None),
        (9009, " ".join(random_words(903, 60))),
        (9009, " ".join(random_words(903, 60))),
        (9010, " ".join(random_words(904, 30))),
        (9010, shared_text.replace(" ", " \t")),
        (9000, " ".join(random_words(904, 30))),
        (9011, " ".join(long_doc_words)),
        (1 << 40, " ".join(long_doc_words[32_700:32_900] + long_doc_words[-80:])),
    ]


def overlapping_text_rows(seed: int, count: int) -> Rows:
    """Generate texts from random words and slices of a few shared passages; about a third contain the same line."""
    rng = random.Random(seed)
    passages = [random_words(seed * 100 + i, 40) for i in range(5)]
    rows = []
    for doc_id in rng.sample(range(5 * count), count):
        words = random_words(seed * 1000 + doc_id, rng.randrange(12)) + (
            random_words(7, 9) if doc_id % 3 == 0 else []
        )
        for _ in range(rng.randrange(3)):
            start = rng.randrange(20)
            words += rng.choice(passages)[
                start : start + rng.randrange(30)
            ] + random_words(rng.randrange(10**6), 3, 4)
        rows.append((doc_id, "".join(word + rng.choice("     \n") for word in words)))
    return rows


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding extra columns to test for name collisions."""
    return create_literal_df(spark, rows, schema).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def preserves_extra_columns(rows: list) -> bool:
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
