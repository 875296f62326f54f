"""Find names that share a phone and are one or two edits apart, without an all-pairs comparison.

The shorter name of a pair is split into segments. Two edits affect at most two segments, so the rest
appears unchanged in the longer name: the prefix at the start, the suffix at the end, and the middle
shifted by at most two characters. A hash of those parts is the join key, and only the resulting
candidate pairs are compared. No pair is missed for any number of segments. Phones with more names
use more segments, so their candidates must share a larger part of the name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.rows import is_live
from vaultloom.functions.text import extract_digits
from vaultloom.model import CLIENT
from vaultloom.operators.relational import lookup_join
from vaultloom.session import materialize

MAX_EDITS = 2

# The (length difference, shift of the middle part) combinations possible within MAX_EDITS.
ALIGNMENTS = [
    (length_diff, shift)
    for length_diff in range(MAX_EDITS + 1)
    for shift in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
]


def count_names_by_phone(satellite: DataFrame) -> DataFrame:
    """Count the distinct live keys per phone and lowercased name."""
    name, phone = CLIENT.satellite_identity
    rows = satellite.filter(is_live()).select(
        CLIENT.key, extract_digits(phone).alias("phone"), F.lower(name).alias("name")
    )
    valid_rows = rows.filter("phone != '' AND name IS NOT NULL")
    return valid_rows.groupBy("phone", "name").agg(
        F.count_distinct(CLIENT.key).alias("keys")
    )


def _compute_signatures(
    names: DataFrame, alignments: list[tuple[int, int]]
) -> DataFrame:
    """Hash the unedited parts of each name, for every alignment and pair of edited segments (i, j)."""
    alignments_sql = ", ".join(
        f"struct({length_diff}, {shift})" for length_diff, shift in alignments
    )
    combinations = (
        names.selectExpr("*", f"inline(array({alignments_sql})) AS (growth, shift)")
        .withColumn("size", F.expr("bigint(length(name) - growth)"))
        .filter("size >= 0")
        .withColumn("i", F.expr("explode(sequence(0, segments - 2))"))
        .withColumn("j", F.expr("explode(sequence(i + 1, segments - 1))"))
    )

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * size div segments)"

    prefix = f"left(name, {offset_sql('i')})"
    middle = f"substr(name, 1 + greatest({offset_sql('i + 1')} + shift, 0), {offset_sql('j')} - {offset_sql('i + 1')})"
    suffix = f"right(name, int(size) - {offset_sql('j + 1')})"
    return combinations.selectExpr(
        "name_id",
        f"xxhash64(phone, size, i, j, {prefix}, {middle}, {suffix}) AS signature",
    )


def find_similar_names(names: DataFrame) -> DataFrame:
    """Return the name pairs from ``count_names_by_phone`` that share a phone and are one or two edits apart."""
    names = materialize(
        names.withColumn("name_id", F.monotonically_increasing_id()), "names"
    )
    shared_phones = names.groupBy("phone").count().filter("count > 1")
    candidates = lookup_join(
        names,
        shared_phones.selectExpr("phone", "int(ceil(log2(count))) + 2 AS segments"),
        ["phone"],
        "inner",
    )

    shorter_signatures = _compute_signatures(candidates, [(0, 0)]).toDF(
        "shorter_id", "signature"
    )
    matches = (
        _compute_signatures(candidates, ALIGNMENTS)
        .join(shorter_signatures, "signature")
        .filter("name_id != shorter_id")
    )
    pairs = matches.selectExpr(
        "least(name_id, shorter_id) AS one_id",
        "greatest(name_id, shorter_id) AS other_id",
    )
    pairs = pairs.distinct()
    for side in ("one", "other"):
        name_lookup = names.selectExpr(
            f"name_id AS {side}_id", f"struct(name, keys, phone) AS {side}"
        )
        pairs = lookup_join(pairs, name_lookup, [f"{side}_id"], "inner")

    ordered = pairs.filter("one.phone = other.phone").selectExpr(
        "least(one, other) AS l", "greatest(one, other) AS r"
    )
    return ordered.selectExpr(
        "l.phone AS phone_digits",
        "l.name AS left_name",
        "r.name AS right_name",
        f"levenshtein(l.name, r.name, {MAX_EDITS}) AS edit_distance",
        "l.keys AS left_keys",
        "r.keys AS right_keys",
    ).filter("edit_distance > 0")
