"""Comparison vectors for pairs of client records, with one agreement level per attribute."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.text import extract_digits, normalize_whitespace, null_if_empty
from vaultloom.model import CLIENT, VALID_FROM, Table
from vaultloom.operators.relational import lookup_join
from vaultloom.session import run_in_parallel, materialize

REVIEWS = Table(
    "match_reviews",
    "review_id bigint, left_rk string, right_rk string, reviewed_at timestamp_ntz, is_same int",
)

# Term frequency adjustment: a name or phone match is weaker evidence the more people share the value.
# The frequency bucket (the ``*_crowd`` columns) is the floored logarithm of the person count in this base;
# the last bucket is open-ended. People are distinguished by birthday, falling back to city and age, so
# that duplicate records of one client do not inflate the frequency.
FREQUENCY_LOG_BASE = 3
FREQUENCY_BUCKETS = 4
PERSON_HASH_SQL = "if(birthday IS NULL, xxhash64(city, age), xxhash64(birthday))"


def _exact_match_levels(attribute: str) -> dict[str, str]:
    """Build one exact-match level per frequency bucket: ``same``, ``shared_1``, ``shared_2`` and so on."""
    levels = ["same", *[f"shared_{bucket}" for bucket in range(1, FREQUENCY_BUCKETS)]]
    bucket_sql = f"least(greatest(l.{attribute}_crowd, r.{attribute}_crowd), {FREQUENCY_BUCKETS - 1})"
    return {
        level: f"l.{attribute} = r.{attribute} AND {bucket_sql} = {bucket}"
        for bucket, level in enumerate(levels)
    }


# Comparison levels per attribute, strongest first; l and r are the left and right records. The first
# matching level applies. If none matches because a value is null, the level is "unknown".
COMPARISON_LEVELS = {
    "name": {
        **_exact_match_levels("name"),
        "near": "l.words = r.words OR levenshtein(l.name, r.name, 2) >= 0",
        "same_given": "l.given = r.given",
        "same_family": "l.family = r.family",
        "different": "l.name != r.name",
    },
    "phone": {
        **_exact_match_levels("phone"),
        "near": "levenshtein(l.phone, r.phone, 2) >= 0",
        "same_earlier": "l.first_phone IN (r.phone, r.first_phone) OR r.first_phone = l.phone",
        "different": "l.phone != r.phone",
    },
    "city": {
        "same": "l.city = r.city",
        "same_earlier": "l.first_city IN (r.city, r.first_city) OR r.first_city = l.city",
        "different": "l.city != r.city",
    },
    "birthday": {
        "same": "l.birthday = r.birthday",
        "near": """levenshtein(string(l.birthday), string(r.birthday), 1) >= 0
                   OR year(l.birthday) = year(r.birthday)
                   AND month(l.birthday) = day(r.birthday) AND day(l.birthday) = month(r.birthday)""",
        "same_year": "year(l.birthday) = year(r.birthday)",
        "different": "l.birthday != r.birthday",
    },
    "age": {
        "near": "abs(bigint(l.age) - r.age) <= 1",
        "different": "l.age != r.age",
    },
}
ATTRIBUTES = list(COMPARISON_LEVELS)
UNKNOWN = "unknown"


def _pick_non_null(agg_func: str, attribute: str) -> Column:
    """Return the attribute's earliest (min) or latest (max) non-null value, normalized."""
    value = F.expr(
        f"{agg_func}(struct({VALID_FROM}, {attribute})) FILTER (WHERE {attribute} IS NOT NULL).{attribute}"
    )
    if attribute == "phone":
        return null_if_empty(extract_digits(value))
    return (
        null_if_empty(normalize_whitespace(F.lower(value)))
        if attribute in ("name", "city")
        else value
    )


def _bucket_frequent_values(
    records: DataFrame, attribute: str, *also: str
) -> DataFrame:
    """Return the frequency bucket of each combination of ``attribute`` and ``also`` values, omitting bucket 0."""
    grouped = records.dropna(subset=[attribute, *also]).groupBy(attribute, *also)
    counts = grouped.agg(F.count_distinct(F.expr(PERSON_HASH_SQL)).alias("persons"))
    buckets = counts.selectExpr(
        attribute,
        *also,
        f"floor(log({FREQUENCY_LOG_BASE}, persons + 0.5)) AS {attribute}_crowd",
    )
    return materialize(buckets.filter(f"{attribute}_crowd > 0"), "crowds")


def build_client_profiles(
    satellite: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """Return each key's latest normalized attributes as ``profile`` and its first-seen time as ``since``.

    If ``pairs`` is given, only its keys are returned. Frequencies are always computed over all keys. Name
    frequency is counted per phone number, which separates placeholders and companies from common names.
    """
    versions = satellite.withColumnsRenamed(CLIENT.satellite_to_source)
    records = versions.groupBy(CLIENT.key).agg(
        F.min(VALID_FROM).alias("since"),
        *[_pick_non_null("max", name).alias(name) for name in ATTRIBUTES],
        *[
            _pick_non_null("min", name).alias(f"first_{name}")
            for name in ("phone", "city")
        ],
    )
    records = materialize(records, "profiles")
    phone_buckets, name_buckets = run_in_parallel(
        records.sparkSession,
        partial(_bucket_frequent_values, records, "phone"),
        partial(_bucket_frequent_values, records, "name", "phone"),
    )
    enriched = records.join(phone_buckets, "phone", "left").join(
        name_buckets, ["name", "phone"], "left"
    )
    enriched = enriched.fillna(0, ["phone_crowd", "name_crowd"])
    if pairs is not None:
        keys = pairs.selectExpr(
            f"explode(array(left_rk, right_rk)) AS {CLIENT.key}"
        ).distinct()
        enriched = materialize(enriched.join(keys, CLIENT.key, "left_semi"), "profiles")
    profiles = enriched.withColumns(
        {
            "given": F.substring_index("name", " ", 1),
            "family": F.substring_index("name", " ", -1),
            "words": F.array_join(F.sort_array(F.split("name", " ")), " "),
        }
    )
    fields = [name for name in profiles.columns if name not in (CLIENT.key, "since")]
    return profiles.select(CLIENT.key, "since", F.struct(*fields).alias("profile"))


def compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each attribute's comparison level to (``left_rk``, ``right_rk``) pairs. Comparisons are symmetric."""
    joined = pairs
    for key, side in (("left_rk", "l"), ("right_rk", "r")):
        joined = lookup_join(
            joined,
            profiles.selectExpr(f"{CLIENT.key} AS {key}", f"profile AS {side}"),
            [key],
        )
    level_exprs = [
        "CASE {} ELSE '{}' END AS {}".format(
            " ".join(
                f"WHEN {condition} THEN '{level}'"
                for level, condition in conditions.items()
            ),
            UNKNOWN,
            attribute,
        )
        for attribute, conditions in COMPARISON_LEVELS.items()
    ]
    return joined.selectExpr(*pairs.columns, *level_exprs)
