"""Hash keys, hashdiffs and fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between the fields of a hash input. Stored keys and hashdiffs depend on it.
SEPARATOR = "#"


def hash_input(*columns: str, null_token: str | None = None) -> Column:
    """Concatenate the columns with ``SEPARATOR``. Any null makes the result null unless ``null_token`` replaces it."""
    if null_token is None:
        return F.expr(
            "concat({})".format(
                f", '{SEPARATOR}', ".join(f"string(`{column}`)" for column in columns)
            )
        )
    return F.concat_ws(
        SEPARATOR,
        *[
            F.coalesce(F.col(column).cast("string"), F.lit(null_token))
            for column in columns
        ],
    )


def vault_hash(*columns: str, null_token: str | None = None) -> Column:
    """Return the hex MD5 digest of the columns' ``hash_input``."""
    return F.md5(hash_input(*columns, null_token=null_token))


def record_key() -> Column:
    """Return the hash key of a staged row. The same ID in different sources yields different keys."""
    return vault_hash("id", "oid")


def packed_key(column: str) -> Column:
    """Pack a hex hash key into 16 bytes. Other strings are padded beyond 16 bytes to avoid collisions."""
    key = F.col(column)
    return F.when(key.rlike(r"^[0-9a-f]{32}\z"), F.unhex(key)).otherwise(
        F.concat(key, F.lit("#" * 17)).cast("binary")
    )


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the columns that, unlike a hashdiff, is null-safe.

    Use it to reduce shuffle size when values are only compared within one key. Collisions are
    too likely for it to identify rows across a large table.
    """
    hash_args = ", ".join(f"`{column}`, isnull(`{column}`)" for column in columns)
    return F.expr(f"xxhash64({hash_args})")
