"""Text normalization for names and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_digits(text: str | Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def normalize_nfc(text: Column) -> Column:
    """Normalize non-ASCII text to Unicode NFC. Spark has no built-in for this, so call its bundled ICU."""
    nfc = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), nfc).otherwise(text)


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
