"""Text normalization and hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    java_method,
    length,
    lit,
    lower,
    md5,
    octet_length,
    regexp_replace,
    trim,
    when,
)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def fold(text: Column) -> Column:
    """Lowercase the text, trim leading and trailing spaces, and collapse repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library bundled with Spark. ASCII text skips the ICU call."""
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(octet_length(text) > length(text), normalized).otherwise(text)


def play_hash(session_id: Column, start_time: Column) -> Column:
    """Return a play's hash key: the hex MD5 of its session ID and start time (to the second). Null if either is null.

    The timestamp is cast to a string because `date_format` shifts times that fall in a DST gap of the session time zone.
    """
    return md5(concat(session_id.cast("string"), start_time.cast("string")))
