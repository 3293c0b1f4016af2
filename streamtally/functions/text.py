"""Tokenization, UTF-8 encoding and size calculation for message text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    rtrim,
    split,
    when,
)


def split_words(text: Column) -> Column:
    """Split text into an array of words.

    The space character is the only delimiter. Leading and repeated spaces produce empty words, and trailing
    spaces are ignored. An empty string yields one empty word, while null or all-space text yields none.
    """
    trimmed = rtrim(text)
    has_words = (trimmed != "") | (text == "")
    return when(has_words, split(trimmed, " ")).otherwise(array().cast("array<string>"))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return text.cast("binary")


def is_damaged(payload: Column) -> Column:
    """Return whether a payload is invalid UTF-8. A null payload returns false."""
    return payload.isNotNull() & ~is_valid_utf8(payload.cast("string"))


def payload_bytes(
    key: Column | str = "msg_key", value: Column | str = "msg_value"
) -> Column:
    """Return the combined size of the key and value in bytes, counting null as 0."""
    key_size, value_size = (
        coalesce(octet_length(column), lit(0)) for column in (key, value)
    )
    return key_size.cast("long") + value_size
