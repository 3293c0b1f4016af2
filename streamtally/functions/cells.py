"""String encoding of stored offsets: row key ``topic:group``, column family ``offset``, decimal numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    left,
    length,
    lit,
    split,
    substring_index,
    when,
)

OFFSET_FAMILY = "offset"
ROW_KEY_SEPARATOR = ":"

_DECIMAL_PATTERN = r"\A[+-]?[0-9]+\z"


def row_key(topic: Column, group: Column) -> Column:
    """Build the row key for a consumer group's offsets in a topic."""
    return concat(topic, lit(ROW_KEY_SEPARATOR), group)


def row_topic(key: Column) -> Column:
    """Extract the topic, the part of a row key before the first separator."""
    return substring_index(key, ROW_KEY_SEPARATOR, 1)


def row_group(key: Column) -> Column:
    """Extract the group after a row key's first separator, or null if none. Group names may contain separators."""
    return get(split(key, ROW_KEY_SEPARATOR, 2), 1)


def extract_topic(key: Column, group: str) -> Column:
    """Extract the topic from a row key that is known to end with ``group``."""
    return left(key, length(key) - len(ROW_KEY_SEPARATOR + group))


def parse_decimal(text: Column, integer_type: str) -> Column:
    """Parse optionally signed ASCII digits as an integer, returning null for other text or on overflow.

    A cast alone would be too lenient because it accepts surrounding whitespace.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(integer_type))
