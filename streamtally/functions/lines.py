"""Human-readable formatting of records, counts, receipts and batch previews."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, concat, lit, when

# Output formats. Downstream tools match on them, so they must not change.
RECORD_FORMAT = "offset = %s, key = %s, value = %s"
COUNT_FORMAT = "(%s,%s)"
RECEIPT_FORMAT = "%s---%s"
FAILED_RECEIPT = "send Fail"
PREVIEW_SEPARATOR = "-------------------------------------------"
PREVIEW_FORMAT = f"{PREVIEW_SEPARATOR}\nTime: %s ms\n{PREVIEW_SEPARATOR}\n%s\n"


def _format_template(template: str, *values: Column) -> Column:
    """Fill ``%s`` placeholders like ``format_string``, using ``concat`` to avoid parsing the template per row."""
    prefix, *suffixes = template.split("%s")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [coalesce(value.cast("string"), lit("null")), lit(suffix)]
    return concat(*parts)


def format_record(offset: Column, key: Column, value: Column) -> Column:
    """Format a record as one unescaped line. A null key or value is rendered as ``null``."""
    return _format_template(RECORD_FORMAT, offset, key, value)


def format_count(word: Column, count: Column) -> Column:
    """Format a word and its count as a pair, such as ``(one,3)``."""
    return _format_template(COUNT_FORMAT, word, count)


def format_receipt(partition: Column, offset: Column) -> Column:
    """Format a message's partition and offset, such as ``0---17``, or ``FAILED_RECEIPT`` if the offset is null."""
    return when(offset.isNull(), FAILED_RECEIPT).otherwise(
        _format_template(RECEIPT_FORMAT, partition, offset)
    )


def format_preview(batch_ms: Column, lines: Column) -> Column:
    """Format an array of count lines under a header showing the batch time."""
    return _format_template(PREVIEW_FORMAT, batch_ms, array_join(lines, "\n"))
