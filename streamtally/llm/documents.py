"""Shared operator helpers for building document keys and passing through the caller's columns."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

# Composite key that identifies a document's content and defines the corpus sort order. Unlike ``doc_id``,
# it is never null, and rows share a key only if both their id and text match.
DOC_KEY = ["doc_no", "doc_version"]

_NULL_ID_SENTINEL = 2**63 - 1


def _bytes_or_empty(text: Column) -> Column:
    return coalesce(text.cast("binary"), lit(b""))


def key_columns(doc_id: Column, text: Column) -> list[Column]:
    """Build the ``DOC_KEY`` columns. Null ids sort last, and documents with the same id are ordered by text hash."""
    text_hash = shiftrightunsigned(xxhash64(_bytes_or_empty(text)), 1)
    version = when(doc_id.isNull(), text_hash).otherwise(-1 - text_hash)
    return [
        coalesce(doc_id.cast("long"), lit(_NULL_ID_SENTINEL)).alias("doc_no"),
        version.alias("doc_version"),
    ]


def doc_id_from_key(key: Column) -> Column:
    """Recover the original ``doc_id`` from a struct with the ``DOC_KEY`` fields."""
    return when(key["doc_version"] < 0, key["doc_no"])


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` as binary, replacing null text with empty bytes."""
    text = col("text")
    return docs.select(
        *key_columns(col("doc_id"), text), _bytes_or_empty(text).alias("text")
    )


def join_as_list(
    texts: DataFrame, records: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Collect ``records`` by ``DOC_KEY`` into the array column ``output_col`` and join it to ``texts``.

    The arrays grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    """
    record_struct = struct(
        *(column for column in records.columns if column not in DOC_KEY)
    )
    return texts.join(
        records.groupBy(*DOC_KEY)
        .agg(collect_list(record_struct).alias(output_col))
        .hint("shuffle_hash"),
        DOC_KEY,
        how,
    )


class CorpusPartitioning(NamedTuple):
    """A plan for splitting a corpus into ``count`` partitions, each with up to roughly ``text_bytes`` of text."""

    count: int
    text_bytes: int


def plan_partitions(
    docs: DataFrame, text_bytes: int | None = None
) -> CorpusPartitioning:
    """Derive the partition count from the total text size, with at least one partition per core.

    The partition size defaults to half of ``spark.sql.files.maxPartitionBytes``, because a task's working
    arrays are several times larger than its text. That setting therefore trades task count against task memory.
    """
    spark = docs.sparkSession
    text_bytes = (
        text_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() // 2
    )
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return CorpusPartitioning(
        max(-(-total_bytes // text_bytes), spark.sparkContext.defaultParallelism),
        text_bytes,
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest all input columns in a single ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"))


def unwrap_rows(wrapped_df: DataFrame, *result_names: str) -> DataFrame:
    """Expand the ``row`` struct and append the result columns. A result replaces an input column of the same name."""
    result_cols = {name.lower(): col(name) for name in result_names}
    input_cols = [
        result_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in wrapped_df.schema["row"].dataType.names
    ]
    return wrapped_df.select(*input_cols, *result_cols.values())
