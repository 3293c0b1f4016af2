"""Turn raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every stage except the last preserves the input schema,
updating ``text`` and ``n_chars`` and passing all other columns through unchanged, regardless of their names.
Any column may be null, ids need not be unique, texts may be of any length, and empty input gives empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from streamtally.llm import jaccard_join, line_dedup, packing, quality, secret_scan
from streamtally.llm.queries import read_corpus_table, build_training_pieces
from streamtally.llm.staging import ScratchDir, stage
from streamtally.session import session_builder
from streamtally.workspace import new_scratch_path

# Pieces include their token ids here, so use a smaller shard size than usual to limit the data per task.
_PIECES_PER_SHARD = 20_000


def _wrap_documents(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's input columns and nest the full row in a ``document`` struct to avoid name collisions."""
    return docs.select(*required_cols, struct("*").alias("document"))


def _unwrap_with_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    updated_doc = (
        col("document")
        .withField("text", text)
        .withField("n_chars", length(text).cast("long"))
    )
    return wrapped_df.select(updated_doc.alias("document")).select("document.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that fail the rules, including all with null or empty text."""
    cleaned_df = quality.clean_documents(_wrap_documents(docs, "text"))
    return _unwrap_with_text(cleaned_df.filter("kept"), col("clean_text"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, unless that would leave a document with no words.

    An article copied to that many sources is left intact so that near-deduplication can keep one copy of it.
    """
    cleaned_df = line_dedup.remove_boilerplate(
        _wrap_documents(docs, "doc_id", "text", "source")
    )
    has_words = col("text").rlike(quality.WORD_PATTERN)
    return _unwrap_with_text(
        cleaned_df, when(has_words, col("text")).otherwise(col("document.text"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Texts without words are never clustered."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and null text stays null."""
    scanned_df = secret_scan.BlobLedger(
        spark, new_scratch_path(spark, "blob-ledger")
    ).scan(_wrap_documents(docs, "text"))
    return _unwrap_with_text(
        scanned_df, secret_scan.redacted(col("text"), col("findings"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document's pieces with their token ``ids``, contiguous and ordered within each sequence.

    A null or empty text yields a single piece containing only the end-of-text token.
    """
    packed_df = packing.pack_pieces(
        build_training_pieces(docs), shard_pieces=_PIECES_PER_SHARD
    )
    return packed_df.sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with ScratchDir(spark) as scratch:
        for stage_fn in cleaning_stages:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="the folder that holds documents.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a new Parquet folder for the packed pieces",
    )
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.data).write.parquet(args.output)
