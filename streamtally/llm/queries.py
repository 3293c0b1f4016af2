"""Predefined corpus queries. Each applies one operator to a full table using its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from streamtally.llm import (
    bpe,
    embedding_dedup,
    jaccard_join,
    line_dedup,
    packing,
    paragraph_dedup,
    quality,
    secret_scan,
    suffix_dedup,
    toxicity,
)
from streamtally.llm.staging import ScratchDir, bounded_sample
from streamtally.sources.tables import table_path
from streamtally.workspace import new_scratch_path

_END_OF_DOCUMENT_ID = 0


def read_corpus_table(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a data directory, inferring its schema."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def _load_tokenizer(name: str, tokenizer_dir: str | None) -> bpe.BytePairModel:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"give tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return bpe.BytePairModel(os.path.join(folder, name))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with the training vocabulary and split them into pieces for packing."""
    return packing.tokenize_and_split(
        docs, _load_tokenizer("word_bpe_49k.json", tokenizer_dir), _END_OF_DOCUMENT_ID
    )


def best_fit_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = build_training_pieces(read_corpus_table(spark, sf_dir), tokenizer_dir)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    model = _load_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(read_corpus_table(spark, sf_dir), model), model
    )
    return decoded_df.select(
        "doc_id",
        (octet_length("ids") / bpe.TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def secret_findings(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Return per-document counts and a digest of the base rule findings, plus the spans matched by all rules.

    If ``folder`` points to the ledger of a previous run, only new texts are scanned.
    """
    ledger = secret_scan.BlobLedger(
        spark, folder or new_scratch_path(spark, "blob-ledger")
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    return ledger.scan(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and number of lines removed per rule."""
    return quality.clean_documents(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in quality.LINE_RULES),
    )


def cross_site_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned_df = line_dedup.remove_boilerplate(read_corpus_table(spark, sf_dir))
    return cleaned_df.select("doc_id", "n_lines", "n_removed_lines", "text")


CROSS_SITE_LINE_DEDUP_SQL = f"""
WITH docs AS (SELECT *, row_number() OVER () AS doc, string_split(text, chr(10)) AS parts FROM documents),
numbered AS (SELECT doc, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM docs),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered),
spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= {line_dedup.MIN_SITES} AS shared
    FROM lines GROUP BY content),
cleaned AS (
    SELECT doc, count(*) AS n_lines, count(*) FILTER (shared) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT shared), '') AS text
    FROM lines JOIN spread USING (content) GROUP BY doc)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines, cleaned.text
FROM docs LEFT JOIN cleaned USING (doc)
"""


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, returning per-document counts and a digest of the remaining bytes."""
    return suffix_dedup.remove_repeated_bytes(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def paragraph_minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 50 or more words from each document, regardless of paragraph length."""
    return paragraph_dedup.remove_repeated_passages(read_corpus_table(spark, sf_dir))


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(read_corpus_table(spark, sf_dir))


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links, group and keep flag, using a cosine similarity threshold of 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, sf_dir, "embeddings")
    )


def toxicity_scores(
    spark: SparkSession, sf_dir: str, max_positives: int = toxicity.MAX_POSITIVES
) -> DataFrame:
    """Score each document for toxicity. Labels for 20% of the documents are ``held_out`` for evaluation.

    The remaining labels provide the class prior and the positive examples, of which up to ``max_positives`` are
    used for training. Texts are deduplicated, and count as toxic if any copy is labeled toxic. Labels are never
    used as negative examples.
    """
    docs = read_corpus_table(spark, sf_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels_df = (
        read_corpus_table(spark, sf_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~is_held_out)
    )
    texts_df = docs.select("doc_id", "text", toxicity.text_digest())
    with ScratchDir(spark) as scratch:
        labeled_df = scratch.stage(
            texts_df.join(train_labels_df, "doc_id")
            .groupBy("digest")
            .agg(F.max("toxic").alias("toxic"))
        )
        toxic_digests_df = labeled_df.filter(col("toxic") == 1).select("digest")
        sample_df = bounded_sample(
            toxic_digests_df, toxic_digests_df.count(), max_positives
        )
        positives_df = texts_df.join(broadcast(sample_df), "digest", "left_semi")
        model = toxicity.train_classifier(
            positives_df,
            docs,
            labeled_df.agg(avg("toxic")).first()[0] or 0,
            max_positives,
        )
    return model.score(docs).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
