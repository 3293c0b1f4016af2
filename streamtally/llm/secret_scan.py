"""Incremental secret scanning, backed by a ledger of previously scanned content.

Each file version is content-addressed by its SHA-256 hash, referred to as its *blob*. The ledger records which
rule versions have run on each blob and what they found. Copied, renamed or restored files are therefore never
rescanned, and when a rule changes, only that rule is rerun over the history.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from streamtally.llm.arrays import Batches
from streamtally.llm.documents import wrap_rows, text_or_empty, unwrap_rows
from streamtally.llm.hot_keys import is_hot_key, salted_join
from streamtally.llm.staging import ScratchDir, releasing_shuffles, stage
from streamtally.sources.batches import BatchTable

_LEDGER_ENTRY_SCHEMA = "blob binary, rules array<string>, hits array<struct<rule: string, start: long, end: long>>"
_HITS_ARROW_TYPE = pa.list_(
    pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports leftmost non-overlapping matches whose ``group`` meets ``min_length``.

    The pattern must be compatible with both RE2, which prefilters blobs, and Python's ``re``, which locates
    the matches. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.min_length}:{self.group}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"\beyJ[\w-]{8,512}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)


def _content_hash(text: Column | str) -> Column:
    return unhex(sha2(text_or_empty(text), 256)).alias("blob")


def _count_blob_copies(versions_df: DataFrame) -> DataFrame:
    """Return each ``blob`` with its row count as ``copies``."""
    return versions_df.groupBy(_content_hash("text")).agg(count("*").alias("copies"))


def _merge_entries(entries: DataFrame) -> DataFrame:
    agg_exprs = (
        array_distinct(flatten(collect_list(name))).alias(name)
        for name in ("rules", "hits")
    )
    return entries.groupBy("blob").agg(*agg_exprs)


def _scan_blobs(pending_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` with the pending rule versions in its ``rules`` column and return ledger entries."""

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            pending_rows = pc.list_parent_indices(batch["rules"])
            pending_rules = batch["rules"].flatten()
            hits: list[list[tuple[str, int, int]]] = [[] for _ in range(batch.num_rows)]
            for rule in rules:
                version = rule.version
                row_indices = pending_rows.filter(
                    pc.equal(pending_rules, version)
                ).to_numpy()
                texts = (
                    batch["text"]
                    if len(row_indices) == batch.num_rows
                    else batch["text"].take(row_indices)
                )
                for idx in np.flatnonzero(
                    pc.match_substring_regex(texts, rule.pattern)
                ):
                    hits[row_indices[idx]] += [
                        (version, *span) for span in rule.spans(texts[idx].as_py())
                    ]
            yield pa.record_batch(
                {
                    "blob": batch["blob"],
                    "rules": batch["rules"],
                    "hits": pa.array(hits, _HITS_ARROW_TYPE),
                }
            )

    return pending_df.mapInArrow(scan_batches, _LEDGER_ENTRY_SCHEMA)


class BlobLedger:
    """A directory-backed record of scanned (blob, rule version) pairs. Supports one writer at a time.

    Stores only the positions of secrets, never their values. Updates are atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and one only for each kind")
        self._table = BatchTable(
            spark, path, _LEDGER_ENTRY_SCHEMA, merge=_merge_entries
        )
        self._rules = tuple(rules)

    def update(self, versions_df: DataFrame) -> int:
        """Scan and record the (``text``, rule) pairs missing from the ledger. Return the number of new pairs."""
        return self._record(versions_df, _count_blob_copies(versions_df))

    def _record(self, versions_df: DataFrame, blob_counts_df: DataFrame) -> int:
        spark = versions_df.sparkSession
        rule_versions = lit([rule.version for rule in self._rules])
        joined_df = blob_counts_df.join(self._table.read(), "blob", "left")
        missing_rules_df = joined_df.select(
            "blob",
            coalesce(array_except(rule_versions, "rules"), rule_versions).alias(
                "rules"
            ),
        )
        with ScratchDir(spark) as scratch, releasing_shuffles(spark):
            unscanned_df = scratch.stage(missing_rules_df.filter(size("rules") > 0))
            num_pairs = unscanned_df.agg(F.sum(size("rules"))).first()[0] or 0
            if num_pairs:
                # Duplicates are dropped map-side, before the shuffle. When few blobs are pending, Spark also
                # pushes the semi-join below the shuffle, so only their texts are shuffled.
                blobs_df = versions_df.select(
                    _content_hash("text"), text_or_empty().alias("text")
                ).dropDuplicates(["blob"])
                pending_df = blobs_df.join(
                    unscanned_df.select("blob"), "blob", "left_semi"
                ).join(unscanned_df, "blob")
                self._table.write(
                    _scan_blobs(pending_df, self._rules), self._table.next_batch_no()
                )
        return num_pairs

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Update the ledger and return every input row with its ``blob`` and ``findings``.

        Each row is a file version with a ``text`` column. Other columns, such as path and commit, are passed
        through unless an output column of the same name overwrites them. Findings are structs of ``kind``,
        ``start`` and ``end`` (in code points), ordered by start and then by rule. Texts are scanned in full,
        and null text is treated as empty. Duplicate rows each receive their findings. Empty input returns an
        empty result and writes nothing.
        """
        rule_versions = lit([rule.version for rule in self._rules])
        kinds = lit([rule.kind for rule in self._rules])

        def to_ranked_hit(hit: Column) -> Column:
            return struct(
                hit.start,
                array_position(rule_versions, hit.rule).cast("int").alias("rank"),
                hit.end,
            )

        def to_finding(hit: Column) -> Column:
            return struct(
                element_at(kinds, hit.rank).alias("kind"),
                hit.start.alias("start"),
                hit.end.alias("end"),
            )

        ranked_hits = transform("hits", to_ranked_hit).cast(
            "array<struct<start: long, rank: int, end: long>>"
        )
        current_findings = transform(
            sort_array(F.filter(ranked_hits, lambda hit: hit.rank > 0)), to_finding
        )
        with ScratchDir(versions_df.sparkSession) as scratch:
            blob_counts_df = scratch.stage(_count_blob_copies(versions_df))
            self._record(versions_df, blob_counts_df)
            findings_df = (
                self._table.read()
                .filter(size("hits") > 0)
                .select("blob", current_findings.alias("findings"))
            )
            lookup_df = stage(
                blob_counts_df.join(findings_df, "blob", "left").filter(
                    col("findings").isNotNull() | is_hot_key("copies")
                )
            )
        # Use a shuffle hash join built on the findings to avoid sorting the texts.
        keyed_df = wrap_rows(versions_df).select("row", _content_hash("row.text"))
        joined_df = salted_join(
            keyed_df,
            lookup_df,
            lookup_df.select("blob", "copies"),
            "left",
            strategy="shuffle_hash",
        )
        return unwrap_rows(
            joined_df.withColumn("findings", coalesce("findings", array())),
            "blob",
            "findings",
        )


def redacted(text: Column, findings: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each finding in the text with ``mask``. Overlapping findings are merged into a single mask."""

    def redact(content: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [content[cursor : span["start"]], mask]
            cursor = max(cursor, span["end"])
        return "".join([*parts, content[cursor:]])

    @arrow_udf("string")
    def redact_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(contents.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [content and redact(content, spans) for content, spans in pairs],
            pa.string(),
        )

    return coalesce(
        redact_udf(when(size(findings) > 0, text_or_empty(text)), findings), text
    )
