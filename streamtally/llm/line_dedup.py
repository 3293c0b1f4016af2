"""Boilerplate removal: drop lines that occur on many distinct sites.

Raw line frequency is a poor signal, since one site may repeat its own text on every page. Everything
here runs in the JVM. Lines are shuffled as 128-bit hashes, and texts are shuffled at most once.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from streamtally.llm.documents import DOC_KEY, wrap_rows, key_columns, unwrap_rows
from streamtally.llm.hot_keys import is_hot_key, salted_join
from streamtally.llm.staging import ScratchDir, stage

MIN_SITES = 10

# Each HyperLogLog sketch has 2**SKETCH_BITS registers.
SKETCH_BITS = 10

# An estimate within this many standard errors of the threshold is replaced by an exact count.
_SKETCH_ERROR_MARGIN = 6

_WHITESPACE = " \t\x0b\x0c\r"


def extract_line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return the document key, ``site``, ``line_no`` and ``line_hash`` of each non-blank line, hashed after trimming."""
    keyed = docs.select(
        *key_columns(col("doc_id"), col("text")),
        col(site).cast("string").alias("site"),
        "text"
    )
    lines = keyed.select(
        *DOC_KEY, "site", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(_WHITESPACE))
    return lines.filter(trimmed != "").select(
        *DOC_KEY, "site", "line_no", unhex(md5(trimmed)).alias("line_hash")
    )


def build_site_sketches(
    occurrences: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Aggregate a HyperLogLog ``sketch`` of the sites and ``n_occurrences`` for each ``line_hash``.

    Each task shuffles one sketch per line, however common the line is. Sketches from several crawls can be
    merged with ``hll_union_agg``.
    """
    # Hash the site because sketches ignore the empty string, which is a valid site here.
    site_hash = when(col("site").isNotNull(), xxhash64("site"))
    return occurrences.groupBy("line_hash").agg(
        hll_sketch_agg(site_hash, sketch_bits).alias("sketch"),
        count("*").alias("n_occurrences"),
    )


def _compute_line_stats(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return a superset of ``find_boilerplate_lines`` that includes lines on few sites but frequent enough to need salting."""
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = math.ceil(
        min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    n_sites = col("n_sites")
    line_cols = ["line_hash", "n_occurrences"]
    estimates = build_site_sketches(occurrences, sketch_bits).select(
        *line_cols, hll_sketch_estimate("sketch").alias("n_sites")
    )
    with ScratchDir(occurrences.sparkSession) as scratch:
        candidates = scratch.stage(
            estimates.filter(
                (n_sites >= min_sites - margin) | is_hot_key("n_occurrences")
            )
        )
        is_borderline = n_sites.between(min_sites - margin, min_sites + margin - 1)
        borderline = salted_join(
            occurrences,
            candidates.filter(is_borderline),
            candidates.select(line_cols),
            strategy="merge",
        )
        exact_counts = borderline.groupBy(*line_cols).agg(
            count_distinct("site").alias("n_sites"), lit(True).alias("exact")
        )
        return stage(
            candidates.filter(~is_borderline)
            .withColumn("exact", lit(False))
            .unionByName(exact_counts)
        )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find the lines that occur on at least ``min_sites`` distinct sites.

    Returns ``line_hash``, ``n_occurrences``, ``n_sites`` and ``exact``, which is false if ``n_sites`` is an estimate.
    """
    return _compute_line_stats(occurrences, min_sites, sketch_bits).filter(
        col("n_sites") >= min_sites
    )


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove from every ``text`` the lines that occur on at least ``min_sites`` distinct values of ``site``.

    Lines of any length are compared after trimming whitespace, and blank lines are preserved. Every row is
    returned with its other columns, plus ``n_lines`` and ``n_removed_lines``, which replace existing columns
    of the same name. Null sites and duplicate rows do not increase a line's site count, but those documents
    are still cleaned. A null text stays null and has zero lines. Ids may be null or duplicated.
    Empty input gives an empty result.
    """
    occurrences = extract_line_occurrences(docs, site)
    line_stats = _compute_line_stats(occurrences, min_sites, sketch_bits)
    boilerplate = line_stats.filter(col("n_sites") >= min_sites)
    matches = salted_join(
        occurrences,
        boilerplate,
        line_stats.select("line_hash", "n_occurrences"),
        strategy="merge",
    )
    removals = stage(
        matches.groupBy(*DOC_KEY).agg(collect_set("line_no").alias("removed"))
    )

    text = col("row.text")
    lines = col("lines")
    removed = col("removed")
    keyed = wrap_rows(docs).select("row", *key_columns(col("row.doc_id"), text))
    # The removals grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    joined = keyed.join(removals.hint("shuffle_hash"), DOC_KEY, "left").withColumn(
        "lines", split(text, "\n")
    )
    retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), removed)
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: get(lines, line_no)), "\n"
    )
    results = struct(
        when(removed.isNotNull(), cleaned_text).otherwise(text).alias("text"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size(removed), lit(0)).cast("long").alias("n_removed_lines"),
    )
    # The inline generator ensures the text is split only once, whichever result columns a caller selects or filters on.
    return unwrap_rows(
        joined.select("row", inline(array(results))),
        "text",
        "n_lines",
        "n_removed_lines",
    )
