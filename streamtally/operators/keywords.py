"""Keyword ranking by centrality in the word co-occurrence graph, using TextRank (Mihalcea and Tarau, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from streamtally.functions.text import split_words
from streamtally.workspace import cached, materialize

ITERATIONS = 20
DAMPING = 0.85

# A common word is adjacent to much of the vocabulary, so its edges are split into shards of about this size.
EDGES_PER_SHARD = 100_000

# Iterations between score checkpoints. This bounds both the query plan size and the cost of losing an executor.
CHECKPOINT_INTERVAL = 5


def count_adjacent_word_pairs(records: DataFrame) -> DataFrame:
    """Return each pair of adjacent words, ordered as ``low < high``, with its occurrence count as ``weight``.

    Empty tokens are removed first, so the words on either side of them count as adjacent.
    """
    words = col("words")
    num_pairs = size(words) - 1
    bigrams = arrays_zip(
        F.slice(words, 1, num_pairs).alias("left"),
        F.slice(words, 2, num_pairs).alias("right"),
    )
    return (
        records.select(array_remove(split_words(col("msg_value")), "").alias("words"))
        .select(inline(when(num_pairs > 0, bigrams)))
        .filter(col("left") != col("right"))
        .groupBy(
            least("left", "right").alias("low"), greatest("left", "right").alias("high")
        )
        .agg(count("*").alias("weight"))
    )


def _to_directed_edges(pairs: DataFrame) -> DataFrame:
    forward = struct(col("low").alias("source"), col("high").alias("target"))
    backward = struct(col("high").alias("source"), col("low").alias("target"))
    return pairs.select(inline(array(forward, backward)), "weight")


def _shard_words(pairs: DataFrame, links_per_shard: int) -> DataFrame:
    """Return one row per word and ``shard``. Only *hubs*, words with over ``links_per_shard`` edges, have several.

    ``node`` is the word ID and ``sender`` is the shard ID; they are equal for shard 0. ``neighbours`` is the
    word's degree and ``strength`` is the total weight of its edges.
    """
    nodes = materialize(
        _to_directed_edges(pairs)
        .groupBy(col("source").alias("word"))
        .agg(count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumns(
            {
                "node": monotonically_increasing_id(),
                "shards": ceil(col("neighbours") / links_per_shard),
            }
        )
    )
    extra_shards = materialize(
        nodes.filter(col("shards") > 1)
        .withColumn("shard", explode(sequence(lit(1), col("shards") - 1)))
        .withColumn("sender", -1 - monotonically_increasing_id())
    )
    return nodes.withColumns({"shard": lit(0), "sender": col("node")}).unionByName(
        extra_shards
    )


def _build_weighted_edges(
    pairs: DataFrame, shards: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Build edges from ``sender`` shards to ``target`` nodes, with ``share`` as the fraction of the score sent."""
    shard_counts = hubs.filter(col("shard") == 0).select("word", "shards")

    def join_shards(edges_df: DataFrame, join_col: str, salt_col: str) -> DataFrame:
        """Join one edge endpoint to its word's shard, salting by the other endpoint to avoid skew on hubs."""
        salt = pmod(F.hash(salt_col), coalesce("shards", lit(1)))
        salted_df = (
            edges_df.withColumnRenamed(join_col, "word")
            .join(shard_counts, "word", "left")
            .withColumn("shard", salt)
        )
        return salted_df.drop("shards").join(shards, ["word", "shard"])

    edges_with_target_ids = join_shards(
        _to_directed_edges(pairs), "target", "source"
    ).select("source", col("node").alias("target"), "weight")
    normalized_weight = col("weight") / col("strength")
    return join_shards(edges_with_target_ids, "source", "target").select(
        "sender", "target", normalized_weight.alias("share")
    )


def _choose_edge_partition_count(pairs: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced for small graphs to avoid nearly empty partitions."""
    spark = pairs.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, 2 * pairs.count() // EDGES_PER_SHARD
    )
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _propagate_scores(
    scores: DataFrame, edges: DataFrame, hubs: DataFrame | None, num_partitions: int
) -> DataFrame:
    """Run one TextRank iteration, distributing each word's score to its neighbours in proportion to edge weight."""
    if hubs is None:
        shard_scores = scores.withColumnRenamed("node", "sender")
    else:
        shard_scores = scores.join(hubs, "node", "left").select(
            coalesce("sender", "node").alias("sender"), "score"
        )
    return (
        edges.join(
            shard_scores.repartition(num_partitions, "sender").hint("shuffle_hash"),
            "sender",
        )
        .groupBy(col("target").alias("node"))
        .agg(
            (1 - DAMPING + DAMPING * F.sum(col("score") * col("share"))).alias("score")
        )
    )


def rank_keywords(
    records: DataFrame,
    iterations: int = ITERATIONS,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return the TextRank ``score`` and number of distinct ``neighbours`` for every word that has a neighbour.

    Scores start at 1 and their sum is preserved. Edges are mapped to numeric IDs and partitioned once. After
    that only scores are shuffled: once per iteration, or twice if there are hubs.
    """
    pairs = materialize(count_adjacent_word_pairs(records))
    shards = _shard_words(pairs, links_per_shard)
    nodes = shards.filter(col("shard") == 0)
    hubs = materialize(shards.filter(col("shards") > 1))
    hubs_or_none = None if hubs.isEmpty() else hubs
    num_partitions = _choose_edge_partition_count(pairs)

    scores = nodes.select("node", lit(1.0).alias("score"))
    with cached(
        _build_weighted_edges(pairs, shards, hubs).repartition(num_partitions, "sender")
    ) as edges:
        for iteration in range(1, iterations + 1):
            scores = _propagate_scores(scores, edges, hubs_or_none, num_partitions)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    return nodes.join(scores, "node").select("word", "neighbours", "score")
