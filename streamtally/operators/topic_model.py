"""A naive Bayes topic classifier over hashed word features, trained on a log.

The model is a table of ``feature``, ``topic`` and ``weight``, and a text's score for a topic is the sum
of the weights of its features. Smoothing towards a feature's frequency in the whole log gives a weight of 0
to any feature never observed in a topic, so the table is sparse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from streamtally.functions.text import split_words
from streamtally.workspace import materialize

WORD_FEATURES = 1 << 18

# The weight of the background distribution, as a pseudo-count of observations per feature.
SMOOTHING = 5.0

# Models of up to this many rows (about 100 MB in memory) are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_WEIGHTS = 2_000_000

# The shuffle join salts the most common features to avoid skew. No unsalted feature can account for
# more than 1 / _COMMON_FEATURES of all rows.
_COMMON_FEATURES = 1024
_SALTS = 64

# A bias feature present in every text. Its weights are the topic priors.
_PRIOR = -1

# Weights are scaled to integers so that scores, and therefore near-ties, don't depend on summation order.
_WEIGHT_SCALE = 1_000_000


def _extract_features(rows: DataFrame, num_features: int, *keep_cols: str) -> DataFrame:
    """Explode each ``msg_value`` into one row per ``feature``: the prior, its length bucket and its distinct words."""
    words, term = col("words"), col("term")
    # Words never contain a space, so these two synthetic terms cannot equal a real word.
    prior = lit(" prior")
    length_bucket = concat(
        lit(" length "), floor(2 * log2(size(words) + 1)).cast("string")
    )
    feature = when(term == prior, _PRIOR).otherwise(
        pmod(F.hash(term), lit(num_features))
    )
    return (
        rows.select(*keep_cols, split_words(col("msg_value")).alias("words"))
        .select(
            *keep_cols,
            explode(array_union(array(prior, length_bucket), words)).alias("term"),
        )
        .select(*keep_cols, feature.alias("feature"))
    )


def fit_topic_model(records: DataFrame, num_features: int = WORD_FEATURES) -> DataFrame:
    """Fit the model on the record values, with topics as labels and words hashed into ``num_features`` buckets."""
    is_prior = col("feature") == _PRIOR
    features = _extract_features(records, num_features, "topic")
    counts = materialize(
        features.groupBy("feature", "topic").agg(count("*").alias("cnt"))
    )
    topic_sizes = materialize(
        counts.filter(~is_prior).groupBy("topic").agg(F.sum("cnt").alias("size"))
    )
    total_size = topic_sizes.agg(F.sum("size")).first()[0]
    feature_weight = log1p(col("cnt") / (SMOOTHING * col("size") / lit(total_size)))
    weight = when(is_prior, log("cnt")).otherwise(feature_weight)
    return counts.join(topic_sizes, "topic").select(
        "feature", "topic", (weight * _WEIGHT_SCALE).cast("long").alias("weight")
    )


def _best_candidate() -> Column:
    return F.min(struct(-col("score"), "candidate"))["candidate"]


def with_weights(features: DataFrame, model: DataFrame) -> DataFrame:
    """Join each (``seq``, ``feature``) row to every ``candidate`` topic that has a ``weight`` for the feature."""
    weights = model.select("feature", col("topic").alias("candidate"), "weight")
    if weights.count() <= MAX_BROADCAST_WEIGHTS:
        return features.join(broadcast(weights), "feature")
    ranked = features.groupBy("feature").count().orderBy(desc("count"))
    num_salts = when(
        col("feature").isin([row.feature for row in ranked.take(_COMMON_FEATURES)]),
        _SALTS,
    ).otherwise(1)
    salted_weights = weights.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        features.withColumn("salt", pmod(F.hash("seq"), num_salts))
        .join(salted_weights, ["feature", "salt"])
        .drop("salt")
    )


def predict_topics(
    messages: DataFrame, model: DataFrame, num_features: int = WORD_FEATURES
) -> DataFrame:
    """Predict each message's ``proposed_topic`` from its value alone. Ties are broken by ascending topic name."""
    return (
        with_weights(_extract_features(messages, num_features, "seq", "topic"), model)
        .groupBy("seq", "topic", "candidate")
        .agg(F.sum("weight").alias("score"))
        .groupBy("seq", "topic")
        .agg(_best_candidate().alias("proposed_topic"))
    )
