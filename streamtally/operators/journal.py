"""Audits of past runs, based on the journal of offset ranges claimed by each batch.

A job that commits offsets before processing loses a range when it crashes, and reprocesses a range when a
commit is lost. These operators measure both cases and compute corrections for the word counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from streamtally.functions.clock import MINUTE_MS, SECOND_MS, period_start
from streamtally.operators.counting import count_words, explode_words
from streamtally.operators.neighbours import find_runs
from streamtally.operators.offsets import (
    count_records_from_boundaries,
    explode_range_boundaries,
    with_record_count,
)
from streamtally.operators.ordered import (
    aggregate_preceding,
    max_aggregate,
    integer_bucket_levels,
    total,
)
from streamtally.operators.range_join import (
    split_ranges_by_block,
    join_records_to_ranges,
    reduce_range_overlap,
)
from streamtally.schemas import PARTITION_KEYS, POSITION_KEYS, READER_KEYS
from streamtally.workspace import materialize

_RANGE_COLUMNS = ("from_offset", "until_offset")
_RUN_KEY_COLUMNS = ("run_id", "group_id", "topic")


def _is_finished() -> Column:
    return col("finished_ms").isNotNull()


def _claims(journal: DataFrame) -> DataFrame:
    """Deduplicate journal entries and drop empty or reversed ranges, which cover no offsets."""
    return journal.filter(col("from_offset") < col("until_offset")).distinct()


def compute_offset_coverage(journal: DataFrame) -> DataFrame:
    """Split each consumer's offsets into ranges by the number of ``finished`` and ``crashed`` batches covering them.

    The boundaries of adjacent batches cancel out, so the number of ranges grows with the number of
    incidents rather than the number of batches.
    """
    sign = col("sign")
    boundary_deltas = (
        explode_range_boundaries(_claims(journal))
        .groupBy(*READER_KEYS, col("edge").alias("until_offset"))
        .agg(
            F.sum(when(_is_finished(), sign).otherwise(0)).alias("finished_step"),
            F.sum(when(_is_finished(), 0).otherwise(sign)).alias("crashed_step"),
        )
        .filter((col("finished_step") != 0) | (col("crashed_step") != 0))
    )
    coverage_df = aggregate_preceding(
        materialize(boundary_deltas),
        READER_KEYS,
        integer_bucket_levels(col("until_offset")),
        from_offset=max_aggregate(col("until_offset")),
        finished=total(col("finished_step")),
        crashed=total(col("crashed_step")),
    )
    return coverage_df.filter(col("from_offset").isNotNull()).select(
        *READER_KEYS, *_RANGE_COLUMNS, "finished", "crashed"
    )


def _is_lost() -> Column:
    return (col("finished") == 0) & (col("crashed") > 0)


def find_lost_ranges(journal: DataFrame, records: DataFrame) -> DataFrame:
    """Return the maximal offset ranges claimed only by crashed batches, with their record counts."""
    lost_ranges = find_runs(
        compute_offset_coverage(journal).withColumn("lost", _is_lost()),
        READER_KEYS,
        order="from_offset",
        value="lost",
        wanted=col("lost"),
        until_offset=max_aggregate(col("until_offset")),
    )
    return with_record_count(
        materialize(lost_ranges.select(*READER_KEYS, *_RANGE_COLUMNS)), records
    )


def audit_delivery(journal: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records within each consumer's journal bounds that were processed never, once or repeatedly."""
    processed_ranges = compute_offset_coverage(journal).filter(col("finished") > 0)
    delivery_kind = when(col("finished") == 1, "once").otherwise("repeated")
    bounds = journal.groupBy(*READER_KEYS).agg(
        F.min("from_offset").alias("from_offset"),
        greatest(F.min("from_offset"), F.max("until_offset")).alias("until_offset"),
        lit("all").alias("kind"),
    )
    ranges = materialize(
        bounds.unionByName(
            processed_ranges.select(
                *READER_KEYS, *_RANGE_COLUMNS, delivery_kind.alias("kind")
            )
        )
    )

    def sum_records(kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col("record_count")).otherwise(0))

    return (
        count_records_from_boundaries(
            explode_range_boundaries(ranges), records, *READER_KEYS, "kind"
        )
        .groupBy(*READER_KEYS)
        .agg(
            (sum_records("all") - sum_records("once") - sum_records("repeated")).alias(
                "never_records"
            ),
            sum_records("once").alias("once_records"),
            sum_records("repeated").alias("repeated_records"),
        )
    )


def summarize_runs(journal: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize each run's total, unfinished and slow batches, maximum delay and processed record count.

    A batch is slow if its delay exceeds the batch interval.
    """
    delay_ms = col("finished_ms") - col("batch_ms")
    run_stats = (
        journal.groupBy(*_RUN_KEY_COLUMNS, "batch_ms")
        .agg(
            bool_or(~_is_finished()).alias("unfinished"),
            bool_or(delay_ms > col("interval_s").cast("long") * SECOND_MS).alias(
                "slow"
            ),
            F.max(delay_ms).alias("delay_ms"),
        )
        .groupBy(*_RUN_KEY_COLUMNS)
        .agg(
            count("*").alias("batch_count"),
            count_if("unfinished").alias("unfinished_batches"),
            count_if("slow").alias("slow_batches"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )
    # The boundaries between a run's consecutive batches cancel out, leaving few offsets to look up.
    boundaries = materialize(
        explode_range_boundaries(_claims(journal.filter(_is_finished())))
        .groupBy(*_RUN_KEY_COLUMNS, "partition_no", "edge")
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )
    return run_stats.join(
        count_records_from_boundaries(boundaries, records, *_RUN_KEY_COLUMNS),
        list(_RUN_KEY_COLUMNS),
        "left",
    ).fillna(0, ["record_count"])


def replay_counts(journal: DataFrame, records: DataFrame, group_id: str) -> DataFrame:
    """Recompute the word counts of every batch a consumer group planned, including unfinished batches."""
    ranges = _claims(journal.filter(col("group_id") == group_id)).select(
        "run_id", "batch_ms", *PARTITION_KEYS, *_RANGE_COLUMNS
    )
    return count_words(
        join_records_to_ranges(
            records, materialize(split_ranges_by_block(ranges, records))
        ),
        "run_id",
        "batch_ms",
    )


def compute_count_corrections(
    journal: DataFrame, records: DataFrame, group_id: str
) -> DataFrame:
    """Compute the correction per topic and word that makes a group's totals count each claimed record exactly once.

    Only missed or reprocessed records are tokenized, and each of them only once.
    """
    finished_count = col("finished")
    miscounted_ranges = (
        compute_offset_coverage(journal.filter(col("group_id") == group_id))
        .filter(_is_lost() | (finished_count > 1))
        .select(*PARTITION_KEYS, *_RANGE_COLUMNS, "finished")
    )
    return (
        explode_words(
            join_records_to_ranges(
                records, materialize(split_ranges_by_block(miscounted_ranges, records))
            ),
            "topic",
            "finished",
        )
        .groupBy("topic", "word")
        .agg(
            count_if(finished_count == 0).alias("missed_cnt"),
            F.sum(greatest(finished_count - 1, lit(0))).alias("excess_cnt"),
        )
        .withColumn("correction", col("missed_cnt") - col("excess_cnt"))
    )


def compute_record_latencies(
    journal: DataFrame, records: DataFrame, group_id: str
) -> DataFrame:
    """Compute each processed record's ``latency_ms``, from arrival until the group first finished processing it."""
    ranges = journal.filter((col("group_id") == group_id) & _is_finished()).select(
        *PARTITION_KEYS, *_RANGE_COLUMNS, "finished_ms"
    )
    block_ranges = split_ranges_by_block(
        reduce_range_overlap(ranges, "finished_ms"), records
    )
    return (
        join_records_to_ranges(
            records.select(*POSITION_KEYS, "ts_ms"), materialize(block_ranges)
        )
        .groupBy(*POSITION_KEYS, "ts_ms")
        .agg((F.min("finished_ms") - col("ts_ms")).alias("latency_ms"))
    )


def latency_by_minute(latencies: DataFrame) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum latency per topic and arrival minute."""
    group_keys = ["topic", "minute_ms"]
    histogram = materialize(
        latencies.groupBy(
            "topic",
            period_start(col("ts_ms"), MINUTE_MS).alias("minute_ms"),
            "latency_ms",
        ).agg(count("*").alias("records"))
    )
    minute_totals = materialize(
        histogram.groupBy(*group_keys).agg(F.sum("records").alias("record_count"))
    )
    ranked_df = aggregate_preceding(
        histogram,
        group_keys,
        integer_bucket_levels(col("latency_ms")),
        faster=total(col("records")),
    )
    cumulative_count = coalesce("faster", lit(0)) + col("records")

    def percentile(pct: int) -> Column:
        return F.min(
            when(cumulative_count * 100 >= col("record_count") * pct, col("latency_ms"))
        ).alias(f"p{pct}_ms")

    return (
        ranked_df.join(minute_totals, group_keys, "left")
        .groupBy(*group_keys, "record_count")
        .agg(percentile(50), percentile(99), F.max("latency_ms").alias("max_ms"))
    )
