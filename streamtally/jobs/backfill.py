"""Backfill per-batch word counts from the stored log, one time range at a time."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit

from streamtally import filesystem
from streamtally.functions.clock import SECOND_MS, period_start
from streamtally.operators.counting import BATCH_COUNTS, count_by_batch
from streamtally.operators.ordered import last_row_per_group
from streamtally.operators.records import ensure_parallelism
from streamtally.sources.batches import BatchTable
from streamtally.sources.tables import create_empty_df

_HOUR_MS = 3600 * SECOND_MS

# A claim maps an hourly partition to the backfill run that wrote it. ``fill`` is null if the hour is now empty.
_CLAIMS_SCHEMA = "hour_ms BIGINT, fill STRING, fill_no BIGINT"


def _get_latest_claims(claims: DataFrame) -> DataFrame:
    return last_row_per_group(claims, ["hour_ms"], ["fill_no"])


def _in_range(column: str, lower_bound: int | None, upper_bound: int | None) -> Column:
    meets_lower_bound = lit(True) if lower_bound is None else col(column) >= lower_bound
    return (
        meets_lower_bound
        if upper_bound is None
        else meets_lower_bound & (col(column) < upper_bound)
    )


class IntervalCountTable:
    """A table of word counts per topic and batch that supports overwriting any range of batches.

    The table is partitioned by hour. A backfill rewrites the affected partitions to a new directory, then
    commits them to a manifest (the claims table), which makes the overwrite atomic. Reads open only the latest
    committed directory for each hour, so they never scan replaced rows; superseded directories can be deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, interval_s: int) -> None:
        self._spark = spark
        self._interval_s = interval_s
        self._counts_path = f"{folder}/counts"
        self._claims = BatchTable(
            spark, f"{folder}/claims", _CLAIMS_SCHEMA, merge=_get_latest_claims
        )

    def fill(
        self,
        records: DataFrame,
        from_ms: int | None = None,
        until_ms: int | None = None,
    ) -> None:
        """Overwrite the batches with ``from_ms <= batch_ms < until_ms``. ``None`` leaves that side unbounded."""
        records_in_range = records.filter(
            _in_range(
                "ts_ms", self._first_arrival(from_ms), self._first_arrival(until_ms)
            )
        )
        affected_claims = self._claims.read().filter(
            _in_range("hour_ms", from_ms and from_ms // _HOUR_MS * _HOUR_MS, until_ms)
        )
        retained_counts = self._read(affected_claims).filter(
            ~_in_range("batch_ms", from_ms, until_ms)
        )
        counts = count_by_batch(
            ensure_parallelism(records_in_range), self._interval_s
        ).unionByName(retained_counts)
        fill_id = uuid.uuid4().hex
        fill_no = self._claims.next_batch_no()
        counts_with_hour = counts.withColumn(
            "hour_ms", period_start(col("batch_ms"), _HOUR_MS)
        )
        counts_with_hour.write.partitionBy("hour_ms").parquet(
            f"{self._counts_path}/{fill_id}"
        )

        child_names = filesystem.list_child_names(
            self._spark, f"{self._counts_path}/{fill_id}"
        )
        hours_json = f"[{','.join(name.removeprefix('hour_ms=') for name in child_names if name.startswith('hour_ms='))}]"
        written_hours = self._spark.range(1, numPartitions=1).select(
            explode(from_json(lit(hours_json), "ARRAY<BIGINT>")).alias("hour_ms"),
            lit(fill_id).alias("fill"),
        )
        claims = affected_claims.select("hour_ms").join(
            written_hours, "hour_ms", "full"
        )
        self._claims.write(claims.withColumn("fill_no", lit(fill_no)), fill_no)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._read(self._claims.read())

    def folders(self) -> list[str]:
        """Return the Parquet directories that contain the current counts, one per hour."""
        return self._folders(self._claims.read())

    def _folders(self, claims: DataFrame) -> list[str]:
        active_claims = sorted(claims.dropna().collect())
        return [
            f"{self._counts_path}/{claim.fill}/hour_ms={claim.hour_ms}"
            for claim in active_claims
        ]

    def _read(self, claims: DataFrame) -> DataFrame:
        if partition_paths := self._folders(claims):
            return self._spark.read.schema(BATCH_COUNTS).parquet(*partition_paths)
        return create_empty_df(self._spark, BATCH_COUNTS)

    def _first_arrival(self, timestamp_ms: int | None) -> int | None:
        """Return the earliest arrival time whose batch triggers at or after a timestamp, for predicate pushdown."""
        if timestamp_ms is None:
            return None
        interval_ms = self._interval_s * SECOND_MS
        return (timestamp_ms - 1) // interval_ms * interval_ms
