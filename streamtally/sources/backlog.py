"""Stage a backlog in offset buckets so that each step can use partition pruning instead of a full scan."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from streamtally import filesystem
from streamtally.operators.seeking import OffsetStep, filter_records_between
from streamtally.schemas import PARTITION_KEYS, POSITION_KEYS
from streamtally.workspace import new_scratch_path

# A bucket is an aligned offset range as wide as the maximum step size. Its directory is named after its first offset.
_BUCKET_COLUMN = "stretch"


@dataclass(frozen=True)
class BucketedBacklog:
    """Records stored in one directory per bucket of ``width`` offsets."""

    records: DataFrame
    width: int

    def read(self, step: OffsetStep) -> DataFrame:
        """Read a step's records. In each partition, a step spans only the buckets of its first and last offsets."""
        boundary_offsets = [
            *step.starts.values(),
            *(end - 1 for end in step.ends.values()),
        ]
        buckets = {offset - offset % self.width for offset in boundary_offsets}
        return filter_records_between(
            self.records.filter(col(_BUCKET_COLUMN).isin(buckets)).drop(_BUCKET_COLUMN),
            *step
        )


@contextmanager
def staged(
    records: DataFrame, steps: Sequence[OffsetStep], width: int
) -> Iterator[BucketedBacklog]:
    """Stage records in the shared scratch directory and delete them on exit. Steps may span up to ``width`` offsets."""
    spark = records.sparkSession
    offset = col("log_offset")
    path = new_scratch_path(spark, "backlog")
    bucketed = records.withColumn(_BUCKET_COLUMN, offset - pmod(offset, lit(width)))
    repartitioned = bucketed.repartition(
        sum(len(step.starts) for step in steps), *PARTITION_KEYS, _BUCKET_COLUMN
    )
    try:
        repartitioned.sortWithinPartitions(
            _BUCKET_COLUMN, *POSITION_KEYS
        ).write.partitionBy(_BUCKET_COLUMN).parquet(path)
        yield BucketedBacklog(spark.read.schema(bucketed.schema).parquet(path), width)
    finally:
        filesystem.remove_temp_dir(spark, path)
