"""State store of seen IDs for exact stream deduplication, regardless of how late duplicates arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col

from streamtally.functions import bitmaps
from streamtally.sources.batches import SortedTable


class SeenIdStore:
    """Tracks the integer IDs seen so far per ``scope``, a mapping of grouping column names to their types.

    IDs are stored as bitmaps, and each batch reads only the bitmaps near its own in sort order. The table is sorted
    by ID slot by default. If IDs are unrelated across scopes, set ``sorted_by`` to a time column in the scope.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_column: str,
        scope: Mapping[str, str],
        sorted_by: str = "slot",
    ) -> None:
        self._id = id_column
        self._scope = list(scope)
        schema = ", ".join(
            [
                *(f"{name} {data_type}" for name, data_type in scope.items()),
                "slot BIGINT, mask BIGINT",
            ]
        )
        self._table = SortedTable(spark, path, schema, self._merge, sorted_by)

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's IDs and return the rows not seen in earlier batches. The batch must have no duplicates."""
        id_col = col(self._id)
        slotted_df = batch_df.withColumn("slot", bitmaps.slot_of(id_col))
        self._table.write(
            self._merge(slotted_df.withColumn("mask", bitmaps.bit_mask(id_col))),
            batch_id,
        )
        seen_bitmaps = self._table.read_near_last_write(before=batch_id)
        is_new = ~bitmaps.holds(col("mask"), id_col)
        return (
            slotted_df.join(seen_bitmaps, [*self._scope, "slot"], "left")
            .filter(is_new)
            .select(*batch_df.columns)
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._scope, "slot").agg(bit_or("mask").alias("mask"))
