"""Splits pairwise comparisons within groups into bounded-size tiles to spread skewed groups across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from streamtally.llm.hot_keys import salted_join
from streamtally.llm.staging import ScratchDir

# A few probes are cheap to replicate, so their block gets smaller tiles, sized at this multiple of the probe weight.
_WEIGHT_PER_PROBE = 8


def assign_tiles(
    members: DataFrame, weight: Column, max_tile_weight: int, scratch: ScratchDir
) -> DataFrame:
    """Replicate rows so that each ``probe`` is paired with every row of its ``block`` in exactly one ``tile``.

    In that tile, the probe has ``asks`` set and the other row has ``answers`` set. Each side of a tile has a total
    weight of at most roughly ``max_tile_weight``. Non-probe rows need not be compared with each other, so the cost
    of a block with few probes is linear in its row count. Rows are hash-partitioned by ``node``.
    """
    is_probe = col("probe")
    grid_cols = col("across")
    grid_rows = col("down")
    probe_weight = F.sum(weight * is_probe.cast("int"))
    column_weight = least(
        lit(max_tile_weight), greatest(_WEIGHT_PER_PROBE * probe_weight, lit(1))
    )
    grid_shapes = members.groupBy("block").agg(
        ceil(F.sum(weight) / column_weight).alias("across"),
        ceil(probe_weight / max_tile_weight).alias("down"),
        count("*").alias("block_rows"),
    )
    large_blocks = scratch.stage(grid_shapes.filter(grid_cols > 1))
    members_with_grid = salted_join(
        members,
        large_blocks,
        large_blocks.select("block", "block_rows"),
        "left",
        by="node",
    )
    members_with_grid = members_with_grid.fillna(1, ["across", "down"]).filter(
        grid_rows > 0
    )

    row_idx = pmod(xxhash64("node"), grid_rows)
    col_idx = pmod(xxhash64("node"), grid_cols)
    tile_idx = col("number")
    column_tiles = sequence(col_idx, col_idx + (grid_rows - 1) * grid_cols, grid_cols)
    row_tiles = sequence(row_idx * grid_cols, (row_idx + 1) * grid_cols - 1)
    tile_indices = when(is_probe, array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return members_with_grid.withColumn("number", explode(tile_indices)).select(
        *members.columns,
        xxhash64("block", tile_idx).alias("tile"),
        (is_probe & (floor(tile_idx / grid_cols) == row_idx)).alias("asks"),
        (tile_idx % grid_cols == col_idx).alias("answers"),
    )


def partition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition and sort by ``tile`` so that each tile's rows are contiguous, as ``rebatch_by_key`` requires."""
    return df.repartition("tile").sortWithinPartitions("tile")
