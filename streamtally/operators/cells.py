"""Parsing, validation and serialization of offsets stored as versioned text cells.

The latest version of a cell takes precedence, even if its offset is lower than before. A consumer must not
start if any of its cells is malformed, so one malformed cell invalidates the whole row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from streamtally.functions.cells import (
    OFFSET_FAMILY,
    parse_decimal,
    row_group,
    row_key,
    row_topic,
    extract_topic,
)
from streamtally.functions.partitions import partition_numbers
from streamtally.operators.neighbours import with_previous_row
from streamtally.operators.offsets import partition_bounds
from streamtally.operators.ordered import last_row_per_group
from streamtally.schemas import PARTITION_KEYS, READER_KEYS

CELL_KEY_COLUMNS = ("row_key", "cell_family", "qualifier")

# Sentinel for the earliest offset in Kafka's startingOffsets JSON.
EARLIEST = -2


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of every cell, unparsed, across all column families."""
    return last_row_per_group(cells, CELL_KEY_COLUMNS, ["cell_version"])


def _parse_error_reason() -> Column:
    return (
        when(col("group_id").isNull(), "bad_row_key")
        .when(col("partition_no").isNull(), "bad_qualifier")
        .when(col("next_offset").isNull(), "bad_value")
    )


def with_position_columns(cells: DataFrame) -> DataFrame:
    """Add the consumer position columns parsed from each cell. Unparseable values become null."""
    return cells.withColumns(
        {
            "topic": row_topic(col("row_key")),
            "group_id": row_group(col("row_key")),
            "partition_no": parse_decimal(col("qualifier"), "int"),
            "next_offset": parse_decimal(col("cell_value"), "bigint"),
        }
    )


def parse_cells(cells: DataFrame) -> DataFrame:
    """Parse the latest offset cells into positions, recording any parse error in ``problem``."""
    latest_cells = get_latest_cells(cells.filter(col("cell_family") == OFFSET_FAMILY))
    return with_position_columns(latest_cells).withColumn(
        "problem", _parse_error_reason()
    )


def reparse_for_group(parsed_cells: DataFrame, group_id: str) -> DataFrame:
    """Reparse the row keys of a known consumer group, which allows topic names to contain the separator."""
    return parsed_cells.withColumns(
        {"topic": extract_topic(col("row_key"), group_id), "group_id": lit(group_id)}
    )


def get_malformed_cells(parsed_cells: DataFrame) -> DataFrame:
    """Return the cells that have a ``problem``, with their raw stored values."""
    return parsed_cells.filter(col("problem").isNotNull()).select(
        "row_key", "qualifier", "cell_value", "problem"
    )


def cells_to_positions(parsed_cells: DataFrame) -> DataFrame:
    """Return the positions from all rows that have no malformed cells.

    If two qualifiers refer to the same partition, such as ``7`` and ``07``, the last in byte order is used.
    """
    valid_cells = parsed_cells.join(
        get_malformed_cells(parsed_cells).select("row_key").distinct(),
        "row_key",
        "left_anti",
    )
    candidate_positions = valid_cells.select(
        *READER_KEYS, "next_offset", "cell_version", "qualifier"
    )
    return last_row_per_group(candidate_positions, READER_KEYS, ["qualifier"]).drop(
        "qualifier"
    )


def positions_to_cells(positions: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Serialize positions as cells, passing through ``extra_columns``."""
    return positions.select(
        row_key(col("topic"), col("group_id")).alias("row_key"),
        lit(OFFSET_FAMILY).alias("cell_family"),
        col("partition_no").cast("string").alias("qualifier"),
        col("next_offset").cast("string").alias("cell_value"),
        *extra_columns,
    )


def find_invalid_cells(
    cells: DataFrame, topics: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the latest cells that would abort a consumer or point outside the log, with the first failed check."""
    partition = col("partition_no")
    offset = col("next_offset")
    range_error = (
        when(col("partition_count").isNull(), "unknown_topic")
        .when(
            (partition < 0) | (partition >= col("partition_count")), "unknown_partition"
        )
        .when(offset < coalesce("start_offset", lit(0)), "below_start")
        .when(offset > coalesce("end_offset", lit(0)), "beyond_end")
    )
    return get_malformed_cells(
        parse_cells(cells)
        .join(topics, "topic", "left")
        .join(partition_bounds(records), list(PARTITION_KEYS), "left")
        .withColumn("problem", coalesce("problem", range_error))
    )


def _collect_offsets_per_row(cells: DataFrame, topics: DataFrame) -> DataFrame:
    """For each row of a known topic, count its ``problems`` and collect the ``stored`` offsets of valid partitions.

    The list has at most ``partition_count`` entries, regardless of how many cells the row has.
    """
    key = col("row_key")
    partition = col("partition_no")
    # Include rows that only have cells in other column families.
    topic_groups = (
        cells.select(key)
        .distinct()
        .select(row_topic(key).alias("topic"), row_group(key).alias("group_id"))
    )
    partition_exists = (partition >= 0) & (partition < col("partition_count"))
    return (
        parse_cells(cells)
        .unionByName(topic_groups, allowMissingColumns=True)
        .filter(col("group_id").isNotNull())
        .groupBy(*READER_KEYS)
        .agg(
            max_by("next_offset", "qualifier").alias("next_offset"),
            count("problem").alias("problems"),
        )
        .join(topics, "topic")
        .groupBy("topic", "group_id", "partition_count")
        .agg(
            collect_list(
                when(partition_exists, struct("partition_no", "next_offset"))
            ).alias("stored"),
            F.sum("problems").alias("problems"),
        )
    )


def build_starting_offsets(cells: DataFrame, topics: DataFrame) -> DataFrame:
    """Build ``offsets_json``, the ``startingOffsets`` value for Spark's Kafka source, per known topic and group.

    The JSON lists every partition of the topic, defaulting to ``EARLIEST`` when no offset is stored. It is null
    for a row with a malformed cell.
    """
    earliest = lit(EARLIEST).cast("long").alias("next_offset")
    missing_partitions = array_except(
        partition_numbers(col("partition_count")), col("stored.partition_no")
    )
    default_offsets = transform(
        missing_partitions,
        lambda partition: struct(partition.alias("partition_no"), earliest),
    )
    offsets = map_from_entries(sort_array(concat("stored", default_offsets)))
    offsets_json = when(col("problems") == 0, to_json(create_map("topic", offsets)))
    return _collect_offsets_per_row(cells, topics).select(
        "topic", "group_id", offsets_json.alias("offsets_json")
    )


def find_rewinds(cells: DataFrame) -> DataFrame:
    """Return every write whose offset is lower than that of the cell's previous well-formed version."""
    versions = (
        cells.filter(col("cell_family") == OFFSET_FAMILY)
        .select(
            "row_key",
            "qualifier",
            "cell_version",
            parse_decimal(col("cell_value"), "bigint").alias("new_offset"),
        )
        .filter(col("new_offset").isNotNull())
    )
    old_offset = col("previous.new_offset")
    rewinds = with_previous_row(
        versions,
        ["row_key", "qualifier"],
        "cell_version",
        ["new_offset"],
        col("new_offset") < old_offset,
    )
    return rewinds.select(
        "row_key",
        "qualifier",
        "cell_version",
        old_offset.alias("old_offset"),
        "new_offset",
    )
