"""Maintenance jobs for consumer group offset stores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from streamtally.operators.cells import (
    cells_to_positions,
    get_malformed_cells,
    parse_cells,
    positions_to_cells,
)
from streamtally.operators.offsets import end_positions
from streamtally.operators.positions import (
    get_committed_positions,
    merge_stored_and_committed,
    find_missing_cells,
    plan_rewind,
)
from streamtally.schemas import READER_KEYS
from streamtally.sources.batches import save_result
from streamtally.sources.offset_stores import CellStore, CommitStore
from streamtally.workspace import cached, materialize


def load_ledger(cells: DataFrame, output_dir: str) -> DataFrame:
    """Write every group's stored positions to ``ledger`` under ``output_dir`` and return them.

    Malformed cells that make their row unparseable are written to ``failed_cells`` in the same directory.
    """
    with cached(parse_cells(cells)) as parsed_cells:
        save_result(get_malformed_cells(parsed_cells), f"{output_dir}/failed_cells")
        return save_result(cells_to_positions(parsed_cells), f"{output_dir}/ledger")


def merge_into_ledger(
    cells: DataFrame, commits: DataFrame, output_dir: str
) -> DataFrame:
    """Write the ledger like ``load_ledger``, including the committed positions alongside the stored ones."""
    with cached(parse_cells(cells)) as parsed_cells:
        save_result(get_malformed_cells(parsed_cells), f"{output_dir}/failed_cells")
        return save_result(
            merge_stored_and_committed(
                cells_to_positions(parsed_cells), get_committed_positions(commits)
            ),
            f"{output_dir}/ledger",
        )


def commit_end_offsets(records: DataFrame, group: str, store: CellStore) -> None:
    """Upsert the records' end offsets for a group, one cell per partition. Other cells are unchanged."""
    store.put(
        positions_to_cells(end_positions(records).withColumn("group_id", lit(group)))
    )


def migrate_commits(commits: DataFrame, store: CellStore) -> DataFrame:
    """Insert the committed positions that have no cell in the store, and return the inserted cells."""
    missing_cells = materialize(find_missing_cells(commits, store.history()))
    if not missing_cells.isEmpty():
        store.put(missing_cells)
    return missing_cells


def rewind_groups(
    store: CommitStore, records: DataFrame, timestamp_ms: int
) -> DataFrame:
    """Reset every group's offsets to replay all records since ``timestamp_ms``, and return the rewind plan."""
    rewind_plan = materialize(
        plan_rewind(get_committed_positions(store.history()), records, timestamp_ms)
    )
    changed_offsets = rewind_plan.filter(col("new_offset") != col("old_offset"))
    if not changed_offsets.isEmpty():
        store.save(
            changed_offsets.select(*READER_KEYS, col("new_offset").alias("next_offset"))
        )
    return rewind_plan
