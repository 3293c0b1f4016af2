"""Check that every query with a reference SQL statement returns the same result as that statement.

On the edge-case tables (`awkward_dir`), queries that write output are also rerun in the same directory.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from streamtally.cli import discover_queries
from streamtally.workspace import new_scratch_path
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in discover_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# These return only the rows processed in the current run, not the full state, so a rerun returns no rows.
INCREMENTAL_QUERIES = {"offsets_migrate_to_cells", "publish_resume", "resume_scan"}

# These intentionally return different results on a rerun: republished messages and already rewound offsets.
RUN_ONCE_QUERIES = {"publish_with_receipts", "offsets_rewind_to_time"}


def compare(spark, name, data_dir, run_twice):
    query, expected_sql = QUERIES_WITH_SQL[name]
    if (
        not run_twice
        or name in RUN_ONCE_QUERIES
        or "folder" not in inspect.signature(query).parameters
    ):
        assert_matches_sql(query(spark, data_dir), expected_sql, data_dir)
        return
    folder = new_scratch_path(spark, name)
    assert_matches_sql(query(spark, data_dir, folder=folder), expected_sql, data_dir)
    rerun_sql = (
        f"SELECT * FROM ({expected_sql}) LIMIT 0"
        if name in INCREMENTAL_QUERIES
        else expected_sql
    )
    assert_matches_sql(query(spark, data_dir, folder=folder), rerun_sql, data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since one query on tables this small leaves most cores idle."""
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (name, tables): pool.submit(
                compare,
                spark,
                name,
                request.getfixturevalue(tables),
                tables == "awkward_dir",
            )
            for name, tables in (
                (case["name"], case["tables"]) for case in selected_cases
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
