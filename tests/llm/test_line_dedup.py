from streamtally.llm.line_dedup import (
    find_boilerplate_lines,
    extract_line_occurrences,
    remove_boilerplate,
)
from streamtally.llm.queries import CROSS_SITE_LINE_DEDUP_SQL, cross_site_line_dedup
from tests.llm.corpora import generate_text, sorted_rows, with_conflicting_columns
from tests.support import assert_matches_sql


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )


def test_removes_lines_by_distinct_site_count_only(spark):
    long_line = generate_text(1, 30_000)
    cases = [
        ((1, "a", "Menu\nTwo sites\n\nOwn"), "Two sites\n\nOwn", 4, 1),
        ((1, "a", "Menu\nTwo sites\n\nOwn"), "Two sites\n\nOwn", 4, 1),
        ((1, "b", f"Two sites\n \n  Menu\r\nMenu\n{long_line}"), "Two sites\n ", 5, 3),
        ((None, "", f"Menu\n\nmenu\n{long_line}"), "\nmenu", 4, 2),
        ((None, None, "Two sites\nMenu"), "Two sites", 2, 1),
        ((2, "c", long_line), "", 1, 1),
        ((3, "d", None), None, 0, 0),
        ((4, "e", ""), "", 1, 0),
    ]
    cleaned_df = remove_boilerplate(
        create_pages_df(spark, [row for row, *_ in cases]), min_sites=3
    )
    columns = ["doc_id", "source", "text", "n_lines", "n_removed_lines", "lines"]
    assert sorted_rows(cleaned_df.select(columns)) == sorted_rows(
        (*row[:2], *expected, "mine") for row, *expected in cases
    )


def test_counts_near_threshold_are_exact_with_low_precision_sketch(spark):
    site_counts = [20, *range(290, 311), 900]
    rows = [
        (
            site,
            f"site{site}",
            "\n".join(
                str(site_count) for site_count in site_counts if site < site_count
            ),
        )
        for site in range(900)
    ]
    boilerplate_lines = find_boilerplate_lines(
        extract_line_occurrences(create_pages_df(spark, rows)),
        min_sites=300,
        sketch_bits=7,
    ).collect()
    assert sorted(line.n_sites for line in boilerplate_lines if line.exact) == list(
        range(300, 311)
    )
    assert [
        600 < line.n_sites < 1200 for line in boilerplate_lines if not line.exact
    ] == [True]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        cross_site_line_dedup(spark, medium_dir), CROSS_SITE_LINE_DEDUP_SQL, medium_dir
    )


def test_empty_table(spark):
    assert remove_boilerplate(create_pages_df(spark, [])).collect() == []
