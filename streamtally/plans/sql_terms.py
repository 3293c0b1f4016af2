"""SQL fragments shared by the queries' SQL statements."""


def split_words_sql(text_expr: str = "msg_value") -> str:
    """Build an expression that splits a string into a list of words, or yields null if there are none."""
    return (
        f"CASE WHEN {text_expr} = '' THEN [''] "
        f"WHEN rtrim({text_expr}, ' ') <> '' THEN string_split(rtrim({text_expr}, ' '), ' ') END"
    )


def explode_words_sql(relation: str, text_expr: str = "msg_value") -> str:
    """Build a subquery that explodes a relation into one row per ``word`` in ``text_expr``."""
    return f"(SELECT *, unnest({split_words_sql(text_expr)}) AS word FROM {relation})"


def floor_time_sql(ts_expr: str, length: int | str) -> str:
    """Build an expression that rounds a timestamp down to a multiple of ``length`` milliseconds."""
    return f"({ts_expr} - (({ts_expr} % {length}) + {length}) % {length})"


def batch_time_sql(ts_expr: str, interval_s: int) -> str:
    """Build an expression for the batch time: the first multiple of the interval strictly after a timestamp."""
    return f"({floor_time_sql(ts_expr, interval_s * 1000)} + {interval_s * 1000})"


def parse_integer_sql(text_expr: str, integer_type: str) -> str:
    """Build an expression that parses an optionally signed integer string, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text_expr}, '[+-]?[0-9]+') THEN try_cast({text_expr} AS {integer_type}) END"


def same_partition_sql(left_alias: str, right_alias: str) -> str:
    """Build a join condition on topic and partition."""
    return f"{left_alias}.topic = {right_alias}.topic AND {left_alias}.partition_no = {right_alias}.partition_no"


def log_aggregate_sql(agg_expr: str, outer_alias: str, condition: str = "true") -> str:
    """Build a correlated subquery that aggregates matching log records (alias ``l``) in the outer row's partition."""
    return f"(SELECT {agg_expr} FROM topic_log l WHERE {same_partition_sql('l', outer_alias)} AND {condition})"


PAYLOAD_BYTES_SQL = "(coalesce(strlen(msg_key), 0) + coalesce(strlen(msg_value), 0))"

RECORD_LINE_SQL = (
    "'offset = ' || log_offset || ', key = ' || coalesce(msg_key, 'null') "
    "|| ', value = ' || coalesce(msg_value, 'null')"
)

RECEIPT_SQL = "coalesce(partition_no || '---' || log_offset, 'send Fail')"

TIME_GRAINS_SQL = "(VALUES ('minute', 60000), ('hour', 3600000), ('day', 86400000)) AS grains(grain, length_ms)"

PARTITION_BOUNDS_SQL = """(
    SELECT topic, partition_no, min(log_offset) AS start_offset, max(log_offset) + 1 AS end_offset
    FROM topic_log GROUP BY ALL)"""

COMMITTED_POSITIONS_SQL = """(
    SELECT topic, group_id, partition_no, next_offset, commit_id, commit_ms FROM group_commits
    QUALIFY row_number() OVER (PARTITION BY topic, group_id, partition_no ORDER BY commit_id DESC) = 1
        AND next_offset IS NOT NULL)"""

CURRENT_CELLS_SQL = """(
    SELECT * FROM offset_cells
    QUALIFY row_number() OVER (PARTITION BY row_key, cell_family, qualifier ORDER BY cell_version DESC) = 1)"""

PARSED_CELLS_SQL = f"""(
    SELECT *, split_part(row_key, ':', 1) AS topic,
        CASE WHEN contains(row_key, ':') THEN substr(row_key, strpos(row_key, ':') + 1) END AS group_id,
        {parse_integer_sql("qualifier", "INTEGER")} AS partition_no,
        {parse_integer_sql("cell_value", "BIGINT")} AS next_offset
    FROM {CURRENT_CELLS_SQL} WHERE cell_family = 'offset')"""

MALFORMED_ROW_KEYS_SQL = f"""(
    SELECT row_key FROM {PARSED_CELLS_SQL} WHERE group_id IS NULL OR partition_no IS NULL OR next_offset IS NULL)"""

STORED_POSITIONS_SQL = f"""(
    SELECT topic, group_id, partition_no, next_offset, cell_version FROM {PARSED_CELLS_SQL}
    WHERE row_key NOT IN {MALFORMED_ROW_KEYS_SQL}
    QUALIFY row_number() OVER (PARTITION BY row_key, partition_no ORDER BY qualifier DESC) = 1)"""

DISTINCT_JOURNAL_SQL = "(SELECT DISTINCT * FROM batch_journal)"

JOURNAL_JOIN_CONDITION_SQL = f"{same_partition_sql('l', 'j')} AND l.log_offset >= j.from_offset AND l.log_offset < j.until_offset"


def stored_start_offsets_sql(group: str) -> str:
    """Build a subquery for a group's stored offset per non-empty partition, falling back to its commit, then null."""
    return f"""(
        SELECT b.*, coalesce(s.next_offset, c.next_offset) AS next_offset FROM {PARTITION_BOUNDS_SQL} b
        LEFT JOIN {STORED_POSITIONS_SQL} s
            ON s.topic || ':' || s.group_id = b.topic || ':{group}' AND s.partition_no = b.partition_no
        LEFT JOIN {COMMITTED_POSITIONS_SQL} c ON c.group_id = '{group}' AND {same_partition_sql("c", "b")})"""


def read_as_group_sql(topic: str, group: str | None, start_ms: int) -> str:
    """Build a subquery that reads a topic from a group's committed offsets.

    Where there is no commit or no group, reading starts from the latest offset as of ``start_ms``.
    """
    group_filter = "false" if group is None else f"group_id = '{group}'"
    return f"""(
        SELECT r.* FROM topic_log r
        LEFT JOIN (SELECT * FROM {COMMITTED_POSITIONS_SQL} WHERE {group_filter}) USING (topic, partition_no)
        WHERE topic = '{topic}' AND r.log_offset >= coalesce(
            next_offset, {log_aggregate_sql("max(l.log_offset) + 1", "r", f"l.ts_ms < {start_ms}")}, r.log_offset))"""
