"""Schemas and key columns of the tables the library reads and writes. All timestamps are epoch milliseconds."""

PARTITION_KEYS = ("topic", "partition_no")
POSITION_KEYS = (*PARTITION_KEYS, "log_offset")
READER_KEYS = ("topic", "group_id", "partition_no")

# Sort order that determines which record in a topic arrived first.
ARRIVAL_ORDER = ("ts_ms", "partition_no", "log_offset")

TOPIC_SCHEMA = (
    "topic STRING, partition_count INT, max_message_bytes INT, retention_ms BIGINT"
)

# ts_ms is the log append time, created_ms the producer's timestamp, and send_seq the seq of the source message.
RECORD_SCHEMA = (
    "topic STRING, partition_no INT, log_offset BIGINT, msg_key STRING, msg_value STRING, "
    "ts_ms BIGINT, created_ms BIGINT, send_seq BIGINT"
)

RAW_RECORD_SCHEMA = "topic STRING, partition_no INT, log_offset BIGINT, key_bytes BINARY, value_bytes BINARY, ts_ms BIGINT"

# seq identifies a message and defines the send order; partition_no is the partition the producer requested, if any.
MESSAGE_SCHEMA = "seq BIGINT, topic STRING, partition_no INT, msg_key STRING, msg_value STRING, created_ms BIGINT"

CELL_SCHEMA = "row_key STRING, cell_family STRING, qualifier STRING, cell_value STRING, cell_version BIGINT"

# A null next_offset is a tombstone that deletes the committed offset.
COMMIT_SCHEMA = "commit_id BIGINT, topic STRING, group_id STRING, partition_no INT, next_offset BIGINT, commit_ms BIGINT"

# One partition's half-open offset range in one batch; finished_ms is null if the batch never completed.
JOURNAL_ENTRY_SCHEMA = (
    "run_id BIGINT, batch_ms BIGINT, group_id STRING, topic STRING, partition_no INT, "
    "from_offset BIGINT, until_offset BIGINT, interval_s INT, finished_ms BIGINT"
)

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# The next offset to read or write in a partition.
NEXT_OFFSET_SCHEMA = "topic STRING, partition_no INT, next_offset BIGINT"
