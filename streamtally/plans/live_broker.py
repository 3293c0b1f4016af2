"""End-to-end jobs that run against a Kafka cluster. Topic metadata, offsets and the outbox come from ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamtally.jobs.publish import publish_to_kafka
from streamtally.operators.records import Subscription
from streamtally.plans.defaults import DUMPED_PARTITIONS, GROUP, TOPIC
from streamtally.sources.kafka import KafkaLog
from streamtally.sources.offset_stores import (
    CellStore,
    CommitStore,
    filter_group_cells,
    group_commits,
)
from streamtally.sources.tables import read_table
from streamtally.streaming.counting import (
    CountOutput,
    GroupCountJob,
    ResumableCountJob,
    PreviewCallback,
    TailCountJob,
)
from streamtally.streaming.readers import PartitionDump


def live_broker_count(
    spark: SparkSession,
    bootstrap_servers: str,
    data_dir: str,
    output_dir: str,
    topic: str = TOPIC,
    group: str = GROUP,
    show: PreviewCallback | None = print,
) -> dict[str, StreamingQuery]:
    """Start the three word count jobs and the partition dump, and return their streaming queries by name.

    Each job uses its own subdirectory of ``output_dir``, with its own copy of the group's offsets, and
    resumes from that state on restart.
    """
    subscription = Subscription([topic])
    kafka_log = KafkaLog(spark, bootstrap_servers)
    commits = group_commits(
        read_table(spark, data_dir, "group_commits"), group, subscription
    )
    cells = filter_group_cells(
        read_table(spark, data_dir, "offset_cells"), group, subscription
    )

    def make_output(job_name: str) -> CountOutput:
        return CountOutput(spark, f"{output_dir}/{job_name}", show)

    def make_commit_store(job_name: str) -> CommitStore:
        return CommitStore.copy_of(
            commits, f"{output_dir}/{job_name}/commits", exist_ok=True
        )

    cell_store = CellStore.copy_of(
        cells, f"{output_dir}/resumable/offsets", exist_ok=True
    )
    jobs = {
        "tail": TailCountJob(kafka_log, [topic], make_output("tail")),
        "group": GroupCountJob(
            kafka_log, [topic], group, make_commit_store("group"), make_output("group")
        ),
        "resumable": ResumableCountJob(
            kafka_log,
            [topic],
            group,
            cell_store,
            make_output("resumable"),
            commits=commits,
        ),
        "dump": PartitionDump(
            kafka_log,
            topic,
            DUMPED_PARTITIONS,
            group,
            make_commit_store("dump"),
            f"{output_dir}/dump",
        ),
    }
    return {name: job.start() for name, job in jobs.items()}


def live_broker_publish(
    spark: SparkSession,
    bootstrap_servers: str,
    data_dir: str,
    partitioner: Column | None = None,
) -> DataFrame:
    """Publish the outbox with ``acks=all`` and no retries, and return a receipt for each message."""
    topics = read_table(spark, data_dir, "topics")
    return publish_to_kafka(
        read_table(spark, data_dir, "outbox"),
        topics,
        KafkaLog(spark, bootstrap_servers),
        partitioner,
    )
