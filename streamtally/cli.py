"""Command-line interface: run ``python -m streamtally COMMAND``, or pass the same arguments to ``spark-submit``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from streamtally import filesystem, plans, schemas
from streamtally.functions.partitions import constant_rule, key_rule, rotating_rule
from streamtally.jobs.publish import Publisher, publish_to_kafka
from streamtally.operators.pacing import DEFAULT_RATE
from streamtally.operators.publishing import find_undelivered_messages
from streamtally.operators.records import Subscription
from streamtally.plans.defaults import COUNT_INTERVAL_S, RESUMABLE_INTERVAL_S
from streamtally.session import session_builder
from streamtally.sources.kafka import KafkaLog
from streamtally.sources.logs import FolderLog, Log
from streamtally.sources.offset_stores import CellStore, CommitStore
from streamtally.streaming.counting import (
    CountOutput,
    GroupCountJob,
    ResumableCountJob,
    TailCountJob,
)
from streamtally.streaming.job import StreamJob
from streamtally.streaming.readers import PartitionDump
from streamtally.workspace import materialize, persisted

PARTITIONERS = {"constant": constant_rule, "key": key_rule, "rotating": rotating_rule}

_TYPE_PARSERS = {
    int: int,
    int | None: int,
    str: str,
    str | None: str,
    Sequence[str]: lambda text: text.split(","),
    Sequence[int]: lambda text: [int(number) for number in text.split(",")],
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``streamtally.plans`` that take ``spark`` and ``data_dir``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (importlib.import_module(info.name) for info in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _log(args: argparse.Namespace) -> Log:
    if args.kafka:
        return KafkaLog(_get_spark_session(), args.kafka, dict(args.kafka_option))
    return FolderLog(_get_spark_session(), args.log)


def _create_count_output(args: argparse.Namespace) -> CountOutput:
    return CountOutput(
        _get_spark_session(), args.output, show=None if args.quiet else print
    )


def _run(job: StreamJob, args: argparse.Namespace) -> None:
    if args.drain:
        job.drain()
    else:
        job.start().awaitTermination()


def _count_tail(args: argparse.Namespace) -> None:
    """Count words in newly arriving records, independently for each batch."""
    _run(
        TailCountJob(
            _log(args),
            args.topic,
            _create_count_output(args),
            args.interval,
            args.start_ms,
        ),
        args,
    )


def _count_group(args: argparse.Namespace) -> None:
    """Count words as a consumer group, starting from its committed offsets or else the latest offsets."""
    store = CommitStore(_get_spark_session(), args.offsets)
    job = GroupCountJob(
        _log(args),
        args.topic,
        args.group,
        store,
        _create_count_output(args),
        args.interval,
        args.start_ms,
        args.checkpoint,
    )
    _run(job, args)


def _count_resumable(args: argparse.Namespace) -> None:
    """Count words with a rate limit, starting from stored offsets, else committed offsets, else the earliest."""
    spark = _get_spark_session()
    job = ResumableCountJob(
        _log(args),
        args.topic,
        args.group,
        CellStore(spark, args.offsets),
        _create_count_output(args),
        args.interval,
        args.rate,
        args.start_ms,
        CommitStore(spark, args.commits).history() if args.commits else None,
        args.checkpoint,
    )
    _run(job, args)


def _dump(args: argparse.Namespace) -> None:
    """Write the records of the given partitions as text, committing offsets every second."""
    store = CommitStore(_get_spark_session(), args.offsets)
    job = PartitionDump(
        _log(args),
        args.topic,
        args.partition,
        args.group,
        store,
        args.output,
        args.start_ms,
        args.checkpoint,
    )
    _run(job, args)


def _publish(args: argparse.Namespace) -> None:
    """Publish a table of messages and append a receipt for each to the output directory."""
    spark = _get_spark_session()
    log = _log(args)
    partitioner = PARTITIONERS[args.rule]()
    messages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(args.messages)
    topics = spark.read.schema(schemas.TOPIC_SCHEMA).parquet(args.topics)
    if args.resume:
        existing_records = (
            log.read(Subscription())
            if isinstance(log, KafkaLog)
            else log.read_if_created()
        )
        messages = materialize(find_undelivered_messages(messages, existing_records))
    if isinstance(log, KafkaLog):
        receipts = publish_to_kafka(messages, topics, log, partitioner, args.in_order)
    else:
        receipts = Publisher(
            log, topics, f"{args.output}/failures", partitioner
        ).publish(messages)
    with persisted(receipts):
        receipts.write.mode("append").parquet(f"{args.output}/receipts")
        submitted_count, delivered_count = receipts.agg(
            count("*"), count("log_offset")
        ).first()
    print(f"{delivered_count} of {submitted_count} messages delivered")


def _parse_query_kwargs(
    query: Callable, pairs: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Parse name/value strings into keyword arguments, using the query's type annotations."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    parsers = {
        param.name: _TYPE_PARSERS[param.annotation]
        for param in parameters
        if param.annotation in _TYPE_PARSERS
    }
    unknown_names = sorted({name for name, _ in pairs} - parsers.keys())
    if unknown_names:
        raise SystemExit(
            f"{query.__name__} has no setting {unknown_names[0]}; it has: {', '.join(parsers) or 'none'}"
        )
    return {name: parsers[name](text) for name, text in pairs}


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query over a directory of tables and show its first rows."""
    query = discover_queries()[args.name]
    query_kwargs = _parse_query_kwargs(query, args.set)
    spark = _get_spark_session()
    if args.output and filesystem.exists(spark, args.output):
        raise SystemExit(f"{args.output} exists already; give a new path")
    result = query(spark, args.data, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    result.show()


def _list(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _log_options(parser: argparse.ArgumentParser) -> None:
    log_group = parser.add_mutually_exclusive_group(required=True)
    log_group.add_argument("--log", metavar="PATH", help="a log in Parquet")
    log_group.add_argument(
        "--kafka", metavar="SERVERS", help="a cluster's bootstrap servers"
    )
    parser.add_argument(
        "--kafka-option",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for the connector",
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="the job's own folder"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--start-ms",
        type=int,
        help="the start time in epoch milliseconds (default: now)",
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop after what has arrived so far"
    )


def _group_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--group", required=True)
    parser.add_argument(
        "--offsets",
        required=True,
        metavar="PATH",
        help="the store of the group's positions",
    )
    parser.add_argument(
        "--checkpoint",
        metavar="PATH",
        help="lets a restart skip the files that were read",
    )


def _count_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, action="append", help="may be given several times"
    )
    parser.add_argument(
        "--interval",
        type=int,
        default=COUNT_INTERVAL_S,
        help="in seconds (default: %(default)s)",
    )
    parser.add_argument(
        "--quiet", action="store_true", help="don't print each batch's top words"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="streamtally", fromfile_prefix_chars="@")
    parser.epilog = "@FILE stands for the arguments in FILE, one per line."
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_adders: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    consumer_options = (_log_options, _stream_options)
    add_command("count-tail", _count_tail, *consumer_options, _count_options)
    add_command(
        "count-group", _count_group, *consumer_options, _count_options, _group_options
    )

    resumable_parser = add_command(
        "count-resumable",
        _count_resumable,
        *consumer_options,
        _count_options,
        _group_options,
    )
    resumable_parser.set_defaults(interval=RESUMABLE_INTERVAL_S)
    resumable_parser.add_argument(
        "--rate",
        type=int,
        default=DEFAULT_RATE,
        help="offsets per second and partition",
    )
    resumable_parser.add_argument(
        "--commits", metavar="PATH", help="a commit store to fall back on"
    )

    dump_parser = add_command("dump", _dump, *consumer_options, _group_options)
    dump_parser.add_argument("--topic", required=True)
    dump_parser.add_argument(
        "--partition",
        type=int,
        required=True,
        action="append",
        help="may be given several times",
    )

    publish_parser = add_command("publish", _publish, _log_options)
    publish_parser.add_argument(
        "--messages", required=True, metavar="PATH", help="the messages, in Parquet"
    )
    publish_parser.add_argument(
        "--topics",
        required=True,
        metavar="PATH",
        help="the topics and their limits, in Parquet",
    )
    publish_parser.add_argument(
        "--rule",
        choices=PARTITIONERS,
        default="constant",
        help="for messages that ask for no partition",
    )
    publish_parser.add_argument(
        "--resume",
        action="store_true",
        help="leave out the messages that the log holds already",
    )
    publish_parser.add_argument(
        "--in-order",
        action="store_true",
        help="with --kafka: one ordered sender per partition",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    query_parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of tables"
    )
    query_parser.add_argument(
        "--set",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as topic=notes or folder=out",
    )
    query_parser.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder for the whole result"
    )

    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.handler(args)
