"""End-to-end CLI tests, from publishing to counting."""

import pytest

from streamtally.cli import discover_queries, main
from tests.support import message, record, collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    outbox = [
        message(1, "bye go hello hello bye"),
        message(2, "bye", partition_no=1),
        message(3, topic="absent"),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("cli"),
        {"outbox": outbox, "topics": [("t", 2, 99, None)]},
    )
    input_args = (
        f"--messages {data_dir}/outbox.parquet --topics {data_dir}/topics.parquet"
    )
    main(
        f"publish {input_args} --log {data_dir}/log --output {data_dir}/published".split()
    )
    return data_dir


def test_publish_writes_receipts(spark, published):
    receipts = spark.read.parquet(f"{published}/published/receipts")
    assert collect_sorted_rows(receipts, "seq", "receipt") == [
        (1, "0---0"),
        (2, "1---0"),
        (3, "send Fail"),
    ]


def test_resumed_publish_skips_delivered_messages(published, folder, capsys):
    input_args = (
        f"--messages {published}/outbox.parquet --topics {published}/topics.parquet"
    )
    main(
        f"publish {input_args} --log {published}/log --output {folder} --resume".split()
    )
    assert capsys.readouterr().out == "0 of 1 messages delivered\n"


@pytest.mark.parametrize("command", ["count-tail", "count-group", "count-resumable"])
def test_count_commands_print_word_counts(published, folder, capsys, command):
    group_args = (
        "" if command == "count-tail" else f"--group g --offsets {folder}/offsets"
    )
    main(
        f"{command} --log {published}/log --topic t --output {folder}/output --start-ms 0 --drain {group_args}".split()
    )
    assert "(bye,3)\n(hello,2)\n(go,1)\n" in capsys.readouterr().out


def test_reads_arguments_from_file(published, tmp_path):
    args_file = tmp_path / "settings"
    args_file.write_text(
        f"--log={published}/log\n--topic=t\n--group=g\n--offsets={tmp_path}/offsets\n"
    )
    main(
        f"dump @{args_file} --partition 1 --output {tmp_path}/output --start-ms 0 --drain".split()
    )
    (output_file,) = (tmp_path / "output").rglob("*.txt")
    assert output_file.read_text() == "offset = 0, key = null, value = bye\n"


def test_query_writes_full_result_as_parquet_and_rejects_overwrite(
    spark, published, folder
):
    command = f"query topic_route --data {published} --output {folder}/result".split()
    main(command)
    with pytest.raises(SystemExit, match="exists already"):
        main(command)
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/result"), "seq", "partition_no"
    ) == [(1, 0), (2, 1), (3, None)]


def test_query_parses_typed_settings_and_rejects_unknown_ones(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            "topic_log": [
                record(0, topic="007", partition=partition_no)
                for partition_no in range(3)
            ]
        },
    )
    main(
        f"query partition_scan --data {data_dir} --set topic=007 --set partitions=0,2 --output {data_dir}/result".split()
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/result"), "partition_no"
    ) == [(0,), (2,)]
    with pytest.raises(SystemExit, match="no setting group; it has: topic, partitions"):
        main(f"query partition_scan --data {data_dir} --set group=g".split())


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert descriptions["word_totals"] == "How often each word occurs in each topic."
