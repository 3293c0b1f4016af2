"""Tests for column expressions."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from streamtally.functions import bitmaps, cells, clock, lines, text
from streamtally.functions.partitions import partition_numbers
from tests.support import create_dataframe, split


def apply(spark, column_fn, data_type, values):
    df = create_dataframe(spark, f"id INT, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("id", column_fn(col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("value", "words"),
    [
        ("a b", ["a", "b"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        (" ", []),
        (None, []),
        ("a\tb\nc", ["a\tb\nc"]),
        ("a \n", ["a", "\n"]),
        ("A a a.", ["A", "a", "a."]),
        ("a\xa0b\xa0", ["a\xa0b\xa0"]),
        ("你好 世界", ["你好", "世界"]),
    ],
)
def test_split_words_edge_cases(spark, value, words):
    assert apply(spark, text.split_words, "STRING", [value]) == [words]
    assert split(value) == words


def test_split_words_matches_jvm_split(spark):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("a \n\xa0", repeat=length)
    ]
    space_pattern = spark._jvm.java.util.regex.Pattern.compile(" ")
    assert apply(spark, text.split_words, "STRING", values) == [
        list(space_pattern.split(value)) for value in values
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    values=st.lists(
        st.text(st.characters(codec="utf-8") | st.just(" ")), min_size=1, max_size=50
    )
)
def test_split_words_and_encode_utf8_handle_arbitrary_text(spark, values):
    assert apply(spark, text.split_words, "STRING", values) == [
        split(value) for value in values
    ]
    assert apply(spark, text.encode_utf8, "STRING", values) == [
        value.encode() for value in values
    ]


def test_each_malformed_utf8_sequence_decodes_to_one_replacement_character(spark):
    # Synthetic corrupt input: every short sequence of UTF-8 boundary bytes.
    boundary_bytes = b"a\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xef\xf0\xf4\xf5\xff"
    payloads = [
        bytes(sequence)
        for length in range(5)
        for sequence in itertools.product(boundary_bytes, repeat=length)
    ]
    decoded = [payload.decode(errors="replace") for payload in payloads]
    assert apply(spark, text.decode_utf8, "BINARY", payloads) == decoded
    malformed_flags = [
        value.encode() != payload
        for value, payload in zip(decoded, payloads, strict=True)
    ]
    assert apply(spark, text.is_damaged, "BINARY", payloads) == malformed_flags


def test_is_damaged_flags_encoded_surrogate_but_not_null(spark):
    # The malformed bytes are synthetic test data.
    assert apply(spark, text.is_damaged, "BINARY", [None, b"\xed\xa0\x80"]) == [
        False,
        True,
    ]


def test_batch_time_assigns_boundary_record_to_next_batch(spark):
    arrival_times = [-6001, -6000, -1, 0, 5999, 6000]
    assert apply(
        spark, lambda ts: clock.batch_time(ts, 6), "BIGINT", arrival_times
    ) == [-6000, 0, 0, 6000, 6000, 12000]


def test_period_start_requires_positive_length(spark):
    with pytest.raises(ValueError, match="positive length"):
        clock.period_start(lit(1), 0)


def test_parse_decimal_accepts_only_in_range_ascii_integers(spark):
    valid = {
        "7": 7,
        "+07": 7,
        "-0": 0,
        "0" * 40 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = ["", " 7", "7 ", "7\n", "7.0", "1e3", "+", "+-7", "٧", "7L", str(2**63)]
    parsed = apply(
        spark,
        lambda value: cells.parse_decimal(value, "bigint"),
        "STRING",
        [*valid, *invalid],
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_row_key_splits_on_first_separator(spark):
    keys = ["t:g", "t:g:h", "t:", ":g", "t"]
    assert apply(spark, cells.row_topic, "STRING", keys) == ["t", "t", "t", "", "t"]
    assert apply(spark, cells.row_group, "STRING", keys) == ["g", "g:h", "", "g", None]


def test_formats_record_count_and_receipt_lines(spark):
    null_col = lit(None)
    formatted_df = spark.range(1).select(
        lines.format_record(lit(2**40), null_col, lit("100%s\n")),
        lines.format_count(lit(""), lit(3)),
        lines.format_receipt(lit(0), lit(17)),
        lines.format_receipt(null_col, null_col),
    )
    assert tuple(formatted_df.first()) == (
        "offset = 1099511627776, key = null, value = 100%s\n",
        "(,3)",
        "0---17",
        "send Fail",
    )


def test_bitmap_functions_at_slot_boundaries(spark):
    ids = [-65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    all_bits_set = lit(-1).cast("long")
    assert apply(spark, bitmaps.slot_of, "BIGINT", ids) == [
        number // 64 for number in ids
    ]
    assert apply(
        spark, lambda n: bitmaps.count_bits_below(all_bits_set, n), "BIGINT", ids
    ) == [number % 64 for number in ids]
    assert all(
        apply(spark, lambda n: bitmaps.holds(bitmaps.bit_mask(n), n), "BIGINT", ids)
    )
    assert not any(
        apply(spark, lambda n: bitmaps.holds(bitmaps.bit_mask(n - 1), n), "BIGINT", ids)
    )


def test_partition_numbers_handles_zero_partitions(spark):
    assert apply(spark, partition_numbers, "INT", [0, 1, 3]) == [[], [0], [0, 1, 2]]
