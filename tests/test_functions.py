"""Tests for column expressions against hand-computed cases and pure Python reference implementations."""

import json
import math
import re
import unicodedata
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, timestamp_micros, unix_seconds

from tests.support.brute_force import flatten_tree
from tests.support.compare import collect_rows
from tests.support.rows import create_df
from tickwire.functions import clock, json_text, json_tree, names, numbers, units


def evaluate(spark, expression, data_type: str, values: list) -> list:
    df = create_df(spark, f"x {data_type}", [{"x": value} for value in values])
    return [row["y"] for row in collect_rows(df.select(expression.alias("y")))]


def assert_cases(spark, expression, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, data_type, list(cases)))) == cases
    )


def test_snake_case(spark):
    cases = {
        "BlockManager": "block_manager",
        "DAGScheduler": "dag_scheduler",
        "memUsed_MB": "mem_used_mb",
        "PS-MarkSweep": "ps_mark_sweep",
        "PS Eden Space": "ps_eden_space",
        "G1-Young-Generation": "g1_young_generation",
        "jvmGCTime": "jvm_gc_time",
        "non-heap": "non_heap",
        "HTTP2Server": "http2_server",
        "numRDDs": "num_rd_ds",
        "a__b--c": "a_b_c",
        "a._B": "a_b",
        "_Leading": "_leading",
        "trailing-": "trailing_",
        "ABC": "abc",
        "a$B": "a$_b",
        "largeRead_ops": "large_read_ops",
        "ÉtatMémoire": "état_mémoire",
        "ΟΔΟΣ": "οδοσ",
        "İO缓存": "i_o缓存",
        "": "",
    }
    assert_cases(spark, names.snake_case("x"), cases)


def _snake_case_by_classes(text: str) -> str:
    classes = "".join(
        "U" if unicodedata.category(c) == "Lu" else "l" if c.isalpha() else "o"
        for c in text
    )
    boundaries = {
        match.start() for match in re.finditer("(?<=[lo])U|(?<=U)U(?=l)", classes)
    }
    parts = (
        "_" * (i in boundaries) + (c.lower()[0] if classes[i] == "U" else c)
        for i, c in enumerate(text)
    )
    return re.sub("[ _.-]+", "_", "".join(parts))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aBCé1 _-.$ΣДǅ缓𐐀🚀\n", max_size=8), min_size=25, max_size=40))
def test_snake_case_matches_reference_and_is_idempotent(spark, texts):
    results = evaluate(
        spark,
        F.array(names.snake_case("x"), names.snake_case(names.snake_case("x"))),
        "string",
        texts,
    )
    assert results == [[_snake_case_by_classes(text)] * 2 for text in texts]


def test_split_and_sanitize_path(spark):
    segments = {
        "a..b..": ["a", "", "b"],
        ".a": ["", "a"],
        "": [""],
        "..": [""],
        "a.\n": ["a", "\n"],
    }
    assert_cases(spark, names.split_path("x"), segments)
    assert_cases(
        spark,
        names.sanitize_path("x"),
        {"a..memUsed_MB.": "a..mem_used_mb", "x.Y_.-Z": "x.y_._z", ".": ""},
    )


def test_strips_name_prefix_on_match_or_unconditionally(spark):
    raw_names = ["app-1.7.a.b", "jvm.heap.used", "jvm", "app-1.7."]
    rows = [{"app_id": "app-1", "executor_id": "7", "name": name} for name in raw_names]
    stripped_df = create_df(spark, "observations", rows).select(
        names.strip_name_prefix(), names.strip_name_prefix(blind=True)
    )
    assert list(map(tuple, stripped_df.collect())) == [
        ("a.b", "a.b"),
        ("jvm.heap.used", ".used"),
        ("jvm", None),
        ("", ""),
    ]


def test_format_report_date(spark):
    monday = datetime(2024, 12, 30, 1, 2, 3, 456_789, UTC)
    saturday = datetime(2024, 12, 28, 23, tzinfo=UTC)
    calendar_cases = {
        monday: "2024-12-30T01:02:03.456+0000",
        saturday: "2024-12-28T23:00:00.000+0000",
    }
    assert_cases(spark, clock.format_report_date("x"), calendar_cases, "timestamp")
    week_year_cases = calendar_cases | {monday: "2025-12-30T01:02:03.456+0000"}
    assert_cases(
        spark,
        clock.format_report_date("x", week_year=True),
        week_year_cases,
        "timestamp",
    )
    paris_cases = {saturday: "2025-12-29T00:00:00.000+0100"}
    assert_cases(
        spark,
        clock.format_report_date("x", "Europe/Paris", week_year=True),
        paris_cases,
        "timestamp",
    )


def test_next_tick_is_strictly_later_including_pre_epoch_timestamps(spark):
    tick = unix_seconds(clock.next_tick(timestamp_micros("x"), 5))
    assert_cases(
        spark,
        tick,
        {0: 5, 4_999_999: 5, 5_000_000: 10, -1: 0, -5_000_000: 0, -5_000_001: -5},
        "bigint",
    )


def test_unit_conversions(spark):
    assert_cases(
        spark, units.convert_duration("x", "milliseconds"), {2e6: 2.0}, "double"
    )
    assert_cases(spark, units.convert_duration("x", "DAYS"), {43_200e9: 0.5}, "double")
    assert_cases(spark, units.convert_rate("x", "minutes"), {2.0: 120.0}, "double")
    assert_cases(spark, units.convert_rate("x", "nanoseconds"), {1e9: 1.0}, "double")
    with pytest.raises(ValueError, match="fortnights"):
        units.Units(rate="fortnights")


def test_numeric_edge_cases(spark):
    assert_cases(
        spark,
        numbers.narrow_gauge("x"),
        {16_777_217.0: 16_777_216.0, -1e39: -math.inf, 1e-46: 0.0},
        "double",
    )
    assert_cases(
        spark,
        numbers.floor_div("x", 5),
        {-1: -1, 2**62 + 1: (2**62 + 1) // 5},
        "bigint",
    )
    assert_cases(
        spark,
        numbers.difference("x", lit(2**62)),
        {2**62 + 1: 1.0, -(2**63): -3.0 * 2**62},
        "bigint",
    )


def test_parse_strict_json_accepts_only_a_single_valid_value(spark):
    valid = ["1", ' "a" ', "null", '{"a":[1,{}]}']
    invalid = [
        "",
        "1 2",
        "1,2",
        "1]",
        '1,"x"]',
        '"a',
        "{}x",
        "NaN",
        "'a'",
        "01",
        '{"a":1,"a":2}',
        None,
    ]
    assert_cases(
        spark,
        json_text.parse_strict_json("x").isNotNull(),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_json_strings_round_trip(spark):
    texts = ["", "[x]", 'a"b\\', "\x00\t\n", "é🚀"]
    assert [
        json.loads(text)
        for text in evaluate(spark, json_text.json_string("x"), "string", texts)
    ] == texts


_EDGE_CASE_TEXT = st.text('a"\\:{}[],\n é', max_size=5)
_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | _EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_EDGE_CASE_TEXT, children, max_size=3),
    max_leaves=8,
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(_EDGE_CASE_TEXT, _JSON_VALUES, max_size=4),
        min_size=8,
        max_size=12,
    )
)
def test_count_leaves_ignores_string_and_array_contents(spark, trees):
    texts = [json.dumps(tree, indent=indent) for tree in trees for indent in (None, 1)]
    counts = evaluate(spark, json_text.count_leaves("x"), "string", texts)
    assert counts == [len(flatten_tree(json.loads(text))) for text in texts]


def test_double_ordinals_preserve_order_and_round_trip_exactly(spark):
    powers = [2.0**exponent for exponent in (-900, -30, 0, 1, 29, 900)]
    values = sorted(
        [0.0, 0.1, 1e-9 / 3, *powers, *(math.nextafter(power, 0) for power in powers)]
    )
    ordinals = evaluate(spark, numbers.to_ordinal("x"), "double", values)
    assert ordinals == sorted(set(ordinals))
    assert evaluate(spark, numbers.from_ordinal(col("x")), "bigint", ordinals) == values


def test_tree_nodes_emits_bounded_batches_aligned_with_input_rows(spark):
    sizes = [json_tree.MAX_BUFFERED_NODES // 2 + offset for offset in range(5)]
    texts = [
        None,
        *(json.dumps({"metrics": dict.fromkeys(range(size), 1)}) for size in sizes),
        "[]",
    ]
    assert [len(array) for array in json_tree._node_arrays(pa.array(texts), False)] == [
        3,
        2,
        2,
    ]
    documents_df = create_df(
        spark, "x string", [{"x": text} for text in texts]
    ).coalesce(1)
    node_counts_df = documents_df.select(array_size(json_tree.tree_nodes("x")))
    assert [size for (size,) in node_counts_df.collect()] == [None, *sizes, None]
