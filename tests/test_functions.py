"""Tests for column expressions and user-defined functions. The malformed inputs are synthetic."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, parse_json

from tests.comparison import assert_rows
from tillhouse.functions import documents, numbers, text, times, user_defined


@pytest.fixture
def check(frame):
    """Return a helper that checks a single-column function against a mapping of inputs to expected outputs."""

    def assert_outputs(func, expected, input_type="string"):
        input_df = frame([(value,) for value in expected], f"value {input_type}")
        assert_rows(input_df.select("value", func(F.col("value"))), expected.items())

    return assert_outputs


def test_timestamp_parsers_require_exact_format(check):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-1-05 13:00:00",
        "2025-01-05 13:00",
        "2025-01-05 13:00:00Z",
        "0000-01-01 00:00:00",
    ]
    check(
        times.parse_second,
        {
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            **dict.fromkeys(invalid),
        },
    )
    check(
        times.parse_millisecond,
        {
            "2025-01-05 13:00:00.250": datetime(2025, 1, 5, 13, 0, 0, 250_000),
            invalid[2]: None,
        },
    )
    check(
        times.parse_iso_minute,
        {"2025-01-05T13:00": datetime(2025, 1, 5, 13), invalid[2]: None, None: None},
    )


def test_epoch_to_day_returns_null_outside_years_1970_to_9999(check):
    expected = {
        0: "1970-01-01",
        253402300799: "9999-12-31",
        253402300800: None,
        -1: None,
        2**63 - 1: None,
    }
    check(times.epoch_to_day, expected, "bigint")


def test_lookback_start_is_month_start_strictly_before_cutoff(check):
    expected = {
        date(2025, 3, 15): date(2024, 12, 1),
        date(2025, 3, 1): date(2024, 11, 1),
        date(2025, 5, 31): date(2025, 2, 1),
    }
    check(times.lookback_start, expected, "date")


def test_parse_number_accepts_only_finite_decimal_strings(check):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x10", " 1", "12,5", "", "."]
    )
    check(
        numbers.parse_number, {"-1.5": -1.5, "007": 7.0, ".5e1": 5.0, **invalid_cases}
    )


def test_equal_width_bin_puts_upper_bound_in_last_bin(check):
    check(
        lambda col: numbers.equal_width_bin(col, lit(0.0), lit(10.0), 20),
        {0.0: 0, 0.5: 1, 10.0: 19},
        "double",
    )
    check(lambda col: numbers.equal_width_bin(col, col, col, 20), {3.0: 0}, "double")


def test_concat_ws_strict_propagates_nulls(check):
    check(
        lambda col: text.concat_ws_strict("-", col, lit(0)),
        {"A": "A-0", "": "-0", None: None},
    )


def test_translate_code_uses_default_for_unmapped_codes(check):
    check(
        lambda col: text.translate_code(col, {"N": "NZ"}, "AU"),
        {"N": "NZ", "n": "AU", None: "AU"},
    )


@pytest.mark.parametrize(
    "read_a",
    [
        lambda line: documents.integer_at(documents.parse_object(line), "$.a"),
        lambda line: documents.integer_at(documents.parse_fields(line)["a"]),
        lambda line: documents.parse_typed(line, "struct<a: bigint>")["a"],
    ],
)
def test_json_parsers_require_exactly_one_object(check, read_a):
    invalid = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1} x',
        '{"a":1},{"a":1}',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1,"b":NaN}',
        "",
    ]
    check(
        read_a,
        {' {"a":1} ': 1, '{"a":1,"a":2}': 2, '{"A":1}': None, **dict.fromkeys(invalid)},
    )


def test_parse_by_example_infers_schema_from_example(check):
    example = '{"rain": [0, 0.5], "zone": "UTC"}'
    check(
        lambda col: documents.parse_by_example(col, example)["rain"],
        {'{"rain":[1,null]}': [1.0, None], "{}": None},
    )


def test_get_json_kind_returns_json_type_name(check):
    cases = {
        "[]": "array",
        "[1]": "array",
        "true": "boolean",
        "null": "null",
        "1e999": "number",
        "{}": "object",
    }
    check(
        lambda col: documents.get_json_kind(parse_json(col)),
        {**cases, "1.5": "number", '"[1]"': "string", None: None},
    )


def test_pluck_returns_null_for_elements_missing_the_field(check):
    expected = {
        '{"b":[{"i":"x"}]}': ["x"],
        '{"b":[{},{"i":"y"}]}': [None, "y"],
        '{"b":[]}': [],
        "{}": None,
    }
    check(lambda col: documents.pluck(parse_json(col), "$.b", "$.i"), expected)


def test_color_functions(spark, check):
    user_defined.define_sql_function(spark, "blue", "", "'not yet'")
    user_defined.define_color_functions(spark)
    check(
        lambda _: expr("to_hex(value)"),
        {-1: "00", None: "00", 10: "0A", 255: "FF", 2**31 - 1: "FF"},
        "int",
    )
    assert_rows(spark.sql("SELECT blue()"), [("0000FF",)])


def test_persistent_lookup_function_preserves_row_count(spark, frame, database, check):
    database.insert(
        "colors",
        frame(
            [("a", "pink"), ("a", "blue"), ("b", None), (None, "grey")],
            "code string, name string",
        ),
    )
    function_name = database.qualified("name_of")
    user_defined.define_lookup_function(
        spark, function_name, database.qualified("colors"), "code", "name"
    )
    check(
        lambda _: expr(f"{function_name}(value)"),
        {"a": "blue", "b": None, "c": None, None: None},
    )


def test_nondeterministic_python_udf_is_evaluated_once_per_row(spark):
    random_df = user_defined.with_python_column(
        spark.range(50), "x", random.random, "double", deterministic=False
    )
    assert all(
        row.x == row.again
        for row in random_df.withColumn("again", F.col("x")).collect()
    )
