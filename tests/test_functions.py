"""Boundary-value tests for column functions. The corrupted bytes are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StringType

from tests.support.compare import collect_rows
from trialframe.functions import codes, dates, numbers, text


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        results = [row[0] for row in collect_rows(df.select(column_fn("value")))]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_date_requires_valid_date_prefix(check):
    valid = {
        "2014-03-05": date(2014, 3, 5),
        "2014-03-05T10:30": date(2014, 3, 5),
        "2020-02-29 or so": date(2020, 2, 29),
        "0001-01-01": date(1, 1, 1),
    }
    invalid = [
        "2014-03",
        "2014",
        "2014-02-30",
        "2014-3-5",
        " 2014-03-05",
        "0000-01-01",
        "",
        None,
    ]
    check(dates.parse_date, valid | dict.fromkeys(invalid))


def test_partial_date_precision_and_imputation(check):
    cases = {
        None: ("missing", None),
        "": ("missing", None),
        "2020-03-05T10:30:59": ("time", date(2020, 3, 5)),
        "2020-03-05T24:00": ("day", date(2020, 3, 5)),
        "2020-03": ("month", date(2020, 3, 1)),
        "2020---15": ("year", date(2020, 1, 1)),
        "2020\n": ("invalid", None),
        "2020-13": ("invalid", None),
        "2020-02-30T10:30": ("invalid", None),
    }
    check(dates.date_precision, {value: result[0] for value, result in cases.items()})
    check(dates.complete_date, {value: result[1] for value, result in cases.items()})


def test_parse_datetime_ignores_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_case = {"2020-03-08T02:30": datetime(2020, 3, 8, 2, 30)}
    check(dates.parse_datetime, dst_gap_case | {"2020-03-08": None})


def test_study_day_skips_zero(check):
    cases = {
        date(2020, 1, 9): -1,
        date(2020, 1, 10): 1,
        date(2020, 1, 11): 2,
        None: None,
    }
    check(lambda day: dates.study_day(day, lit(date(2020, 1, 10))), cases, "date")


def test_is_blank_matches_only_ascii_whitespace(check):
    check(
        text.is_blank,
        {"": True, " \t\r\n\v\f": True, "\u00a0": False, " x": False, None: False},
    )


def test_normalise_wording_only_uppercases_ascii_and_trims_spaces(check):
    check(
        text.normalise_wording,
        {"  sore  toe ": "SORE  TOE", "straße é\t": "STRAßE é\t"},
    )


def test_keys_are_cast_to_parent_type(check):
    unparseable = dict.fromkeys(["x", "", "NaN", "Infinity", "1d", "0x1", "\t1", None])
    check(
        numbers.parse_number,
        {"1": 1.0, "  1 ": 1.0, "1.0": 1.0, "-.5": -0.5} | unparseable,
    )
    long_cases = {
        "1.0": 1,
        "1.5": None,
        "9007199254740993": 9007199254740993,
        "1" * 30: None,
    }
    check(lambda key: numbers.try_cast_key(key, LongType()), long_cases | unparseable)
    check(lambda key: numbers.try_cast_key(key, StringType()), {" 1": " 1", "": ""})


def test_format_number_renders_whole_numbers_as_integers(check):
    cases = {
        3.0: "3",
        -0.0: "0",
        1e15: "1000000000000000",
        1.5: "1.5",
        1e300: "1.0E300",
        None: None,
    }
    check(numbers.format_number, cases, "double")


def test_recode_uses_default_for_unmapped_and_null_values(check):
    check(
        lambda v: codes.recode(v, {"a": 1}), {"a": 1, "A": None, "": None, None: None}
    )
    check(
        lambda v: codes.recode(v, {"a": "x"}, "other"),
        {"a": "x", "": "other", None: "other"},
    )
    check(lambda v: codes.recode(v, {}, 0), {"a": 0})


def test_first_match_uses_first_true_rule_even_if_its_value_is_null(check):
    def apply_rules(col_name):
        value = col(col_name)
        return codes.first_match([(value > 2, None), (value > 1, "two")], "default")

    check(apply_rules, {3: None, 2: "two", 1: "default", None: "default"}, "int")
    check(
        lambda col_name: codes.yes_no(col(col_name) > 1),
        {2: "Y", 1: "N", None: "N"},
        "int",
    )


@pytest.mark.parametrize(
    ("closed", "on_the_edge"), [("right", "low"), ("left", "high")]
)
def test_bin_numeric_includes_outer_edges(check, closed, on_the_edge):
    cases = {0.0: "low", 5.0: on_the_edge, 10.0: "high"}
    cases |= dict.fromkeys([-0.1, 10.1, math.nan, None])
    check(
        lambda v: codes.bin_numeric(v, [0, 5, 10], ["low", "high"], closed),
        cases,
        "double",
    )


def test_bin_numeric_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="edges"):
        codes.bin_numeric("age", [0, 5], ["low", "high"])
    with pytest.raises(ValueError, match="closed"):
        codes.bin_numeric("age", [0, 5], ["low"], "both")
