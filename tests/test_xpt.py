"""Tests for the SAS transport (XPT) format. All files, including corrupt ones, are synthetic."""

import io
from dataclasses import replace
from datetime import date
from random import Random

import pandas as pd
import pytest
from hypothesis import example
from pyspark.errors import PySparkException

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.xpt import Var, make_xpt, parse_xpt
from trialframe.errors import DataError, MissingInputError
from trialframe.sources.xpt import (
    read_xpt,
    unwritable_reason,
    write_xpt,
)

VARIABLES = [Var("ID", True, 7, "An id"), Var("X", False, 5)]
VALID_XPT = make_xpt("T", VARIABLES, [(f" r{n}", n / 4) for n in range(1, 30)])
MEMBER_HEADER = VALID_XPT[240:320]


def store(root, **files: bytes) -> str:
    for folder, data in files.items():
        (root / folder).mkdir()
        (root / folder / "T.xpt").write_bytes(data)
    return str(root)


def patch_xpt_bytes(offset: int, data: bytes) -> bytes:
    return VALID_XPT[:offset] + data + VALID_XPT[offset + len(data) :]


def test_reference_parser_matches_pandas_on_generated_file():
    pandas_df = pd.read_sas(io.BytesIO(VALID_XPT), format="xport", encoding="utf-8")
    assert pandas_df.to_dict("records") == parse_xpt(VALID_XPT).rows


def test_reads_folder_as_single_table_with_merged_schema(spark, tmp_path):
    root = store(
        tmp_path,
        a=make_xpt("T", VARIABLES, [(" a  ", 1.5)]),
        b=make_xpt(
            "T",
            [Var("ID", False, 8), Var("x", False, 3), Var("NEW", True, 2)],
            [(7.0, 2.0, "")],
        ),
        c=VALID_XPT[:-1],
    )
    with pytest.raises(DataError, match="broken"):
        read_xpt(spark, root, "t.xpt")
    with pytest.raises(MissingInputError):
        read_xpt(spark, root, "other.xpt")
    df = read_xpt(spark, root, "t.xpt", skip_unsound=True)
    assert df.dtypes[2:] == [("id", "string"), ("x", "double"), ("new", "string")]
    assert_rows_equal(df, [("a", 1, " a", 1.5, None), ("b", 1, "7", 2.0, "")])


@pytest.mark.parametrize(
    ("encoding", "expected"), [(None, b"it\x92s"), ("cp1252", "it’s")]
)
def test_reads_text_as_raw_bytes_or_with_given_encoding(
    spark, tmp_path, encoding, expected
):
    root = store(
        tmp_path, a=make_xpt("T", VARIABLES, [(b"it\x92s", None)]), b=VALID_XPT
    )
    assert_rows_equal(
        read_xpt(spark, f"{root}/a/T.xpt", encoding=encoding),
        [("a", 1, expected, None)],
    )


def test_writes_large_group_as_single_sorted_file(spark, tmp_path, at_scale):
    rows = [("BIG", n, "é" * (n % 7) or None, date(1960, 1, 2)) for n in range(1_300)]
    df = spark.createDataFrame(
        [*rows, ("a/b", None, None, None)], "g string, n int, t string, d date"
    )
    write_xpt(df, str(tmp_path), "T", "g", ["n"], {"n": "Number"})

    index = {
        row.g: row.file
        for row in spark.read.csv(f"{tmp_path}/*.csv", header=True).collect()
    }
    large_xpt, small_xpt = (
        parse_xpt((tmp_path / index[g]).read_bytes()) for g in ("BIG", "a/b")
    )
    assert large_xpt.variables[1:3] == [
        Var("N", False, 8, "Number"),
        Var("T", True, 12),
    ]
    assert [tuple(r.values()) for r in large_xpt.rows] == [
        (g, n, t or "", 1) for g, n, t, _ in rows
    ]
    assert small_xpt.rows == [{"G": "a/b", "N": None, "T": "", "D": None}]


def test_rejects_oversized_values_and_names_instead_of_truncating(spark, tmp_path):
    rows = [
        ("a", "é" * 100, 1e75),
        ("a", "é" * 101, 1.0),
        ("a", "", 1e76),
        ("", "", 1.0),
    ]
    df = spark.createDataFrame(rows, "g string, t string, x double")
    reasons = [row[0] for row in collect_rows(df.select(unwritable_reason(df, "g")))]
    assert reasons == [None, "t is over 200 bytes", "x is out of range", "g is missing"]
    with pytest.raises(PySparkException, match="over 200 bytes"):
        write_xpt(df.where("x = 1 AND g = 'a'"), str(tmp_path), "T", "g", ["t"])
    with pytest.raises(ValueError, match="too_long_a_name"):
        write_xpt(
            df.withColumnRenamed("t", "too_long_a_name"), str(tmp_path), "T", "g", ["x"]
        )
