"""Check the transport-file jobs against a per-study reference implementation in plain Python."""

import csv
from pathlib import Path

import pandas as pd
import pytest

from tests.support.compare import assert_rows_equal, run_query
from tests.support.studies import (
    load_latest_studies,
    passes_adsl_checks,
    unpack_to_folders,
)
from tests.support.tables import write_tables
from trialframe.errors import DataError, MissingInputError
from trialframe.plans.subjects.jobs import adsl_minimal
from trialframe.plans.subjects.spec import SOURCE_COLUMNS
from trialframe.plans.transport.loading import load_study
from trialframe.statements import load_statement


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


def expected_adsl(studies, temp_dir):
    """Derive expected ADSL rows with SQL, pooling valid studies by folder-prefixed subject ID."""
    valid_studies = {
        folder: study for folder, study in studies.items() if passes_adsl_checks(study)
    }
    tables = {
        f"sdtm_{name}": [
            {column: row[column.upper()] for column in columns}
            | {"usubjid": f"{folder}|{row['USUBJID']}"}
            for folder, study in valid_studies.items()
            for row in study[name].rows
        ]
        for name, columns in SOURCE_COLUMNS.items()
    }
    rows = run_query(write_tables(temp_dir, **tables), load_statement("adsl_build"))
    return [(r[1].split("|")[0], r[0], r[1].split("|")[1], *r[2:]) for r in rows]


def read_csv_files(folder: Path) -> list[list[str]]:
    (file,) = folder.glob("part-*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        return list(csv.reader(lines))


def to_csv_fields(values) -> list[str]:
    return ["" if value is None else str(value) for value in values]


def test_loads_single_study(spark, awkward_dir, tmp_path):
    root = unpack_to_folders(awkward_dir, tmp_path)
    study = load_latest_studies(awkward_dir)["no file suppds"]
    tables = load_study(spark, f"{root}/no file suppds", ["dm", "DS"])
    assert {"safety", "sex_x", "sex_y"} <= set(tables["dm"].columns)
    assert_rows_equal(
        tables["DS"].drop("rec_no"), [row.values() for row in study["ds"].rows]
    )
    with pytest.raises(MissingInputError, match="has no AE"):
        load_study(spark, f"{root}/no file ae", ["AE"])
    with pytest.raises(DataError, match="bad_key"):
        load_study(spark, f"{root}/key is no number", ["DS"])
    with pytest.raises(MissingInputError, match="exactly one study"):
        load_study(spark, root, ["DM"])
