"""Edge-case tests for study folders, files and variables. All study data is synthetic."""

import csv
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import make_arrow_table
from tests.support.xpt import Var, make_xpt, make_xpt_from_rows
from trialframe.errors import MissingInputError
from trialframe.operators.qualifiers import disambiguate_names, disambiguate_name_array
from trialframe.plans.transport.loading import load_study
from trialframe.sources.xpt import read_xpt

DM_COLUMNS = "STUDYID USUBJID SUBJID AGE AGEU SEX RACE ARM ACTARM"


def study(dm_id="10010001") -> dict[str, bytes]:
    """Build XPT files for a study with one dosed, completed subject whose DM ID is ``dm_id``."""
    dm_record = ("S", dm_id, dm_id, 70.0, "YEARS", "F", "WHITE", "Placebo", "Placebo")
    ds_record = ("10010001", "DISPOSITION EVENT", "COMPLETED", "2020-03-01")
    return {
        "dm.xpt": make_xpt_from_rows("DM", DM_COLUMNS, dm_record),
        "ex.xpt": make_xpt_from_rows(
            "EX", "USUBJID EXSTDTC EXENDTC", ("10010001", "2020-01-01", "")
        ),
        "ds.xpt": make_xpt_from_rows("DS", "USUBJID DSCAT DSDECOD DSSTDTC", ds_record),
        "suppdm.xpt": qualifiers("SAFETY"),
    }


def qualifiers(*names: str) -> bytes:
    return make_xpt_from_rows(
        "SUPPDM",
        "RDOMAIN USUBJID QNAM QVAL",
        *[("DM", "10010001", n, "Y") for n in names],
    )


def make_ae_files(*subjects) -> dict[str, bytes]:
    return {
        "ae.xpt": make_xpt_from_rows(
            "AE", "USUBJID SEX", *[(subject, "?") for subject in subjects]
        )
    }


def write_study_folders(root: Path, studies: dict[str, dict[str, bytes]]) -> str:
    for folder, files in studies.items():
        (root / folder).mkdir(parents=True, exist_ok=True)
        for name, data in files.items():
            (root / folder / name).write_bytes(data)
    return str(root)


def read_csv_rows(folder: Path) -> list[list[str]]:
    (file,) = folder.glob("*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        return list(csv.reader(lines))


def test_colliding_qualifier_names_get_distinct_columns(spark, tmp_path):
    files = study() | {"suppdm.xpt": qualifiers("SEX", "SEX_X", "REC_NO")}
    dm = load_study(spark, write_study_folders(tmp_path, {"a": files}), ["DM"])["DM"]
    assert_rows_equal(
        dm.select("rec_no", "rec_no_", "sex_x_", "sex_y", "sex_x"),
        [(1, "Y", "F", "Y", "Y")],
    )


@example(
    [
        ["a", "A", "a_x", "a_x_", "rec_no", "rec_no_", "a", "a_3"],
        ["REC_NO", "rec_no"],
        [],
    ]
)
@given(
    st.lists(
        st.lists(st.sampled_from("a A a_x a_y a_x_ b rec_no rec_no_".split())),
        min_size=40,
    )
)
def test_name_disambiguation_matches_in_python_and_spark(spark, headers):
    df = spark.createDataFrame([(names,) for names in headers], "names array<string>")
    actual = [
        names
        for (names,) in collect_rows(
            df.select(disambiguate_name_array(df.names, ["rec_no"]))
        )
    ]
    assert actual == [disambiguate_names(names, ["rec_no"]) for names in headers]
    assert all(
        len({"rec_no", *map(str.lower, names)}) == len(names) + 1 for names in actual
    )


def test_reads_flat_folder_as_single_table(spark, tmp_path):
    files = {
        "a.xpt": make_xpt_from_rows("A", "FOLDER X", ("f", 1.0)),
        "b.xpt": make_xpt_from_rows("B", "X", (2.0,)),
    }
    root = (
        write_study_folders(tmp_path, {"flat": files | {"notes.txt": b"no data set"}})
        + "/flat"
    )
    df = read_xpt(spark, root).select("folder", "file_name", "row_no", "folder_", "x")
    assert_rows_equal(
        df, [("flat", "a.xpt", 1, "f", 1.0), ("flat", "b.xpt", 1, None, 2.0)]
    )
    assert read_xpt(spark, root, columns=["X"]).columns == [
        "folder",
        "file_name",
        "row_no",
        "x",
    ]
    with pytest.raises(MissingInputError, match="nope"):
        read_xpt(spark, root, columns=["nope"])


SMALL_HEAP_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from trialframe.catalogue import JOBS

settings = {"spark.driver.memory": "700m", "spark.sql.shuffle.partitions": 8}
settings["spark.ui.enabled"] = False
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
print(*[JOBS[name](spark, sys.argv[1]).count() for name in ("xpt_file_check", "stream_xpt_ingest")])
"""


def test_reads_row_group_larger_than_heap(tmp_path):
    data = make_xpt("AE", [Var("A", True, 32_000)], [("a",)] * 32)
    files = [
        {"folder": str(n), "file_name": "ae.xpt", "file_bytes": data}
        for n in range(700)
    ]
    pq.write_table(make_arrow_table("xpt_files", files), tmp_path / "xpt_files.parquet")
    command = [sys.executable, "-c", SMALL_HEAP_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
    )
    assert result.stdout.split() == [b"700", b"700"], result.stderr[-2000:]
