"""Conformance report tests: injected faults are reported and a clean study has no findings.

All test data is synthetic.
"""

from pyspark.sql.functions import col

from tests.support.compare import assert_rows_equal
from tests.support.xpt import Var, make_xpt, make_xpt_from_rows
from trialframe.functions.dates import is_iso_8601
from trialframe.plans.transport.standard import DATASET_VARIABLES


def make_conforming_xpt(
    dataset: str,
    *row_overrides: dict,
    member: str = "",
    **variable_overrides: Var | None,
) -> bytes:
    """Build an XPT file with one record per override dict, applied to conforming defaults."""
    defaults, variables = {}, {}
    for v in DATASET_VARIABLES[dataset]:
        text = (
            "2020-03-05"
            if v.name.endswith("dtc")
            else "" if "idvar" in v.name else "S1"
        )
        defaults[v.name] = v.terms[0] if v.terms else text if v.is_text else 1.0
        variables[v.name] = Var(
            v.name.upper(), v.is_text, 50 if v.is_text else 8, "Label"
        )
    variables = {name: v for name, v in (variables | variable_overrides).items() if v}
    rows = [
        [(defaults | override)[name] for name in variables]
        for override in row_overrides
    ]
    return make_xpt(member or dataset.upper(), list(variables.values()), rows)


def make_handwritten_study(
    onset: str = "2020-03-05T10:30", sponsor_id: str = "007"
) -> dict[str, bytes]:
    """Build a study from hard-coded rows, independent of the library's copy of the standard."""
    event = (
        "headache",
        "Headache",
        "Nervous system",
        "N",
        "POSSIBLE",
        onset,
        "2020-04",
    )
    return {
        "dm": make_xpt_from_rows(
            "DM",
            "STUDYID DOMAIN USUBJID SUBJID SITEID AGE AGEU SEX RACE ARM ACTARM",
            (
                "T1",
                "DM",
                "T1-01",
                "01",
                "A",
                54.0,
                "YEARS",
                "F",
                "ASIAN",
                "Placebo",
                "Placebo",
            ),
        ),
        "ex": make_xpt_from_rows(
            "EX",
            "STUDYID DOMAIN USUBJID EXSEQ EXTRT EXDOSE EXDOSU EXSTDTC EXENDTC",
            ("T1", "EX", "T1-01", 1.0, "PLACEBO", 0.0, "mg", "2020-03-01", "2020---15"),
        ),
        "ds": make_xpt_from_rows(
            "DS",
            "STUDYID DOMAIN USUBJID DSSEQ DSTERM DSDECOD DSCAT DSSTDTC",
            (
                "T1",
                "DS",
                "T1-01",
                1.0,
                "Done",
                "COMPLETED",
                "DISPOSITION EVENT",
                "2020",
            ),
        ),
        "ae": make_xpt_from_rows(
            "AE",
            "STUDYID DOMAIN USUBJID AESEQ AESPID AETERM AEDECOD AEBODSYS AESER AEREL AESTDTC"
            " AEENDTC",
            ("T1", "AE", "T1-01", 1.0, "007", *event),
        ),
        "suppae": make_xpt_from_rows(
            "SUPPAE",
            "STUDYID RDOMAIN USUBJID IDVAR IDVARVAL QNAM QLABEL QVAL",
            (
                "T1",
                "AE",
                "T1-01",
                "AESPID",
                sponsor_id,
                "AESI",
                "Of special interest",
                "N",
            ),
            ("T1", "AE", "T1-01", "AESEQ", "1.0", "AETRTEM", "Treatment emergent", "Y"),
        ),
        "vs": make_xpt_from_rows("VS", "USUBJID VSSEQ VSDTC", ("T1-01", 1.0, onset)),
    }


def test_is_iso_8601_requires_full_match(spark):
    day = "2020-03-05"
    valid = ["2020", "2020-03", day, "2020---15", "--03-05", f"{day}T10", f"{day}T-:30"]
    valid += [f"{day}T23:59:59.5", f"{day}T10:30+01:00"]
    invalid = [
        f"{day}T99:99",
        f"{day} junk",
        f"{day}T",
        f"{day}\n",
        "2020---99",
        "2020-02-30",
    ]
    invalid += ["2020-3-5", "0000", "-", "2020--"]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "t string")
    assert_rows_equal(df.where(is_iso_8601(col("t"))), [(text,) for text in valid])
