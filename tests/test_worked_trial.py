"""Check job results against hand-calculated values for a synthetic five-subject trial."""

from datetime import date, datetime
from hashlib import sha256
from math import exp, sqrt

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import write_tables
from trialframe.catalogue import JOBS

P, H = "Placebo", "Xanomeline High Dose"
EARLY = datetime(2020, 2, 1)
LATE = datetime(2022, 6, 1)


def jan_date(day: int) -> date:
    return date(2020, 1, day)


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    def serialize(value):
        return value.isoformat() if type(value) is date else value

    return [
        {"studyid": "S", **defaults, **dict(zip(columns.split(), map(serialize, v)))}
        for v in values
    ]


TRIAL = {
    "sdtm_dm": rows(
        "usubjid siteid age sex arm actarm",
        ("P1", "2", 30, "F", P, P),
        ("P2", "2", 65, "M", P, P),
        ("P3", "2", 40, "F", H, P),
        ("H1", "1", 70, "M", H, H),
        ("H2", "1", 50, "F", H, H),
        ageu="YEARS",
        race="WHITE",
    ),
    "sdtm_ex": rows(
        "usubjid exseq exdose exstdtc exendtc",
        ("P1", 1, 0, jan_date(1), jan_date(10)),
        ("P2", 1, 0, jan_date(1), jan_date(4)),
        ("P3", 1, 0, jan_date(1), jan_date(10)),
        ("H1", 1, 50, jan_date(1), jan_date(3)),
        ("H1", 2, 100, jan_date(6), jan_date(8)),
        ("H2", 1, 50, jan_date(3), jan_date(6)),
        ("H2", 1, 80, jan_date(5), jan_date(6)),
    ),
    "sdtm_ds": rows(
        "usubjid dsdecod dsstdtc dsterm loaded_at",
        ("P1", "COMPLETED", jan_date(10), "", EARLY),
        ("P2", "WITHDREW", jan_date(4), ' said "no",\nleft', EARLY),
        ("P3", "COMPLETED", jan_date(10), "", EARLY),
        ("H1", "DEATH", jan_date(8), "", LATE),
        ("H2", "ADVERSE EVENT", jan_date(6), "", EARLY),
        dsseq=1,
        dsgrpid="TRT",
        dscat="DISPOSITION EVENT",
    ),
    "sdtm_ae": rows(
        "usubjid aeseq aeterm aedecod aebodsys aesev aeser aerel aestdtc aeendtc aeout loaded_at",
        (
            "P1",
            1,
            "ache",
            "ACHE",
            "HEAD",
            "MILD",
            "N",
            "UNLIKELY",
            jan_date(5),
            jan_date(6),
        ),
        (
            "H1",
            1,
            "ache",
            "ACHE",
            "HEAD",
            "MILD",
            "N",
            "POSSIBLE",
            jan_date(2),
            jan_date(3),
        ),
        (
            "H1",
            1,
            "ache",
            "ACHE",
            "HEAD",
            "MODERATE",
            "N",
            "POSSIBLE",
            jan_date(2),
            jan_date(4),
            "",
            LATE,
        ),
        (
            "H1",
            2,
            "rash",
            "RASH",
            "SKIN",
            "SEVERE",
            "Y",
            "UNLIKELY",
            jan_date(7),
            jan_date(8),
            "FATAL",
        ),
        ("H2", 1, " Ache", "RASH", "SKIN", "MILD", "N", "POSSIBLE", jan_date(1), ""),
        (
            "H2",
            2,
            "ache",
            "ACHE",
            "HEAD",
            "MILD",
            "N",
            "PROBABLE",
            "2020-01-05T10:30",
            "",
        ),
        ("X", 1, "ache", "ACHE", "HEAD", "MILD", "N", "", "2020-01", ""),
    ),
    "sdtm_lb": rows(
        "usubjid lbdtc lbstresn lbtestcd lbstnrlo lbstnrhi",
        *[
            (s, jan_date(1), v)
            for s, v in {"P1": 20, "P2": 30, "P3": 40, "H1": 20, "H2": 40}.items()
        ],
        *[
            (s, "2020-02-25", v)
            for s, v in {"P1": 22, "P2": 30, "P3": 41, "H1": 130}.items()
        ],
        ("H2", "2020-02-25", 140),
        ("H2", "2020-01-20", 35),
        ("H1", "2020-02-29", 2.5, "BILI", None, 1),
        ("H2", "2020-02-29", 3, "BILI", None, 1),
        ("H2", "2020-03-26", 200, "ALP", 30, 100),
        lbtestcd="ALT",
        lbstnrlo=10,
        lbstnrhi=40,
    ),
    "sdtm_suppdm": rows(
        "usubjid qnam qval",
        ("P1", "SAFETY", "Y"),
        ("P1", "COMPLT24", "Y"),
        ("H1", "SAFETY", "Y"),
        ("H1", "SAFETY", "N"),
        ("H2", "PREVSUBJ", "P2"),
        ("X", "SAFETY", "Y"),
        rdomain="DM",
    ),
    "sdtm_suppds": rows(
        "idvar idvarval qnam qval",
        ("DSSEQ", "1.0", "VERIFIED", "Y"),
        ("DSGRPID", "TRT", "VERIFIED", "N"),
        ("DSSEQ", "9", "DSNOTE", "lost"),
        rdomain="DS",
        usubjid="H2",
    ),
    "sdtm_suppae": rows(
        "qnam qval",
        ("AETERM3", "and legs"),
        ("AETERM1", "on arms"),
        rdomain="AE",
        usubjid="H1",
        idvar="AESEQ",
        idvarval="2",
    ),
}

# ACHE occurs in 2 of 2 active and 1 of 3 control subjects: R = 6/5, S = 2/5 and P = 8/25.
RATIO_MARGIN = exp(1.96 * sqrt((8 / 25) / (6 / 5 * 2 / 5)))
# Day 4: 2 dropouts among 5 at risk (2 in the active arm). Day 8: 1 among 3 (1 in the active arm).
EXPECTED_DROPOUTS = 2 * 2 / 5 + 1 / 3
DROPOUT_VARIANCE = 2 * (2 / 5) * (3 / 5) * (3 / 4) + (1 / 3) * (2 / 3)
# Mean baseline ALT is 30 in both arms, with mean changes of 105 and 1. Within-arm sums of squares
# are 400 (baseline) and 52 (change), and the cross-product sum is -110, on two degrees of freedom.
EFFECT_STD_ERROR = sqrt((52 - 110**2 / 400) / 2 * (1 / 2 + 1 / 3))


def expected_sampled_subject(*subjects: str) -> str:
    return min(
        subjects, key=lambda subject: sha256(f"review-1:{subject}".encode()).hexdigest()
    )


@pytest.fixture(scope="module")
def trial_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("trial"), **TRIAL)


def test_term_pairs(spark, trial_dir):
    assert_rows_equal(
        JOBS["ae_term_pairs"](spark, trial_dir, 2), [("ACHE", "RASH", 2, 4, 2, 1.0)]
    )
