"""Generate small test tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted bytes and files.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.support.xpt import Var, make_xpt

NAN = float("nan")
HOT_SUBJECT = "S-01"
ARMS = ["Placebo", "Xanomeline Low Dose", "Xanomeline High Dose"]
FLAGS = ["SAFETY", "ITT", "EFFICACY", "COMPLT8", "COMPLT16", "COMPLT24"]

_EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "\t",
    "\x0b",
    "\u00a0",
    "é",
    "e\u0301",
    "\U0001f600",
    "\uffff",
    "a.b`c",
]
_EDGE_CASE_DATES = [
    *[
        None,
        "",
        " ",
        "UNK",
        "2020",
        "2020-03",
        "2020-13",
        "2020---15",
        "2020---1",
        "2020-3-5",
    ],
    *[
        "2020-02-30",
        "2019-02-29",
        "2020-02-29",
        " 2020-03-05",
        "05/03/2020",
        "0000-01-01",
        "0000",
    ],
    *[
        "2020-03-05T10:30",
        "2020-03-05T23:59:59",
        "2020-03-05T24:00",
        "2020-03-05T10:30:60",
    ],
    *["2020-03-05T10", "2020-03-05x", "2020-03-05T10:30\n", "2020\n", "２０２０-03-05"],
]
_EDGE_CASE_KEYS = [
    None,
    "",
    "n/a",
    " 1",
    "1.0",
    "2 ",
    "+3",
    "1.5",
    "NaN",
    "1d",
    "-0",
    "\t1",
    "0x1",
]
_FREE_TEXT = [
    'a "b", c',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "  padded  ",
    "#x",
    '""',
]
_INVALID_UTF8 = [b"\x92", b"caf\xc3", b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80"]


class _TestDataGenerator(Random):
    def pick(
        self,
        typical_values: list,
        edge_cases: list = _EDGE_CASE_TEXT,
        share: float = 0.15,
    ):
        return self.choice(edge_cases if self.random() < share else typical_values)

    def subject(self) -> str | None:
        if self.random() < 0.3:
            return HOT_SUBJECT
        return self.pick(
            [f"S-{n:02d}" for n in range(90)], [None, "", "s-02", "S-03 ", "X"], 0.1
        )

    def day(self, min_offset: int, max_offset: int) -> str | None:
        valid_date = date(2020, 1, 1) + timedelta(self.randint(min_offset, max_offset))
        return self.pick([valid_date.isoformat()], _EDGE_CASE_DATES)

    def seq(self) -> float | None:
        return self.pick(
            [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [None, NAN, 0.0, 1.5, -1.0, 1e15, 1e16]
        )

    def study(self) -> str | None:
        return self.pick(["A", "A", "B"], [None, "", "a", "A ", "../x y%", "é" * 101])

    def dm(self, usubjid: str | None) -> dict:
        arm = self.pick(ARMS, [None, "", "Screen Failure", "placebo"])
        return {
            "usubjid": usubjid,
            "subjid": self.pick(["001", "002"]),
            "siteid": self.pick(["01", "02", "03"]),
            "age": self.pick(
                [30.0, 64.5, 65.0, 70.1, 75.0, 76.0], [None, NAN, 0.0, -1.0, 130.0]
            ),
            "ageu": self.pick(["YEARS"], ["MONTHS", None], 0.05),
            "sex": self.pick(["F", "M"]),
            "race": self.pick(["WHITE", "ASIAN", "MISSING"]),
            "arm": arm,
            "actarm": self.pick([arm], [*ARMS, None]),
            "dmdtc": self.day(-9, 0),
        }

    def ex(self) -> dict:
        start = self.randint(0, 200)
        return {
            "usubjid": self.subject(),
            "exseq": self.seq(),
            "extrt": self.pick(["DRUG", "PLACEBO"]),
            "exdose": self.pick([0.0, 54.0, 81.0, 0.1], [None, NAN, -5.0]),
            "exdosu": "mg",
            "exstdtc": self.pick([self.day(start, start)], ["1969-12-20"], 0.01),
            "exendtc": self.pick(
                [self.day(start - 3, start + self.choice([5, 30, 150]))], ["", None]
            ),
        }

    def ds(self) -> dict:
        terms = [
            "COMPLETED",
            "ONGOING",
            "SCREEN FAILURE",
            "ADVERSE EVENT",
            "DEATH",
            "OTHER",
        ]
        return {
            "usubjid": self.subject(),
            "dsseq": self.seq(),
            "dsgrpid": self.pick(["SCR", "TRT", ""]),
            "dscat": self.pick(
                ["DISPOSITION EVENT"], ["OTHER EVENT", "Disposition Event", None], 0.3
            ),
            "dsterm": self.pick(_FREE_TEXT),
            "dsdecod": self.pick(terms),
            "dsstdtc": self.day(*[self.randrange(60, 260, 20)] * 2),
        }

    def ae(self) -> dict:
        onset = self.randint(-10, 240)
        term = self.choice("ABCDEFGH")
        return {
            "usubjid": self.subject(),
            "aeseq": self.seq(),
            "aeterm": self.pick([f"{term} ache", f" {term} ACHE ", f"sore {term}"]),
            "aedecod": self.pick([term], [*_EDGE_CASE_TEXT, "UNCODED"]),
            "aebodsys": self.pick(["HEAD", "SKIN", "GUT"]),
            "aesev": self.pick(
                ["MILD", "MODERATE", "SEVERE"], [*_EDGE_CASE_TEXT, "Mild"]
            ),
            "aeser": self.pick(["N", "N", "Y"]),
            "aerel": self.pick(["POSSIBLE", "PROBABLE", "UNLIKELY"]),
            "aeout": self.pick(["FATAL", "UNKNOWN", "RECOVERED/RESOLVED"]),
            "aestdtc": self.pick(
                [self.day(onset, onset)], ["1582-10-10", "9999-12-31"], 0.01
            ),
            "aeendtc": self.day(onset - 2, onset + 12),
        }

    def lb(self) -> dict:
        return {
            "usubjid": self.subject(),
            "lbseq": self.seq(),
            "lbtestcd": self.pick(
                ["ALT", "ALT", "AST", "BILI", "ALP"], [None, "", " ", "alt"], 0.05
            ),
            "lbstresn": self.pick(
                [4.0, 5.0, 12.5, 20.0, 31.0, 40.0, 60.0, 75.0], [None, NAN, 0.0]
            ),
            "lbstnrlo": self.pick([5.0], [None, NAN, 30.0]),
            "lbstnrhi": self.pick([20.0], [None, NAN, 0.0, -1.0]),
            "lbdtc": self.day(*[self.randrange(-80, 300, 10)] * 2),
        }

    def supp(self, domain: str, qnams_by_idvar: dict[str, list[str]]) -> dict:
        idvar = self.choice(list(qnams_by_idvar))
        qnam = self.pick(
            qnams_by_idvar[idvar],
            [None, "", "itt", "USUBJID", "REC_NO", "a.b`c", "AETERM01"],
        )
        keys = ["SCR", "TRT", ""] if idvar == "DSGRPID" else list("123456")
        return {
            "rdomain": self.pick([domain], [domain.lower(), "EX", None], 0.05),
            "usubjid": self.subject(),
            "idvar": self.pick([idvar], [None, " ", "\t", "PAGEID", idvar.lower()]),
            "idvarval": self.pick(keys, _EDGE_CASE_KEYS, 0.3),
            "qnam": qnam,
            "qlabel": self.pick(["Label", "Other label"]),
            "qval": (
                self.subject()
                if qnam == "PREVSUBJ"
                else self.pick(["Y", "Y", "N", "y"], share=0.3)
            ),
        }

    def undecoded(self) -> dict:
        columns = ["studyid", "usubjid", "aeterm", "aedecod", "aesev", "aestdtc"]
        valid_values = [b" plain ", b"", None, "é\ufffd\U0001f600".encode()]
        return {
            "aeseq": self.seq(),
            **{name: self.pick(valid_values, _INVALID_UTF8, 0.05) for name in columns},
        }

    def pooled(self, domain: str, rows: list[dict]) -> list[dict]:
        """Add the common columns, duplicate some rows and assign non-consecutive record numbers."""
        rows = [{"studyid": self.study(), "domain": domain, **row} for row in rows]
        rows += self.sample(rows[2:], len(rows) // 20)
        self.shuffle(rows)
        load_times = [datetime(year, 1, 1) for year in range(2018, 2024)] + [
            datetime(2020, 4, 1, 9)
        ]
        return [
            {
                **row,
                "rec_no": 3 * n + self.randrange(3),
                "loaded_at": self.choice(load_times),
            }
            for n, row in enumerate(rows)
        ]

    def transport(
        self, member: str, rows: list[dict], drop_column: str = "", empty: bool = False
    ) -> bytes:
        """Serialize rows to an XPT file with randomized variable order and widths."""
        variables = []
        for name in self.sample(
            sorted(set(rows[0]) - {drop_column}), len(set(rows[0]) - {drop_column})
        ):
            values = [row[name] for row in rows if row[name] is not None]
            if any(isinstance(value, float) for value in values):
                variables.append(
                    Var(name.upper(), False, self.choice([4, 8]), self.choice("ab"))
                )
            else:
                width = max((len(value.encode()) for value in values), default=0)
                variables.append(Var(name.upper(), True, width + self.randint(1, 3)))
        records = (
            [] if empty else [[row[v.name.lower()] for v in variables] for row in rows]
        )
        return make_xpt(member, variables, records)

    def study_files(self, defect: str) -> list[tuple[str, bytes]]:
        """Return one study's files in delivery order, with the given defect injected."""
        subjects = ["S-01", "S-02", "S-03", "S-04", " S-05", ""]

        def make_rows(row_factory, count: int, **overrides) -> list[dict]:
            ids = [self.choice([*subjects, "S-01", "S-01", "X"]) for _ in range(count)]
            return [
                {**row_factory(), "usubjid": usubjid, **overrides} for usubjid in ids
            ]

        def make_qualifiers(
            domain: str, idvars: list[str], qnams: list[str]
        ) -> list[dict]:
            def make_qualifier() -> dict:
                idvar = self.choice(idvars)
                keys = (
                    ["1", " 2", "3.0", "-0"]
                    if idvar.endswith("SEQ")
                    else ["SCR", "TRT", ""]
                )
                return {
                    "rdomain": self.pick([domain], ["XX"]),
                    "idvar": idvar,
                    "idvarval": self.choice(keys),
                    "qnam": self.choice(qnams),
                    "qval": self.choice(["Y", "N", "", 'say "no", twice']),
                }

            return make_rows(make_qualifier, 40)

        tables = {
            "dm": [{**self.dm(usubjid), "studyid": "X"} for usubjid in subjects],
            "ex": make_rows(self.ex, 20),
            "ds": make_rows(self.ds, 30),
            "ae": make_rows(self.ae, 700 if defect == "large" else 25),
            "suppdm": make_qualifiers("DM", [""], [*FLAGS, "SEX"]),
            "suppds": make_qualifiers(
                "DS", ["", "DSSEQ", "DSGRPID"], ["VERIFIED", "NOTE", "DSTERM"]
            ),
            "suppae": make_qualifiers("AE", ["AESEQ"], ["AESI"]),
        }
        if defect == "repeated subject":
            tables["dm"].append(tables["dm"][0])
        elif defect == "unknown key column":
            tables["suppex"] = make_qualifiers("EX", ["PAGEID"], ["NOTE"])
        elif defect == "key is no number":
            tables["suppds"][-1].update(rdomain="DS", idvar="DSSEQ", idvarval="n/a")
        elif defect == "other type":
            tables["ae"] = [{**row, "aeseq": "1", "aeser": 1.0} for row in tables["ae"]]
        elif defect.startswith("no file "):
            del tables[defect.removeprefix("no file ")]
        drop_column = defect.removeprefix("no variable ")
        files = {
            name: self.transport(
                name.upper(), rows, drop_column, empty=defect == f"no rows {name}"
            )
            for name, rows in tables.items()
        }
        deliveries = [
            (self.choice([n, n.upper()]) + ".xpt", data) for n, data in files.items()
        ]
        if defect == "bad redelivery":
            deliveries += [("AE.xpt", files["ae"][:-1]), ("suppds.xpt", b"")]
        elif defect == "good redelivery":
            deliveries.insert(0, ("Dm.xpt", files["dm"][:400]))
        elif defect == "stray byte":
            deliveries.append(("dm.xpt", files["dm"].replace(b"S-03", b"S-\x923")))
        elif defect == "two members":
            deliveries.append(("ex.xpt", files["ex"] + files["ds"][240:]))
        return [("notes.txt", b"no data set")] if defect == "only notes" else deliveries


STUDY_DEFECTS = [
    *[
        "none",
        "large",
        "repeated subject",
        "unknown key column",
        "key is no number",
        "other type",
    ],
    *[
        "no file suppdm",
        "no file suppds",
        "no file ae",
        "no variable idvar",
        "no variable actarm",
    ],
    *["no variable dsseq", "no rows suppdm", "no rows ds", "no rows ae", "no rows dm"],
    *["bad redelivery", "good redelivery", "stray byte", "two members", "only notes"],
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table. One hot subject has about a third of each large table."""
    generator = _TestDataGenerator(seed)
    subjects = [f"S-{n:02d}" for n in range(85)] + [None, None, "", "s-02"]
    ae_qnams = ["AESI", "AESOURCE", "AETERM1", "AETERM2", "AETERM10", "AETERM100"]
    qnams_by_domain = {
        "DM": {"": [*FLAGS, "PREVSUBJ", "RACEOTH"]},
        "DS": {
            "DSSEQ": ["CRITNUM", "DSNOTE", "VERIFIED"],
            "DSGRPID": ["SIGNROLE", "VERIFIED"],
        },
        "AE": {"AESEQ": ae_qnams, "": ["AEREVIEW", "AESI"]},
    }
    undecoded_rows = [{"rec_no": n, **generator.undecoded()} for n in range(80)]
    files = [
        (defect, *file)
        for defect in STUDY_DEFECTS
        for file in generator.study_files(defect)
    ]
    return {
        "sdtm_dm": generator.pooled(
            "DM", [generator.dm(usubjid) for usubjid in subjects]
        ),
        "sdtm_ex": generator.pooled("EX", [generator.ex() for _ in range(400)]),
        "sdtm_ds": generator.pooled("DS", [generator.ds() for _ in range(350)]),
        "sdtm_ae": generator.pooled("AE", [generator.ae() for _ in range(900)]),
        **{
            f"sdtm_supp{domain.lower()}": generator.pooled(
                domain, [generator.supp(domain, qnams_by_idvar) for _ in range(600)]
            )
            for domain, qnams_by_idvar in qnams_by_domain.items()
        },
        "ae_undecoded": undecoded_rows + undecoded_rows[:5],
        "xpt_files": [
            {"file_id": 2 * n, "folder": folder, "file_name": name, "file_bytes": data}
            for n, (folder, name, data) in enumerate(files)
        ],
        "sdtm_lb": generator.pooled("LB", [generator.lb() for _ in range(2500)]),
    }
