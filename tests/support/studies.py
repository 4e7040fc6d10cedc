"""Pure-Python reference implementation of the XPT jobs, computing expected results per study."""

from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path
from typing import NamedTuple

from tests.support.tables import read_rows
from tests.support.xpt import ParsedFile, parse_xpt

Study = dict[str, ParsedFile]


def read_delivered_files(data_dir: str) -> list[tuple[dict, ParsedFile]]:
    files = sorted(read_rows(data_dir, "xpt_files"), key=lambda file: file["file_id"])
    return [(file, parse_xpt(file["file_bytes"])) for file in files]


def load_latest_studies(data_dir: str) -> dict[str, Study]:
    """Return each folder's latest files, keyed by lowercase name without the .xpt extension."""
    studies = defaultdict(dict)
    for file, parsed in read_delivered_files(data_dir):
        studies[file["folder"]][file["file_name"].lower().removesuffix(".xpt")] = parsed
    return studies


def unpack_to_folders(data_dir: str, root: Path) -> str:
    """Write the delivered files to disk, with modification times increasing in delivery order."""
    for n, (file, _) in enumerate(read_delivered_files(data_dir), 1):
        path = root / file["folder"] / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
        os.utime(path, (n, n))
    return str(root)


class MergeResult(NamedTuple):
    status: str
    added_names: list[str] = []
    added_cells: list[list] = []


def merge_domain(study: Study, domain: str) -> MergeResult:
    parent = study.get(domain.lower())
    supp = study.get(f"supp{domain.lower()}", ParsedFile("ok"))
    if parent is None:
        return MergeResult("missing")
    if parent.status != "ok" or supp.status != "ok":
        return MergeResult("unreadable")

    qualifiers = [q for q in supp.rows if q["RDOMAIN"] == domain]
    qualifiers = [q for q in qualifiers if q.get("IDVAR", "").strip()] or qualifiers
    is_text = {v.name: v.is_text for v in parent.variables}
    qval_by_key, qnams_by_idvar = {}, {}
    for q in qualifiers:
        idvar = q["IDVAR"] if q.get("IDVAR", "").strip() else None
        try:
            join_key = idvar and (
                q["IDVARVAL"] if is_text[idvar] else float(q["IDVARVAL"])
            )
        except (KeyError, ValueError):
            return MergeResult("bad_key")
        qnams_by_idvar.setdefault(idvar, set()).add(q["QNAM"])
        qval_by_key.setdefault((q["USUBJID"], idvar, join_key, q["QNAM"]), q["QVAL"])
    columns = [
        (idvar, qnam)
        for idvar in qnams_by_idvar
        for qnam in sorted(qnams_by_idvar[idvar])
    ]
    cells = [
        [
            qval_by_key.get((row["USUBJID"], idvar, row.get(idvar), qnam))
            for idvar, qnam in columns
        ]
        for row in parent.rows
    ]
    return MergeResult("loaded", [qnam for _, qnam in columns], cells)


def passes_adsl_checks(study: Study) -> bool:
    required_columns = {
        "dm": "STUDYID USUBJID SUBJID AGE AGEU SEX RACE ARM ACTARM",
        "ex": "USUBJID EXSTDTC EXENDTC",
        "ds": "USUBJID DSCAT DSDECOD DSSTDTC",
        "suppdm": "RDOMAIN USUBJID QNAM QVAL",
    }
    return (
        all(
            name in study and study[name].has(*columns.split())
            for name, columns in required_columns.items()
        )
        and all(
            merge_domain(study, domain).status == "loaded"
            for domain in ("DM", "EX", "DS")
        )
        and len({row["USUBJID"] for row in study["dm"].rows}) == len(study["dm"].rows)
    )
