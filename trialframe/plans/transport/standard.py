"""The subset of the SDTM and ADaM standards that deliveries and exports must conform to."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from trialframe.plans.terminology import DISPOSITION_EVENT, FATAL, SEVERITIES


@dataclass(frozen=True)
class Variable:
    """A standard variable definition. Required variables must be populated on every record."""

    name: str
    core: Literal["required", "expected", "permissible"]
    is_text: bool = True
    terms: tuple[str, ...] = ()


# CDISC controlled terminology.
AGE_UNITS = ("YEARS", "MONTHS", "WEEKS", "DAYS", "HOURS")
SEXES = ("F", "M", "U", "INTERSEX", "UNDIFFERENTIATED")
RACES = (
    "AMERICAN INDIAN OR ALASKA NATIVE",
    "ASIAN",
    "BLACK OR AFRICAN AMERICAN",
    "NATIVE HAWAIIAN OR OTHER PACIFIC ISLANDER",
    "WHITE",
    "MULTIPLE",
    "OTHER",
    "NOT REPORTED",
    "UNKNOWN",
)
DISPOSITION_CATEGORIES = (DISPOSITION_EVENT, "PROTOCOL MILESTONE", "OTHER EVENT")
OUTCOMES = (
    "RECOVERED/RESOLVED",
    "RECOVERED/RESOLVED WITH SEQUELAE",
    "RECOVERING/RESOLVING",
    "NOT RECOVERED/NOT RESOLVED",
    FATAL,
    "UNKNOWN",
)


def _identifier_variables(domain: str) -> tuple[Variable, ...]:
    return (
        Variable("studyid", "required"),
        Variable("domain", "required", terms=(domain,)),
        Variable("usubjid", "required"),
    )


def _qualifier_variables(domain: str) -> tuple[Variable, ...]:
    return (
        Variable("studyid", "required"),
        Variable("rdomain", "required", terms=(domain,)),
        Variable("usubjid", "required"),
        Variable("idvar", "expected"),
        Variable("idvarval", "expected"),
        Variable("qnam", "required"),
        Variable("qlabel", "required"),
        Variable("qval", "required"),
    )


DOMAIN_VARIABLES = {
    "dm": (
        *_identifier_variables("DM"),
        Variable("subjid", "required"),
        Variable("siteid", "required"),
        Variable("age", "expected", is_text=False),
        Variable("ageu", "expected", terms=AGE_UNITS),
        Variable("sex", "required", terms=SEXES),
        Variable("race", "expected", terms=RACES),
        Variable("arm", "expected"),
        Variable("actarm", "expected"),
        Variable("dmdtc", "permissible"),
    ),
    "ex": (
        *_identifier_variables("EX"),
        Variable("exseq", "required", is_text=False),
        Variable("extrt", "required"),
        Variable("exdose", "expected", is_text=False),
        Variable("exdosu", "expected"),
        Variable("exstdtc", "expected"),
        Variable("exendtc", "expected"),
    ),
    "ds": (
        *_identifier_variables("DS"),
        Variable("dsseq", "required", is_text=False),
        Variable("dsgrpid", "permissible"),
        Variable("dscat", "expected", terms=DISPOSITION_CATEGORIES),
        Variable("dsterm", "required"),
        Variable("dsdecod", "required"),
        Variable("dsstdtc", "expected"),
    ),
    "ae": (
        *_identifier_variables("AE"),
        Variable("aeseq", "required", is_text=False),
        Variable("aeterm", "required"),
        Variable("aedecod", "required"),
        Variable("aebodsys", "expected"),
        Variable("aesev", "permissible", terms=SEVERITIES),
        Variable("aeser", "expected", terms=("N", "Y")),
        Variable("aerel", "expected"),
        Variable("aeout", "permissible", terms=OUTCOMES),
        Variable("aestdtc", "expected"),
        Variable("aeendtc", "expected"),
    ),
}
DATASET_VARIABLES = DOMAIN_VARIABLES | {
    f"supp{domain}": _qualifier_variables(domain.upper()) for domain in DOMAIN_VARIABLES
}

ADSL_LABELS = {
    "studyid": "Study Identifier",
    "usubjid": "Unique Subject Identifier",
    "subjid": "Subject Identifier for the Study",
    "age": "Age",
    "ageu": "Age Units",
    "agegrp1": "Pooled Age Group 1",
    "sex": "Sex",
    "race": "Race",
    "trtsdt": "Date of First Exposure to Treatment",
    "trtedt": "Date of Last Exposure to Treatment",
    "trt01p": "Planned Treatment for Period 01",
    "trt01pn": "Planned Treatment for Period 01 (N)",
    "trt01a": "Actual Treatment for Period 01",
    "trt01an": "Actual Treatment for Period 01 (N)",
    "fasfl": "Full Analysis Set Population Flag",
    "saffl": "Safety Population Flag",
    "ittfl": "Intent-To-Treat Population Flag",
    "efffl": "Efficacy Population Flag",
    "compfl8": "Completers of Week 8 Population Flag",
    "compfl16": "Completers of Week 16 Population Flag",
    "compfl24": "Completers of Week 24 Population Flag",
    "eosstt": "End of Study Status",
    "eosdt": "End of Study Date",
    "dcsreas": "Reason for Discontinuation from Study",
    "eotstt": "End of Treatment Status",
    "dctreas": "Reason for Discontinuation of Treatment",
}
