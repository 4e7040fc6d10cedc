"""Study-specific configuration for ADSL."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal

from trialframe.plans.terminology import ARM_CODES, POPULATION_FLAGS


@dataclass(frozen=True)
class AdslSpec:
    """Code lists and rules of the ADSL derivation.

    Two questionable defaults are kept so that existing tables remain reproducible: ages of
    exactly 65 and 75 fall in the group below their label, and a disposition event with a blank
    reason counts as discontinued treatment. :meth:`corrected` disables both.
    """

    arm_codes: Mapping[str, int] = field(default_factory=ARM_CODES.copy)
    age_edges: Sequence[float] = (0, 65, 75, math.inf)
    age_labels: Sequence[str] = ("<65", "65-74", "75+")
    age_closed: Literal["left", "right"] = "right"
    flags: Mapping[str, str] = field(default_factory=POPULATION_FLAGS.copy)
    """Mapping of qualifier names to flag columns."""
    completer_flag: str = "compfl24"
    """The flag column that is 'Y' for subjects who completed treatment."""
    blank_reason_discontinues: bool = True

    def __post_init__(self) -> None:
        if self.completer_flag not in self.flags.values():
            raise ValueError(
                f"completer_flag {self.completer_flag!r} is not among the flags"
            )

    def corrected(self) -> AdslSpec:
        """Return a copy with left-closed age groups and a required discontinuation reason."""
        return replace(self, age_closed="left", blank_reason_discontinues=False)

    @property
    def columns(self) -> list[str]:
        """The columns of the full table, in order."""
        return [
            "studyid",
            "usubjid",
            "subjid",
            "age",
            "ageu",
            "agegrp1",
            "sex",
            "race",
            "trtsdt",
            "trtedt",
            "trt01p",
            "trt01pn",
            "trt01a",
            "trt01an",
            "fasfl",
            *self.flags.values(),
            "eosstt",
            "eosdt",
            "dcsreas",
            "eotstt",
            "dctreas",
        ]


DEFAULT_SPEC = AdslSpec()

# The variables that ADSL reads from each domain.
SOURCE_COLUMNS = {
    "dm": (
        "studyid",
        "usubjid",
        "subjid",
        "age",
        "ageu",
        "sex",
        "race",
        "arm",
        "actarm",
    ),
    "suppdm": ("rdomain", "usubjid", "qnam", "qval"),
    "ex": ("usubjid", "exstdtc", "exendtc"),
    "ds": ("usubjid", "dscat", "dsdecod", "dsstdtc"),
}
