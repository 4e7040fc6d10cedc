"""Controlled terminology and default study vocabulary used by the derivations."""

# Treatment arms and their numeric codes.
HIGH_DOSE = "Xanomeline High Dose"
LOW_DOSE = "Xanomeline Low Dose"
PLACEBO = "Placebo"
SCREEN_FAILURE_ARM = "Screen Failure"
ARM_CODES = {HIGH_DOSE: 1, LOW_DOSE: 2, PLACEBO: 3, SCREEN_FAILURE_ARM: 99}
ACTIVE_ARMS = (HIGH_DOSE, LOW_DOSE)

# Maps demographics qualifiers to population flag columns.
POPULATION_FLAGS = {
    "SAFETY": "saffl",
    "ITT": "ittfl",
    "EFFICACY": "efffl",
    "COMPLT8": "compfl8",
    "COMPLT16": "compfl16",
    "COMPLT24": "compfl24",
}

# The end-of-study disposition category, and the mapping of its terms to study status.
# Any unmapped term means that the subject discontinued.
DISPOSITION_EVENT = "DISPOSITION EVENT"
COMPLETED = "COMPLETED"
ONGOING = "ONGOING"
DISCONTINUED = "DISCONTINUED"
STUDY_STATUS = {COMPLETED: COMPLETED, ONGOING: ONGOING, "SCREEN FAILURE": "NOT STARTED"}
DEATH = "DEATH"
AE_DISCONTINUATION_REASONS = ("ADVERSE EVENT", DEATH)

# Adverse-event terms; severities are ordered from least to most severe.
SEVERITIES = ("MILD", "MODERATE", "SEVERE")
RELATED_CAUSALITIES = ("POSSIBLE", "PROBABLE")
FATAL = "FATAL"
