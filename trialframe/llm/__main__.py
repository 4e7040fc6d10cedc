"""CLI entry point for the corpus reports: ``python -m trialframe.llm JOB DATA_DIR OUTPUT_DIR``."""

import sys

from trialframe.catalogue import discover_jobs
from trialframe.cli import main
from trialframe.llm import jobs

sys.exit(main(jobs=discover_jobs(jobs)))
