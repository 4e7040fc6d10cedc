"""CLI entry point for ``python -m trialframe`` and ``spark-submit``."""

import sys

from trialframe.cli import main

sys.exit(main())
