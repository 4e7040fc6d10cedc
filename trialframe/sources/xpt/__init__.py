"""Parallel reader and writer for SAS transport (XPT) version 5 files.

Rows are fixed-width, so a file of any size can be split into blocks that are validated and
decoded independently with built-in Spark expressions. Python is only used for byte I/O to and
from storage.
"""

from trialframe.sources.xpt.reader import TransportFiles, inspect_files, read_xpt
from trialframe.sources.xpt.writer import unwritable_reason, write_xpt

__all__ = [
    "TransportFiles",
    "inspect_files",
    "read_xpt",
    "unwritable_reason",
    "write_xpt",
]
