"""Adverse events: record counts, the ADAE and ADTTE analysis tables, and safety tables."""
