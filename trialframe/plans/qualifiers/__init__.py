"""Audit supplemental qualifiers and merge them into their parent domains."""
