"""Build and maintain the subject-level analysis dataset (ADSL) and subject summary tables."""
