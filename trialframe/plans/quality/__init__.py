"""Data quality: profiling, summary statistics, key checks and cross-domain checks."""
