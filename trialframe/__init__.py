"""Clinical-trial data engineering on Spark: from SDTM deliveries to ADaM tables and reports."""

__version__ = "0.1.0"
