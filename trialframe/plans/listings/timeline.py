"""Patient profiles: each subject's dosing, adverse event and disposition records in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, datediff, lit, when

from trialframe.functions.dates import parse_date, study_day
from trialframe.functions.text import is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.ordering import group_aggregate, row_number, lag, apply_window
from trialframe.operators.reshape import union_tables


def build_timeline(ex: DataFrame, ae: DataFrame, ds: DataFrame) -> DataFrame:
    """Union EX, AE and DS and number each subject's records by date.

    Records on the same day are ordered by domain (EX, AE, DS), then by input order.
    """
    sources = {
        "EX": (ex, "exstdtc", "extrt"),
        "AE": (ae, "aestdtc", "aedecod"),
        "DS": (ds, "dsstdtc", "dsdecod"),
    }
    entries = union_tables(
        df.where(is_non_empty("usubjid")).select(
            "usubjid",
            lit(domain).alias("domain_code"),
            lit(precedence).alias("precedence"),
            INPUT_ORDER_COLUMN,
            parse_date(date_col).alias("on_date"),
            col(description_col).alias("description"),
        )
        for precedence, (domain, (df, date_col, description_col)) in enumerate(
            sources.items()
        )
    )
    order_by = [asc_nulls_last("on_date"), "precedence", INPUT_ORDER_COLUMN]
    window_exprs = {
        "entry_no": row_number(),
        "date_before": lag("on_date"),
        "first_dose": group_aggregate(
            F.min, when(col("domain_code") == "EX", col("on_date"))
        ),
    }
    return apply_window(entries, ["usubjid"], order_by, window_exprs).select(
        "usubjid",
        "entry_no",
        "domain_code",
        INPUT_ORDER_COLUMN,
        "on_date",
        "description",
        study_day("on_date", "first_dose").alias("study_day"),
        datediff("on_date", "date_before").alias("days_since_previous"),
    )
