"""Reassemble long verbatim terms that are split across numbered continuation qualifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_prepend,
    col,
    collect_list,
    min_by,
    regexp_extract,
    size,
    sort_array,
    struct,
)

from trialframe.functions.numbers import parse_number
from trialframe.functions.text import is_non_empty
from trialframe.operators import INPUT_ORDER_COLUMN
from trialframe.operators.skew import salted_join

# Matches AETERM1 to AETERM99, so a record has at most 99 continuations.
_CONTINUATION_PATTERN = r"^AETERM([1-9][0-9]?)\z"


def reassemble_terms(ae: DataFrame, suppae: DataFrame) -> DataFrame:
    """Concatenate each split adverse event term and flag gaps in the continuation numbers."""
    record_keys = ["usubjid", "aeseq"]
    continuations_df = (
        suppae.where((col("rdomain") == "AE") & (col("idvar") == "AESEQ"))
        .where(col("qnam").rlike(_CONTINUATION_PATTERN) & col("qval").isNotNull())
        .groupBy(
            "usubjid",
            parse_number("idvarval").alias("aeseq"),
            regexp_extract("qnam", _CONTINUATION_PATTERN, 1)
            .try_cast("int")
            .alias("number"),
        )
        .agg(min_by("qval", INPUT_ORDER_COLUMN).alias("text"))
        .groupBy(*record_keys)
        .agg(sort_array(collect_list(struct("number", "text"))).alias("pieces"))
    )
    term_parts = array_prepend(col("pieces.text"), col("aeterm"))
    return salted_join(ae, continuations_df, record_keys, "inner").select(
        INPUT_ORDER_COLUMN,
        *record_keys,
        array_join(F.filter(term_parts, lambda text: is_non_empty(text)), " ").alias(
            "full_term"
        ),
        size("pieces").alias("n_pieces"),
        (array_max("pieces.number") > size("pieces")).alias("has_gap"),
    )
