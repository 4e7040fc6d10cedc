"""Deterministic sampling of subjects for source-data review, reproducible by an auditor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2

from trialframe.operators.ordering import group_aggregate, row_number, apply_window
from trialframe.operators.skew import find_hot_keys
from trialframe.plans.subjects.facts import get_unique_subjects

_SITE_KEYS = ("studyid", "siteid")


def sample_per_site(dm: DataFrame, seed: str, one_in: int) -> DataFrame:
    """Sample one in ``one_in`` of each site's subjects, rounded up.

    Subjects are selected in order of the SHA-256 digest of ``<seed>:<usubjid>``, which can be
    recomputed independently and does not depend on partitioning or row order.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    digest = sha2(concat(lit(f"{seed}:"), "usubjid"), 256)
    subjects = get_unique_subjects(dm).select(
        "usubjid", *_SITE_KEYS, digest.alias("digest")
    )
    window_exprs = {
        "draw_no": row_number(),
        "n_stratum": group_aggregate(F.sum, lit(1)),
    }
    return (
        apply_window(
            subjects,
            _SITE_KEYS,
            ["digest"],
            window_exprs,
            find_hot_keys(dm, _SITE_KEYS),
        )
        .where((col("draw_no") - 1) * one_in < col("n_stratum"))
        .select("usubjid", *_SITE_KEYS, col("draw_no").cast("int"), "n_stratum")
    )
