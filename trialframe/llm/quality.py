"""Document quality filtering with a rule cascade that short-circuits on the first rejection.

Rules are first profiled on a sample to estimate their cost and rejection rate, then run in order of
rejection rate per unit cost. The order never affects whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from trialframe.llm.quality_rules import RULES, TextMetrics, QualityRule
from trialframe.llm.tasks import (
    map_arrow,
    sample_rows,
    text_or_empty,
    with_struct_fields,
)

SAMPLE_SIZE = 1000


class RuleEstimate(NamedTuple):
    """A rule's estimated cost and rejection rate at its position in the cascade."""

    rule: QualityRule
    seconds: float
    """Mean CPU time per text, with no metrics cached by other rules."""
    rejection_rate: float
    """Fraction of the texts reaching this rule that it rejects."""


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
    text_column: str = "text",
) -> list[RuleEstimate]:
    """Profile rules on at most ``sample_size`` documents and order them by rejection rate per cost.

    Rules are selected greedily, based on the texts that pass all earlier rules. If two rules reject
    the same texts, the more expensive one therefore moves to the end. Rules that reject nothing run
    last, cheapest first. If the sample is empty, the input order is preserved.
    """
    sample_df = sample_rows(
        docs.select(text_or_empty(text_column).alias("text")), sample_size
    )
    result_type = "array<struct<seconds:double, rejects:boolean>>"
    profile_col = map_arrow(
        partial(_profile_rules, rules=rules), col("text"), result_type
    )
    rows = [profile for (profile,) in sample_df.select(profile_col).collect()]
    profiles = np.array(rows, float).reshape(len(rows), len(rules), 2)
    seconds = np.maximum(profiles[..., 0].sum(axis=0) / max(len(rows), 1), 1e-9)
    is_rejected = profiles[..., 1].astype(bool)

    cascade, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_rates = is_rejected.sum(axis=0) / max(len(is_rejected), 1)
        best = min(
            remaining, key=lambda i: (-rejection_rates[i] / seconds[i], seconds[i])
        )
        cascade.append(
            RuleEstimate(
                rules[best], float(seconds[best]), float(rejection_rates[best])
            )
        )
        remaining.remove(best)
        is_rejected = is_rejected[~is_rejected[:, best]]
    return cascade


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    measures: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
    text_column: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the requested integer :class:`TextMetrics` as columns.

    ``rejected_by`` is the name of the first rule in the cascade that rejects the text, or null. If
    several rules would reject it, the one reported depends on this run's timings. Null text is
    treated as empty, which the default rules reject. Each row is evaluated in full and
    independently, so duplicate rows get the same result and empty input gives empty output.
    """
    return with_struct_fields(
        docs, _build_verdict_column(docs, rules, measures, sample_size, text_column)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, without adding any columns."""
    return docs.where(
        _build_verdict_column(docs, rules, (), sample_size, text_column)["kept"]
    )


def _build_verdict_column(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    measures: Sequence[str],
    sample_size: int,
    text_column: str,
) -> Column:
    ordered_rules = [
        estimate.rule
        for estimate in plan_cascade(docs, rules, sample_size, text_column)
    ]
    fields = [
        *(f"{name}:long" for name in measures),
        "kept:boolean",
        "rejected_by:string",
    ]
    evaluate_batch = partial(_run_cascade, rules=ordered_rules, measures=measures)
    return map_arrow(
        evaluate_batch, text_or_empty(text_column), f"struct<{','.join(fields)}>"
    )


def _run_cascade(
    texts: pa.Array, rules: Sequence[QualityRule], measures: Sequence[str]
) -> pa.Array:
    def evaluate_text(metrics: TextMetrics) -> dict:
        rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        metric_values = {name: getattr(metrics, name) for name in measures}
        return metric_values | {"kept": rejected_by is None, "rejected_by": rejected_by}

    return pa.array(
        [
            evaluate_text(TextMetrics(text))
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    )


def _profile_rules(texts: pa.Array, rules: Sequence[QualityRule]) -> pa.Array:
    def profile_rule(rule: QualityRule, text: bytes) -> dict:
        start = time.thread_time()
        is_rejected = bool(rule.rejects(TextMetrics(text)))
        return {"seconds": time.thread_time() - start, "rejects": is_rejected}

    encoded_texts = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [[profile_rule(rule, text) for rule in rules] for text in encoded_texts]
    )
