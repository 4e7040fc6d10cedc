"""Checks on physical plans."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql.classic.dataframe import DataFrame

_UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and count the rows that its shuffles write. Adaptive execution must be off."""

    def below(node) -> int:
        written = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        own = written.get().value() if written.isDefined() else 0
        return own + sum(below(children.apply(n)) for n in range(children.size()))

    df.collect()
    return below(df._jdf.queryExecution().executedPlan())


@contextmanager
def plans_run() -> Iterator[list[str]]:
    """Gather the plan of everything that is written, checkpointed or collected in the block."""
    plans = []

    def recording(action):
        def record_and_run(df, *arguments, **options):
            plans.append(get_query_plan(df))
            return action(df, *arguments, **options)

        return record_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(recording(DataFrame.write.fget)))
        for name in ("checkpoint", "collect"):
            patch.setattr(DataFrame, name, recording(getattr(DataFrame, name)))
        yield plans


def assert_scalable(df: DataFrame, *earlier_plans: str) -> None:
    """No join without a key, no window without a partition, and no Python on the rows."""
    for plan in (*earlier_plans, get_query_plan(df)):
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
        assert not [operator for operator in _UNSCALABLE_PLAN_NODES if operator in plan]
