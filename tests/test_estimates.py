"""Tests that the sketch-based reports stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, when

from tests.support.compare import run_query, collect_rows
from trialframe.plans.events import estimates, jobs
from trialframe.statements import load_statement


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_subjects_within_error_bounds(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """SELECT row_kind, category, count(*), count(DISTINCT usubjid)
        FROM (SELECT usubjid, aedecod AS term, aebodsys AS system, '' AS "all" FROM sdtm_ae)
        UNPIVOT (category FOR row_kind IN (term, system, "all"))
        WHERE usubjid <> '' GROUP BY ALL""",
    )
    approx_rows = collect_rows(jobs.approx_subjects_per_term(spark, data_dir))
    for actual, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_approx_duration_quartiles_within_error_bounds(spark, data_dir):
    durations = dict(
        run_query(
            data_dir,
            f"""SELECT aedecod, list(aendt - astdt + 1 ORDER BY aendt - astdt)
            FROM ({load_statement("ae")}) WHERE aendt >= astdt AND aedecod IS NOT NULL GROUP BY ALL""",
        )
    )
    approx_rows = collect_rows(jobs.approx_duration_quartiles(spark, data_dir))
    assert len(approx_rows) == len(durations)
    for term, n, min_days, *quartiles, max_days in approx_rows:
        days = durations[term]
        assert (n, min_days, max_days) == (len(days), days[0], days[-1])
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert value in days
            assert bisect_left(days, value) <= (quantile + 0.01) * n + 1
            assert bisect_right(days, value) >= (quantile - 0.01) * n - 1


def assert_frequent_terms(approx_rows: list[tuple], terms: list[str | None]) -> None:
    counts = Counter(
        filter(
            None, ((term or "").strip(" ").encode().upper().decode() for term in terms)
        )
    )
    total = counts.total()
    assert {t for t, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in approx_rows
    }
    for verbatim, estimate, n_total in approx_rows:
        assert n_total == total and counts[verbatim] >= 0.001 * total
        assert abs(estimate - counts[verbatim]) <= 0.001 * total


def test_approx_frequent_verbatims_within_error_bounds(spark, data_dir):
    terms = [term for (term,) in run_query(data_dir, "SELECT aeterm FROM sdtm_ae")]
    assert_frequent_terms(
        collect_rows(jobs.approx_frequent_verbatims(spark, data_dir)), terms
    )


def test_frequent_verbatims_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 500
    verbatim = when(bucket < 20, concat(lit("often "), bucket)).otherwise(
        col("id").cast("string")
    )
    ae = spark.range(200_000, numPartitions=5).select(verbatim.alias("aeterm"))
    approx_rows = collect_rows(estimates.estimate_frequent_verbatims(ae, 0.002))
    assert len(approx_rows) == 20
    assert_frequent_terms(approx_rows, [term for (term,) in collect_rows(ae)])
