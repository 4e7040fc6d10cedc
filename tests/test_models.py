"""Model tests against NumPy reference implementations or expected properties."""

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import make_domain_df
from trialframe.plans.models.autocode import TermCoder
from trialframe.plans.models.clusters import cluster_subjects
from trialframe.plans.models.cox import fit_cox

MODEL_INPUT_SQL = """
    {arm} = 'Xanomeline Low Dose', {arm} = 'Xanomeline High Dose', age, sex = 'M' FROM {source}
    WHERE {arm} IN ('Placebo', 'Xanomeline Low Dose', 'Xanomeline High Dose')
      AND sex IN ('F', 'M') AND ageu = 'YEARS' AND age BETWEEN 0 AND 120"""


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "subjects",
    [
        pytest.param([("s", 1, False, 0.0), ("s", 2, False, 1.0)], id="no events"),
        pytest.param([("s", 1, True, 1.0), ("s", 2, True, 1.0)], id="constant"),
        pytest.param(
            [(s, d, True, x) for s, x in [("a", 0.1), ("b", 0.7)] for d in (1, 2)],
            id="by stratum",
        ),
        pytest.param(
            [("s", 1, True, 1.0), ("s", 2, True, 1.0), ("s", 3, True, 0.0)],
            id="separated",
        ),
    ],
)
def test_cox_model_does_not_converge_without_unique_finite_maximum(spark, subjects):
    survival_df = spark.createDataFrame(
        subjects, "study string, day_no int, dropout boolean, x double"
    )
    fit = fit_cox(survival_df, ["x"], "study")
    assert not fit.converged and fit.n_subjects == len(subjects)


def test_reloaded_autocoder_tolerates_typos(spark, tmp_path):
    # The verbatim terms and their typos are synthetic.
    train_rows = [("head ache", "HEADACHE"), ("felt dizzy", "DIZZINESS")]
    train_rows += [("itchy skin", "PRURITUS")] * 3
    TermCoder.fit(
        spark.createDataFrame(train_rows, "aeterm string, aedecod string")
    ).save(str(tmp_path))
    expected = [
        ("haed ache", "HEADACHE"),
        ("x" * 3000 + " Dizzy", "DIZZINESS"),
        ("?", "PRURITUS"),
    ]
    events_df = spark.createDataFrame(
        [(text,) for text, _ in expected], "aeterm string"
    )
    assert_rows_equal(
        TermCoder.load(spark, str(tmp_path)).suggest(events_df).drop("confidence"),
        expected,
    )


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    events = [("a", "GUT"), ("b", "GUT"), ("b", "GUT"), ("c", "GUT"), ("c", "SKIN")]
    ae = make_domain_df(
        spark, "ae", [{"usubjid": s, "aebodsys": system} for s, system in events]
    )
    assert_rows_equal(
        cluster_subjects(ae, 5, 1).subjects,
        [("a", 1, 2, 0.0), ("b", 2, 2, 0.0), ("c", 2, 1, 0.0)],
    )


def test_clustering_handles_high_cardinality_body_systems(spark):
    events = [(f"s{n % 40}", f"system {n}") for n in range(5_001)]
    clustering = cluster_subjects(
        spark.createDataFrame(events, ["usubjid", "aebodsys"]), 5, seed=1
    )
    assignments = collect_rows(clustering.subjects)
    assert len(assignments) == 40 and {row[2] for row in assignments} == {1, 2, 3, 4, 5}
