"""Tests that enrolments are linked without broadcasting the full set of subject IDs."""

from tests.support.compare import assert_rows_equal
from tests.support.plans import get_query_plan, plans_run
from tests.support.tables import write_tables
from trialframe.plans.subjects.jobs import person_linkage


def test_subject_ids_are_not_broadcast(spark, tmp_path):
    base_link = {"rdomain": "DM", "qnam": "PREVSUBJ"}
    data_dir = write_tables(
        tmp_path,
        sdtm_dm=[{"usubjid": subject} for subject in [*"aabcd", None]],
        sdtm_suppdm=[
            {**base_link, "usubjid": new, "qval": old}
            for new, old in ["ba", "cb", "dx"]
        ],
    )
    with plans_run() as plans:
        persons_df = person_linkage(spark, data_dir)
    (semi_join_plan,) = [plan for plan in plans if "LeftSemi" in plan]
    assert "Broadcast" not in semi_join_plan
    assert "BroadcastHashJoin [usubjid" not in get_query_plan(persons_df)
    assert_rows_equal(
        persons_df, [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    )
