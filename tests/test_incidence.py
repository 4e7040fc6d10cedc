"""Tests for shuffle volume and partitioning in the incidence table job."""

from tests.support.compare import assert_matches_sql
from tests.support.plans import get_query_plan, count_shuffled_rows
from tests.support.tables import write_tables
from trialframe.operators.skew import ROWS_PER_TASK, repartition_by_keys
from trialframe.plans.events.jobs import teae_incidence


def test_events_of_non_skewed_subjects_are_shuffled_once(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": False, "spark.trialframe.hotKeyRows": 60})
    event_counts = {"hot": 80} | {f"s{n}": 50 for n in range(40)}
    base_event = {"aebodsys": "SKIN", "aestdtc": "2020-02-01"}
    data_dir = write_tables(
        tmp_path,
        sdtm_dm=[{"usubjid": subject, "actarm": "A"} for subject in event_counts],
        sdtm_ex=[
            {"usubjid": subject, "exstdtc": "2020-01-01"} for subject in event_counts
        ],
        sdtm_ae=[
            {
                **base_event,
                "usubjid": subject,
                "aeseq": n % 45 or None,
                "aedecod": f"T{n % 7}",
            }
            for subject, count in event_counts.items()
            for n in range(count)
        ],
    )
    incidence_df = teae_incidence(spark, data_dir)
    assert count_shuffled_rows(incidence_df) < 1.5 * sum(event_counts.values())
    assert "BroadcastHashJoin [usubjid" not in get_query_plan(incidence_df)
    assert_matches_sql(incidence_df, "teae_incidence", data_dir)


def test_partition_count_scales_with_row_count(spark):
    for n_rows, n_partitions in [(1, 8), (20 * ROWS_PER_TASK, 20)]:
        assert (
            repartition_by_keys(
                spark.range(100), "id", n_rows=n_rows
            ).rdd.getNumPartitions()
            == n_partitions
        )
