"""Test ADAE shuffle volume and flag derivation on edge cases. All records are synthetic."""

import pytest

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.plans import count_shuffled_rows
from tests.support.tables import write_tables
from trialframe.operators.skew import HOT_KEY_THRESHOLD_CONF
from trialframe.plans.events.analysis import build_adae
from trialframe.plans.events.jobs import adae_build
from trialframe.sources.tables import read_domains


def test_events_are_shuffled_once_and_hot_key_spans_partitions(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    configure({HOT_KEY_THRESHOLD_CONF: 60})
    n_events = {"hot": 500} | {f"s{n}": 50 for n in range(40)}
    data_dir = write_tables(
        tmp_path,
        sdtm_dm=[{"usubjid": subject, "actarm": "A"} for subject in n_events],
        sdtm_ex=[{"usubjid": subject, "exstdtc": "2020-02-03"} for subject in n_events],
        sdtm_ae=[
            {
                "usubjid": subject,
                "aedecod": f"T{n % 7}",
                "aestdtc": f"2020-02-0{9 - n % 9}",
            }
            for subject, count in n_events.items()
            for n in range(count)
        ],
    )
    adae = build_adae(*read_domains(spark, data_dir, "ae", "dm", "ex"))
    assert count_shuffled_rows(adae) < 1.1 * sum(n_events.values())
    assert_matches_sql(adae, "adae_build", data_dir)
    rows_with_partition_id = adae.selectExpr(
        "*", "spark_partition_id() AS task"
    ).collect()
    assert (
        len({row.task for row in rows_with_partition_id if row.usubjid == "hot"}) == 8
    )


@pytest.mark.parametrize("copies", [1, 2])
@pytest.mark.parametrize("hot_key_rows", [3, 1_000])
def test_flags_handle_ties_duplicates_and_nulls(
    spark, configure, tmp_path, hot_key_rows, copies
):
    configure({HOT_KEY_THRESHOLD_CONF: hot_key_rows})
    events = [
        (1, "a", "RASH", "2019-12-31", "NNN"),
        (2, "a", "RASH", None, "NNN"),
        (3, "a", "RASH", "2020-01-03", "YNN"),
        *[(4, "a", "RASH", "2020-01-01", "YYY")] * copies,
        (5, "a", None, "2020-01-01", "YNY"),
        (6, "a", None, "2020-01-01", "YNN"),
        (7, "a", "", "2020-01-09", "YNY"),
        (None, "a", "COUGH", "2020-01-09", "YNN"),
        (8, "", "RASH", "2020-01-02", "YYY"),
        (9, "undosed", "RASH", "2020-01-02", "NNN"),
        (10, "twice", "RASH", "2020-01-02", None),
        *[(rec_no, None, "RASH", "2020-01-02", None) for rec_no in range(11, 16)],
    ]
    data_dir = write_tables(
        tmp_path,
        sdtm_dm=[{"usubjid": s} for s in ("a", "", "undosed", "twice", "twice", None)],
        sdtm_ex=[
            {"usubjid": s, "exstdtc": "2020-01-01"} for s in ("a", "", "twice", None)
        ],
        sdtm_ae=[
            dict(zip(["rec_no", "usubjid", "aedecod", "aestdtc"], row))
            for row in events
        ],
    )
    adae = adae_build(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        adae.select("rec_no", "trtemfl", "aoccfl", "aoccpfl"),
        [(rec_no, *flags) for rec_no, *_, flags in events if flags],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/no_subject").select("rec_no"),
        [(rec_no,) for rec_no, *_, flags in events if not flags],
    )


@pytest.mark.parametrize("hot_key_rows", [2, 1_000])
def test_flags_propagate_across_duplicate_record_numbers(
    spark, configure, tmp_path, hot_key_rows
):
    configure({HOT_KEY_THRESHOLD_CONF: hot_key_rows})
    events = [
        (1, "a", "RASH", "2020-01-01", ["YY"]),
        (2, "a", "COUGH", "2020-01-02", ["NY", "YY"]),
        (3, "a", "COUGH", "2020-01-03", ["NN"]),
        (1, "b", "RASH", "2020-01-05", ["YY"]),
        (2, "b", "RASH", "2020-01-04", ["NY", "YY"]),
    ]
    data_dir = write_tables(
        tmp_path,
        sdtm_dm=[{"usubjid": s} for s in "ab"],
        sdtm_ex=[{"usubjid": s, "exstdtc": "2020-01-01"} for s in "ab"],
        sdtm_ae=[
            dict(zip(["rec_no", "usubjid", "aedecod", "aestdtc"], row))
            for row in events
        ],
    )
    adae = build_adae(*read_domains(spark, data_dir, "ae", "dm", "ex"))
    assert_rows_equal(
        adae.select("rec_no", "usubjid", "aoccfl", "aoccpfl"),
        [
            (rec_no, subject, *flags)
            for rec_no, subject, *_, expected_flags in events
            for flags in expected_flags
        ],
    )
