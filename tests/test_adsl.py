"""Test ADSL against hand-computed results, plus its options, validation and incremental refresh."""

import math
from datetime import date

import pytest

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import get_query_plan
from tests.support.tables import write_tables
from trialframe.errors import KeyViolationError, MissingInputError
from trialframe.plans.deliveries import build_delivery_filters, loaded_before
from trialframe.plans.subjects import jobs
from trialframe.plans.subjects.adsl import build_adsl, read_sources
from trialframe.plans.subjects.refresh import AdslStore
from trialframe.plans.subjects.spec import DEFAULT_SPEC, AdslSpec


def study() -> dict[str, list[dict]]:
    """Return input tables for seven synthetic subjects, plus Z, who is dosed but has no DM record."""
    ages = {"A": 64, "B": 65, "C": 75, "D": 76, "E": 0, "F": None, "G": -1}
    flags = [
        ("A", "DM", None),
        ("A", "DM", "Y"),
        ("A", "DM", "N"),
        ("B", "DM", ""),
        ("C", "AE", "Y"),
    ]
    doses = [
        ("A", "2020-01-01", "2020-01-31"),
        ("A", "2020-02-01", "2020-06-30"),
        ("B", "2020-01-05", "2020-01-20"),
        ("B", "2020-01-21", ""),
        ("D", "2020-02-30", "2020-03-10"),
        ("Z", "2020-01-01", "2020-01-02"),
    ]
    event_category = "DISPOSITION EVENT"
    dispositions = [
        ("A", event_category, "COMPLETED", "2020-07-01"),
        ("A", "OTHER EVENT", "FOLLOW-UP", "2020-08-01"),
        ("B", event_category, "COMPLETED", ""),
        ("B", event_category, "ADVERSE EVENT", "2020-02-01"),
        ("B", event_category, "DEATH", "2020-02-01"),
        ("C", event_category, "SCREEN FAILURE", "2019-12-20"),
        ("E", event_category, "COMPLETED", "2020-05-01"),
        ("F", event_category, "", ""),
        ("G", event_category, None, "2020-04-01"),
    ]

    def to_records(column_names: str, rows) -> list[dict]:
        return [dict(zip(["usubjid", *column_names.split()], row)) for row in rows]

    return {
        "sdtm_dm": to_records(
            "age arm", [(*subject, "Placebo") for subject in ages.items()]
        ),
        "sdtm_suppdm": to_records(
            "rdomain qval qnam", [(*flag, "COMPLT24") for flag in flags]
        ),
        "sdtm_ex": to_records("exstdtc exendtc", doses),
        "sdtm_ds": to_records("dscat dsdecod dsstdtc", dispositions),
    }


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("study"), **study())


def collect_sorted_by_subject(adsl) -> dict[str, list]:
    return adsl.orderBy("usubjid").toArrow().to_pydict()


def test_adsl_matches_hand_computed_values(spark, study_dir):
    adsl = collect_sorted_by_subject(jobs.adsl_build(spark, study_dir))
    completed = "COMPLETED"
    discontinued = "DISCONTINUED"
    ongoing = "ONGOING"
    assert adsl["usubjid"] == list("ABCDEFG")
    assert adsl["agegrp1"] == ["<65", "<65", "65-74", "75+", "<65", None, None]
    assert adsl["trtsdt"] == [date(2020, 1, 1), date(2020, 1, 5), *[None] * 5]
    assert adsl["trtedt"][:4] == [
        date(2020, 6, 30),
        date(2020, 1, 20),
        None,
        date(2020, 3, 10),
    ]
    assert adsl["fasfl"] == list("YYNNNNN")
    assert adsl["compfl24"] == ["Y", "", *"NNNNN"]
    assert adsl["eosstt"] == [
        completed,
        discontinued,
        "NOT STARTED",
        ongoing,
        completed,
        discontinued,
        discontinued,
    ]
    assert adsl["eosdt"][:4] == [
        date(2020, 7, 1),
        date(2020, 2, 1),
        date(2019, 12, 20),
        None,
    ]
    assert adsl["dcsreas"] == ["", "ADVERSE EVENT", "", None, "", "", None]
    assert adsl["eotstt"] == [
        completed,
        discontinued,
        discontinued,
        ongoing,
        discontinued,
        discontinued,
        ongoing,
    ]
    assert adsl["dctreas"] == ["", "ADVERSE EVENT", "", "", "", "", ""]


def test_corrected_spec_changes_age_groups_and_treatment_status(spark, study_dir):
    adsl = collect_sorted_by_subject(
        jobs.adsl_build(spark, study_dir, spec=DEFAULT_SPEC.corrected())
    )
    assert adsl["agegrp1"][:4] == ["<65", "65-74", "75+", "75+"]
    assert adsl["eotstt"] == ["COMPLETED", "DISCONTINUED", *["ONGOING"] * 5]


def test_arm_codes_age_groups_and_flags_are_configurable(spark, study_dir):
    spec = AdslSpec(
        arm_codes={"Placebo": 0},
        age_edges=(0, 17, math.inf),
        age_labels=("child", "adult"),
        flags={"COMPLT24": "donefl"},
        completer_flag="donefl",
    )
    adsl = collect_sorted_by_subject(build_adsl(read_sources(spark, study_dir), spec))
    assert (adsl["trt01pn"][0], adsl["donefl"][0], adsl["eotstt"][0]) == (
        0,
        "Y",
        "COMPLETED",
    )
    assert adsl["agegrp1"][3:5] == ["adult", "child"]
    assert "saffl" not in adsl


def test_each_source_is_shuffled_once(spark, sample_dir, at_scale):
    assert (
        get_query_plan(build_adsl(read_sources(spark, sample_dir))).count("Exchange")
        == 4
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_query_plan(build_adsl(read_sources(spark, sample_dir)))
    assert "ReadSchema: struct<usubjid:string,exstdtc:string,exendtc:string>" in plan
    assert "EqualTo(dscat,DISPOSITION EVENT)" in plan and "EqualTo(rdomain,DM)" in plan


def test_invalid_keys_are_quarantined_or_fail_before_any_write(
    spark, study_dir, tmp_path
):
    tables, output_dir = study(), tmp_path / "out"
    tables["sdtm_dm"] += [{"usubjid": "A"}, {"usubjid": None}]
    data_dir = write_tables(tmp_path / "in", **tables)
    for job in (jobs.adsl_build, jobs.adsl_core):
        with pytest.raises(KeyViolationError):
            job(spark, data_dir, str(output_dir), strict=True)
    assert not output_dir.exists()

    jobs.adsl_build(spark, study_dir, str(output_dir), strict=True)
    jobs.adsl_build(spark, data_dir, str(output_dir))
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/withheld").select("rec_no", "problem"),
        [(1, "repeated_usubjid"), (8, "repeated_usubjid"), (9, "null_usubjid")],
    )
    exported_df = spark.read.csv(f"{output_dir}/adsl_csv", header=True)
    assert exported_df.columns == [name.upper() for name in DEFAULT_SPEC.columns]
    assert_rows_equal(exported_df.select("USUBJID"), "BCDEFG")


def test_missing_input_error_names_the_table_or_column(spark, study_dir, tmp_path):
    tables = study()
    del tables["sdtm_ex"]
    data_dir = write_tables(tmp_path, **tables)
    with pytest.raises(MissingInputError, match="the table sdtm_ex is missing"):
        jobs.adsl_build(spark, data_dir)
    read_sources(spark, study_dir).ex.drop("exendtc").write.parquet(
        f"{data_dir}/sdtm_ex.parquet"
    )
    with pytest.raises(MissingInputError, match="sdtm_ex lacks the column.* exendtc"):
        jobs.adsl_build(spark, data_dir)


def test_incremental_refresh_matches_full_build_after_each_delivery(
    spark, awkward_dir, tmp_path, stop_at
):
    cutoffs = ["2010-01-01", "2020-01-01", "2030-01-01"]
    sources = read_sources(spark, awkward_dir)
    store = AdslStore(spark, str(tmp_path))
    for cutoff, (delivery_number, delivery_filter) in zip(
        cutoffs, build_delivery_filters(cutoffs).items()
    ):
        if delivery_number == 3:
            rows_before_failure = collect_rows(store.read())
            with stop_at("/adsl/"):
                store.apply(delivery_number, sources.where(delivery_filter))
            assert_rows_equal(store.read(), rows_before_failure)
        store.apply(delivery_number, sources.where(delivery_filter))
        full_build_df = build_adsl(sources.where(loaded_before(cutoff)))
        assert_rows_equal(
            store.read().drop("last_changed"), collect_rows(full_build_df)
        )

    final_rows = collect_rows(store.read())
    for delivery_number in (3, 4):
        store.apply(delivery_number, sources)
    assert_rows_equal(store.read(), final_rows)
