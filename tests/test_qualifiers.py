"""Tests for the supplemental qualifier merge rules and the qualifier jobs' side outputs."""

import csv

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows_equal, run_query, collect_rows
from tests.support.plans import get_query_plan
from tests.support.tables import make_domain_df, write_tables
from trialframe.errors import DataError, MissingInputError
from trialframe.operators.qualifiers import attach_qualifiers, disambiguate_names
from trialframe.plans.qualifiers import jobs
from trialframe.plans.qualifiers.loading import read_merged_domain
from trialframe.sources.tables import read_domain


@pytest.fixture
def parent(spark):
    rows = [
        (1, "a", 1.0, "G"),
        (2, "a", 2.0, "G"),
        (3, "b", 1.0, ""),
        (4, None, 1.0, None),
    ]
    return spark.createDataFrame(
        rows, "rec_no long, usubjid string, dsseq double, dsgrpid string"
    )


@pytest.fixture
def supp(spark):
    """Return a factory building qualifiers for subject 'a' from (idvar, idvarval, qnam, qval)."""

    def make_supp_df(*rows, rdomain="DS"):
        columns = "rdomain usubjid idvar idvarval qnam qval".split()
        schema = ", ".join(["rec_no long", *(f"{name} string" for name in columns)])
        return spark.createDataFrame(
            [(n, rdomain, "a", *row) for n, row in enumerate(rows)], schema
        )

    return make_supp_df


def collect_added_columns(result) -> dict[str, list]:
    columns = result.table.columns[4:]
    return dict(
        zip(
            columns,
            map(
                list,
                zip(*collect_rows(result.table.orderBy("rec_no").select(*columns))),
            ),
        )
    )


def test_parent_is_unchanged_without_applicable_qualifiers(parent, supp):
    for supp_df in (
        supp(),
        supp(("", "", "Q", "x"), rdomain="AE"),
        supp(("", "", "Q", None)),
    ):
        merged_df = attach_qualifiers(parent, supp_df, "DS").table
        assert merged_df.columns == parent.columns
        assert_rows_equal(merged_df, collect_rows(parent))


def test_qualifiers_without_idvar_apply_to_all_subject_records(parent, supp):
    supp_df = supp((None, None, "Z", "z"), ("  ", "9", "A", "a"))
    for df in (supp_df, supp_df.drop("idvar", "idvarval")):
        columns = collect_added_columns(attach_qualifiers(parent, df, "ds"))
        assert list(columns) == ["a", "z"]
        assert columns == {"a": ["a", "a", None, None], "z": ["z", "z", None, None]}


def test_equivalent_numeric_strings_match_same_join_key(parent, supp):
    supp_df = supp(
        ("DSSEQ", "1", "Q", None), ("DSSEQ", "  1", "Q", ""), ("DSSEQ", "1.0", "Q", "x")
    )
    for df in (parent, parent.withColumn("dsseq", col("dsseq").cast("long"))):
        assert collect_added_columns(attach_qualifiers(df, supp_df, "DS")) == {
            "q": ["", None, None, None]
        }


def test_qnam_shared_by_two_idvars_is_suffixed_in_input_order(parent, supp):
    supp_df = supp(("DSSEQ", "2", "Q", "record"), ("DSGRPID", "G", "Q", "group"))
    assert collect_added_columns(attach_qualifiers(parent, supp_df, "DS")) == {
        "q_x": [None, "record", None, None],
        "q_y": ["group", "group", None, None],
    }
    result = attach_qualifiers(parent, supp_df, "DS", coalesce_clashes=True)
    assert collect_added_columns(result) == {"q": ["group", "record", None, None]}


def test_disambiguate_names_avoids_new_collisions():
    assert disambiguate_names(["q", "Q", "q", "q_x", "r"]) == [
        "q_x_",
        "Q_y",
        "q_3",
        "q_x",
        "r",
    ]


def test_mixed_levels_drop_subject_qualifiers_unless_level_is_both(
    parent, supp, caplog
):
    supp_df = supp(("", "", "S", "subject"), ("DSSEQ", "1", "R", "record"))
    assert list(collect_added_columns(attach_qualifiers(parent, supp_df, "DS"))) == [
        "r"
    ]
    assert "subject-level ['S'] are dropped" in caplog.text
    assert list(
        collect_added_columns(attach_qualifiers(parent, supp_df, "DS", level="both"))
    ) == ["s", "r"]


def test_explicit_names_determine_output_columns(parent, supp):
    supp_df = supp(("DSSEQ", "1", "R", "record"), ("DSSEQ", "1", "OTHER", "x"))
    result = attach_qualifiers(parent, supp_df, "DS", names={"DSSEQ": ["R", "UNUSED"]})
    assert collect_added_columns(result) == {
        "r": ["record", None, None, None],
        "unused": [None] * 4,
    }
    with pytest.raises(ValueError, match="PAGEID"):
        attach_qualifiers(parent, supp_df, "DS", names={"PAGEID": ["R"]})


def test_invalid_keys_are_rejected_or_raise_in_strict_mode(parent, supp):
    supp_df = supp(
        ("DSSEQ", "x", "Q", "1"), ("PAGEID", "1", "Q", "2"), ("DSSEQ", "1", "Q", "3")
    )
    rejected_df = attach_qualifiers(parent, supp_df, "DS").rejected
    assert_rows_equal(
        rejected_df.select("qval", "problem"),
        [("1", "bad_key"), ("2", "unknown_idvar")],
    )
    with pytest.raises(DataError, match="unusable keys"):
        attach_qualifiers(parent, supp_df, "DS", strict=True)


def test_subject_and_record_merges_handle_high_cardinality_qnams(spark, tmp_path):
    qnams = [f"Q{n:05d}" for n in range(10_000)] + ["SAFETY", "DSNOTE"]
    parent_key = {"usubjid": "a", "idvar": "DSSEQ", "idvarval": "1"}
    parent_rows = [{"usubjid": "a", "dsseq": 1.0}, {"usubjid": "b", "dsseq": 1.0}]
    supp_tables = {
        f"sdtm_supp{domain.lower()}": [
            parent_key | {"rdomain": domain, "qnam": q, "qval": q} for q in qnams
        ]
        for domain in ("DM", "DS")
    }
    data_dir = write_tables(
        tmp_path / "in", sdtm_dm=parent_rows, sdtm_ds=parent_rows, **supp_tables
    )
    subject_level_df = jobs.merge_supp_subject(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        subject_level_df.select("usubjid", "safety"), [("a", "SAFETY"), ("b", None)]
    )
    record_level_df = jobs.merge_supp_record(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        record_level_df.select("usubjid", "dsnote"), [("a", "DSNOTE"), ("b", None)]
    )
    for export_dir in ("dm_csv", "ds_csv"):
        csv_texts = [path.read_text() for path in (tmp_path / export_dir).glob("*.csv")]
        rows = {
            row["usubjid"]: row
            for text in csv_texts
            for row in csv.DictReader(text.splitlines())
        }
        assert [rows["a"][qnam.lower()] for qnam in qnams] == qnams
        assert {rows["b"][qnam.lower()] for qnam in qnams} == {""}


def test_domain_table_is_required_and_supp_table_is_optional(spark, sample_dir):
    assert "safety" in read_merged_domain(spark, sample_dir, "DM").columns
    ex = read_merged_domain(spark, sample_dir, "EX")
    assert ex.columns == read_domain(spark, sample_dir, "EX").columns
    with pytest.raises(MissingInputError, match="sdtm_vs"):
        read_merged_domain(spark, sample_dir, "VS")


def test_demographics_are_exported_with_sorted_qualifiers(spark, sample_dir, tmp_path):
    jobs.merge_supp_subject(spark, sample_dir, str(tmp_path))
    dm = read_domain(spark, sample_dir, "dm")
    exported_df = spark.read.csv(f"{tmp_path}/dm_csv", header=True)
    qnam_rows = run_query(
        sample_dir,
        "SELECT DISTINCT lower(qnam) FROM sdtm_suppdm WHERE qnam <> '' ORDER BY 1",
    )
    assert exported_df.columns == dm.columns + [qnam for (qnam,) in qnam_rows]
    assert exported_df.count() == dm.count()


def test_record_merge_quarantines_invalid_keys_or_raises_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(DataError):
        jobs.merge_supp_record(spark, awkward_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    jobs.merge_supp_record(spark, awkward_dir, str(tmp_path))
    problems_df = (
        spark.read.parquet(f"{tmp_path}/quarantine").select("problem").distinct()
    )
    assert_rows_equal(problems_df, [("bad_key",), ("unknown_idvar",)])


def test_discovered_event_qualifiers_include_standard_qualifiers(
    spark, larger_sample_dir, at_scale
):
    discovered_df = jobs.merge_supp_mixed(spark, larger_sample_dir, names=None)
    standard_df = jobs.merge_supp_mixed(spark, larger_sample_dir)
    assert {"aeterm1", "aeterm10"} <= set(discovered_df.columns)
    assert_rows_equal(
        discovered_df.select(*standard_df.columns), collect_rows(standard_df)
    )


@pytest.mark.parametrize("n_records", [40, 1])
def test_record_qualifiers_are_replicated_only_for_hot_keys(
    spark, configure, n_records
):
    configure({"spark.trialframe.hotKeyRows": 10})
    ae = make_domain_df(
        spark, "ae", [{"usubjid": "a", "aeseq": n % n_records} for n in range(40)]
    )
    base_row = {"rdomain": "AE", "usubjid": "a", "idvar": "AESEQ", "qnam": "Q"}
    supp_rows = [{**base_row, "idvarval": f"{n}", "qval": f"{n}"} for n in range(40)]
    merged_df = attach_qualifiers(
        ae, make_domain_df(spark, "suppae", supp_rows), "AE"
    ).table.select("rec_no", "q")
    assert ("explode" in get_query_plan(merged_df)) == (n_records == 1)
    assert "Broadcast" not in get_query_plan(merged_df)
    assert_rows_equal(merged_df, [(n + 1, f"{n % n_records}") for n in range(40)])


def test_split_and_merge_round_trip_preserves_values(spark, awkward_dir, tmp_path):
    supp_df = jobs.supp_split(spark, awkward_dir, str(tmp_path)).withColumn(
        "rec_no", lit(1)
    )
    parent_df = spark.read.parquet(f"{tmp_path}/ae")
    restored_df = attach_qualifiers(parent_df, supp_df, "AE").table.select(
        "rec_no", "aerel", "aeout"
    )
    unkeyed_rec_nos = {
        row.rec_no for row in spark.read.parquet(f"{tmp_path}/no_key").collect()
    }
    original_rows = run_query(
        awkward_dir,
        """SELECT rec_no, nullif(aerel, ''), nullif(aeout, '') FROM sdtm_ae
        QUALIFY rec_no = min(rec_no) OVER (PARTITION BY usubjid, aeseq)""",
    )
    assert unkeyed_rec_nos and {
        row for row in original_rows if row[0] not in unkeyed_rec_nos
    } <= set(collect_rows(restored_df))
