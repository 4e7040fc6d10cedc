"""Test the command-line interface."""

import json

import pytest

from tests.support import awkward
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_tables
from trialframe.catalogue import JOBS
from trialframe.cli import build_parser, main


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("trialframe.cli.create_session", lambda name: spark)


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--strict" in capsys.readouterr().out


def test_writes_result_and_reports_to_output_dir(spark, sample_dir, tmp_path):
    assert main(["adsl_build", sample_dir, str(tmp_path)]) == 0
    assert {path.name for path in tmp_path.iterdir()} == {
        "adsl",
        "adsl_csv",
        "withheld",
        "result",
    }
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), "adsl_build", sample_dir
    )


def test_options_are_passed_to_job(spark, sample_dir, tmp_path):
    spec_path = tmp_path / "spec.json"
    spec_path.write_text(json.dumps({"age_edges": [0, 200], "age_labels": ["any"]}))
    main(
        [
            "age_group_counts",
            sample_dir,
            f"{tmp_path}/a",
            "--spec",
            str(spec_path),
            "--format",
            "csv",
        ]
    )
    assert {
        r.agegrp1 for r in spark.read.csv(f"{tmp_path}/a/result", header=True).collect()
    } == {"any"}

    options = ["--keep", "sex", "race", "--renames", '{"sex": "gender"}']
    main(["rename_and_fill", sample_dir, f"{tmp_path}/b", *options])
    assert spark.read.parquet(f"{tmp_path}/b/result").columns == ["gender", "race"]


def test_invalid_input_exits_with_error_message(awkward_dir, tmp_path, capsys):
    assert main(["adsl_core", awkward_dir, str(tmp_path), "--strict"]) == 1
    assert "usubjid does not identify subjects" in capsys.readouterr().err


def test_new_input_is_upserted_with_next_delivery_number(spark, tmp_path):
    events = awkward.tables()["sdtm_ae"]
    output_dir = str(tmp_path / "out")
    for delivery_number, rows in [(1, events[::2]), (2, events[1::2])]:
        delivery_dir = write_tables(
            tmp_path / f"delivery-{delivery_number}", sdtm_ae=rows
        )
        main(
            [
                "ae_upsert",
                delivery_dir,
                output_dir,
                "--cuts",
                "--first-delivery",
                str(delivery_number),
            ]
        )
    full_data_dir = write_tables(tmp_path / "all", sdtm_ae=events)
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/result"), "ae_upsert", full_data_dir
    )
