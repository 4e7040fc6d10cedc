"""Check that streams match batch results for any micro-batch split and recover from failures."""

from collections import defaultdict
from random import Random

import pytest

from tests.support import awkward
from tests.support.compare import assert_matches_sql, assert_rows_equal, run_query
from tests.support.studies import read_delivered_files
from tests.support.tables import write_tables
from trialframe.catalogue import JOBS
from trialframe.session import RECOMMENDED_SETTINGS
from trialframe.sources.stored import StoredTable
from trialframe.statements import load_statement
from trialframe.streaming.ingest import IngestedFiles
from trialframe.streaming.runner import BATCH_BYTES_SETTING, load_or_create_hot_salts

STREAM_INPUT_TABLES = {
    "stream_severity_by_arm": ["sdtm_ae"],
    "stream_ae_dedupe": ["sdtm_ae"],
    "stream_end_of_study": ["sdtm_ds"],
    "stream_serious_windows": ["sdtm_ae"],
    "stream_withdrawal_match": ["sdtm_ds", "sdtm_ae"],
}


@pytest.fixture
def run_with_mishaps(spark, tmp_path, configure, stop_at):
    """Run a job on three shuffled input increments, injecting failures in the second and third.

    The second run fails before its batch is stored. The third fails after the batch is stored
    but before the stream commits it to the checkpoint, so the batch is replayed.
    """
    configure(
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )

    def run_job(name: str, input_tables: list[str]):
        tables = awkward.tables()
        output_dir = tmp_path / "out"
        data_dir = write_tables(tmp_path / "in", sdtm_dm=tables["sdtm_dm"], sdtm_ex=[])
        shuffled = {
            table: Random(1).sample(tables[table], len(tables[table]))
            for table in input_tables
        }
        for part in range(3):
            write_tables(
                tmp_path / "in",
                **{table: rows[part::3] for table, rows in shuffled.items()},
            )
            if part == 1:
                with stop_at(r"/(?!quarantine|records)\w+/\d+-changes"):
                    JOBS[name](spark, data_dir, str(output_dir))
            if part == 2:
                with stop_at(
                    r"/(?!quarantine|records)\w+/\d+-changes", after_storing=True
                ):
                    JOBS[name](spark, data_dir, str(output_dir))
            result = JOBS[name](spark, data_dir, str(output_dir))
        return result, data_dir, str(output_dir)

    return run_job


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_result_is_unaffected_by_batching_and_failures(spark, run_with_mishaps, name):
    result, data_dir, output_dir = run_with_mishaps(name, STREAM_INPUT_TABLES[name])
    assert_matches_sql(result, name, data_dir)
    if name == "stream_severity_by_arm":
        orphans_sql = f"SELECT rec_no FROM sdtm_ae ANTI JOIN ({load_statement('subjects')}) USING (usubjid)"
        quarantine = StoredTable(spark, f"{output_dir}/quarantine").read()
        assert_rows_equal(quarantine.select("rec_no"), run_query(data_dir, orphans_sql))


@pytest.mark.parametrize("name", ["stream_ae_dedupe", "stream_withdrawal_match"])
def test_backlog_is_processed_in_bounded_batches(
    spark, awkward_dir, tmp_path, configure, name
):
    configure(
        RECOMMENDED_SETTINGS
        | {BATCH_BYTES_SETTING: 1, "spark.sql.shuffle.partitions": 2}
    )
    assert_matches_sql(JOBS[name](spark, awkward_dir, str(tmp_path)), name, awkward_dir)
    assert len(list(tmp_path.glob("*/*-changes-*"))) == 3


def test_hot_key_salts_are_sized_for_cluster_and_reused(
    spark, awkward_dir, tmp_path, configure
):
    for partitions in (50, 2):
        configure(
            {
                "spark.trialframe.hotKeyRows": 100,
                "spark.sql.shuffle.partitions": partitions,
            }
        )
        salts = load_or_create_hot_salts(
            spark, awkward_dir, "sdtm_ae", ["usubjid"], str(tmp_path)
        )
        assert list(salts.weights.values()) == [200]


def test_ingest_skips_superseded_files(spark, awkward_dir, tmp_path):
    ledger = JOBS["stream_xpt_ingest"](spark, awkward_dir, str(tmp_path))
    stored_counts = (
        StoredTable(spark, f"{tmp_path}/records").read().groupBy("file_id").count()
    )
    assert_rows_equal(
        stored_counts,
        ledger.where("n_rows > 0").select("loaded_file_id", "n_rows").collect(),
    )


def test_ingest_keeps_latest_valid_delivery(spark, run_with_mishaps):
    ledger, data_dir, output_dir = run_with_mishaps("stream_xpt_ingest", ["xpt_files"])
    files = read_delivered_files(data_dir)
    deliveries_by_key = defaultdict(list)
    for file, parsed in files:
        deliveries_by_key[file["folder"], file["file_name"].lower()].append(
            (file["file_id"], parsed)
        )

    expected, latest_files = [], {}
    for key, deliveries in deliveries_by_key.items():
        valid = [d for d in deliveries if d[1].has()]
        load_stats = (None, None, None)
        if valid:
            file_id, latest_files[key] = valid[-1]
            rows = latest_files[key].rows
            load_stats = file_id, len(rows), len({row["USUBJID"] for row in rows})
        expected.append(
            (*key, len(deliveries), len(deliveries) - len(valid), *load_stats)
        )
    assert_rows_equal(ledger, expected)

    ingested = IngestedFiles(spark, output_dir)
    assert ingested.current_records().count() == sum(
        len(file.rows) for file in latest_files.values()
    )
    assert_rows_equal(
        ingested.table("bad redelivery", "AE.xpt").drop("rec_no"),
        [row.values() for row in latest_files["bad redelivery", "ae.xpt"].rows],
    )
    assert_rows_equal(
        ingested.quarantine.read().select("file_bytes", "status"),
        [
            (file["file_bytes"], parsed.status)
            for file, parsed in files
            if not parsed.has()
        ],
    )


@pytest.mark.parametrize("name", [*STREAM_INPUT_TABLES, "stream_xpt_ingest"])
def test_source_without_files_returns_empty_table(spark, empty_dir, tmp_path, name):
    write_tables(tmp_path, sdtm_dm=[])
    data_dir = write_tables(tmp_path, n_files=0, sdtm_ae=[], sdtm_ds=[], xpt_files=[])
    result = JOBS[name](spark, data_dir)
    assert result.isEmpty()
    assert result.dtypes == JOBS[name](spark, empty_dir).dtypes
