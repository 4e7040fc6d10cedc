"""Tests for how often incremental jobs scan a delivery and how they handle edge cases.

All subjects and records are synthetic test data.
"""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.support.plans import plans_run
from tests.support.tables import write_tables
from trialframe.catalogue import JOBS
from trialframe.errors import MissingInputError
from trialframe.plans.events.history import EventStore
from trialframe.sources.stored import StoredTable
from trialframe.sources.tables import read_domain

EARLY = datetime(2018, 1, 1)
CUT = "2020-01-01"
LATE = datetime(2023, 1, 1)


@pytest.fixture
def large_store(configure, monkeypatch) -> None:
    """Force the large-table lookup strategy and show untruncated paths in query plans."""
    configure({"spark.sql.maxMetadataStringLength": 2_000})
    # Patched by name: the strings must match _LOOKUP_HASHES and _SMALL_TABLE_ROWS.
    for name in ("_LOOKUP_HASHES", "_SMALL_TABLE_ROWS"):
        monkeypatch.setattr(f"trialframe.sources.stored.{name}", 0)


def count_key_hash_joins(plans: list[str]) -> int:
    return "".join(plans).count("SortMergeJoin [_key_hash")


def test_upsert_reads_keys_from_receipts_and_runs_one_lookup(
    spark, tmp_path, large_store
):
    arrivals = [(1, EARLY), (2, EARLY), (2, LATE), (3, LATE)]
    rows = [{"usubjid": "a", "aeseq": seq, "loaded_at": ts} for seq, ts in arrivals]
    with plans_run() as plans:
        result_df = JOBS["ae_upsert"](
            spark, write_tables(tmp_path, sdtm_ae=rows), cuts=[CUT]
        )
    assert_rows_equal(
        result_df.select("rec_no", "n_received"), [(1, 1), (3, 2), (4, 1)]
    )
    assert "".join(plans).count("sdtm_ae.parquet") == 2 * 4
    assert count_key_hash_joins(plans) == 1


def test_upsert_handles_null_keys_duplicate_rows_and_empty_delivery(spark, tmp_path):
    duplicate = {
        "rec_no": 1,
        "usubjid": "a",
        "aeseq": 1,
        "aeterm": "RASH",
        "loaded_at": EARLY,
    }
    rows = [
        duplicate,
        duplicate,
        {"usubjid": "a", "aeseq": 1, "aeterm": None, "loaded_at": LATE},
        {"usubjid": "a", "aeseq": 2, "aeterm": "", "loaded_at": LATE},
        {"usubjid": "a", "aeseq": float("nan"), "loaded_at": LATE},
        {"usubjid": "", "aeseq": 1, "loaded_at": EARLY},
        {"usubjid": None, "aeseq": 1, "loaded_at": LATE},
    ]
    output_dir = str(tmp_path / "out")
    result_df = JOBS["ae_upsert"](
        spark, write_tables(tmp_path, sdtm_ae=rows), output_dir
    )
    assert_rows_equal(
        result_df.select("rec_no", "aeterm", "first_loaded_at", "n_received"),
        [(3, None, EARLY, 2), (4, "", LATE, 1)],
    )
    assert_rows_equal(
        EventStore(spark, output_dir).quarantine.read().select("rec_no"),
        [(5,), (6,), (7,)],
    )


def test_upsert_recovers_when_only_receipts_were_committed(spark, tmp_path, stop_at):
    rows = [{"usubjid": "a", "aeseq": 1, "loaded_at": ts} for ts in (EARLY, LATE)]
    ae_df = read_domain(spark, write_tables(tmp_path, sdtm_ae=rows), "ae")
    store = EventStore(spark, str(tmp_path / "out"))
    with stop_at("/events/"):
        store.apply(2, ae_df.where("rec_no = 2"))
    for delivery_no in (1, 2):
        store.apply(delivery_no, ae_df.where(col("rec_no") == delivery_no))
    totals_df = store.latest.read().select("rec_no", "first_loaded_at", "n_received")
    assert_rows_equal(totals_df, [(2, EARLY, 2)])


def test_batch_can_be_read_or_excluded_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"], snapshot_every=2, unique=False)
    for batch in range(3):
        table.write(batch, spark.range(batch, batch + 2))
    assert list(tmp_path.glob("*-snapshot-2"))
    for batch, shared_id in [(0, 1), (2, 2)]:
        batch_df = table.read_batch(batch)
        assert_rows_equal(batch_df, [(batch,), (batch + 1,)])
        assert_rows_equal(table.read(only=batch_df, except_batch=batch), [(shared_id,)])
    with pytest.raises(MissingInputError):
        table.read_batch(3)


def test_refresh_runs_one_scan_and_one_lookup_per_delivery(
    spark, awkward_dir, large_store
):
    with plans_run() as plans:
        result_df = JOBS["adsl_incremental_refresh"](spark, awkward_dir)
    assert_matches_sql(result_df, "adsl_incremental_refresh", awkward_dir)
    for domain in ("dm", "suppdm", "ex", "ds"):
        assert "".join(plans).count(f"sdtm_{domain}.parquet") == 3
    assert count_key_hash_joins(plans) == 2


def test_refresh_skips_unchanged_edge_case_rows_but_applies_corrections(
    spark, tmp_path
):
    def run_refresh(input_subdir: str, qnam: str, n_files: int) -> list[tuple]:
        flag_row = {
            "rec_no": 1,
            "rdomain": "DM",
            "usubjid": "a",
            "qnam": qnam,
            "qval": "Y",
        }
        data_dir = write_tables(
            tmp_path / input_subdir,
            n_files,
            sdtm_dm=[
                {"usubjid": subject} for subject in ("a", "", None, "twice", "twice")
            ],
            sdtm_suppdm=[flag_row, flag_row],
            sdtm_ex=[
                {"usubjid": None, "exstdtc": "2020-01-01"},
                {"usubjid": "unknown"},
            ],
            sdtm_ds=[],
        )
        result_df = JOBS["adsl_incremental_refresh"](
            spark, data_dir, str(tmp_path / "out"), cuts=[]
        )
        return collect_rows(result_df.select("usubjid", "saffl"))

    for n_files in (1, 2):
        assert_rows_equal(
            run_refresh(f"in-{n_files}", "ITT", n_files), [("a", "N"), ("", "N")]
        )
        assert len(list(tmp_path.glob("out/adsl/*"))) == 1
    assert_rows_equal(run_refresh("corrected", "SAFETY", 1), [("a", "Y"), ("", "N")])
