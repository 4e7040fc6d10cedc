"""Tests for CSV I/O, stored tables, the shared folder and job reports."""

import csv
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, xxhash64

from tests.support import awkward
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_query,
    collect_rows,
)
from tests.support.plans import count_shuffled_rows
from tests.support.tables import write_tables
from trialframe.catalogue import JOBS
from trialframe.errors import (
    ConfigurationError,
    DataError,
    KeyViolationError,
    MissingInputError,
)
from trialframe.plans.deliveries import build_delivery_filters
from trialframe.plans.events.history import EventStore
from trialframe.sources.csv import export_csv, read_csv, write_csv_per_group
from trialframe.sources.stored import StoredTable
from trialframe.sources.tables import (
    read_domain,
    read_table,
    create_large_value_session,
)
from trialframe.workspace import generate_temp_path, get_shared_folder

CSV_EDGE_CASES = [None, "", "a\rb", "a\r\n", '""', '\\"', *' \r\n"\\#\ufeff\0\t']


def csv_lines(path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@example(CSV_EDGE_CASES)
@given(st.lists(st.none() | st.text(' ,"\\\r\n#aé\U0001f600'), min_size=20))
def test_csv_round_trips_text_for_spark_and_other_readers(spark, tmp_path, texts):
    df = spark.createDataFrame(
        [(t, n, t) for n, t in enumerate(texts)], "a string, n int, b string"
    )
    export_csv({"T": df.repartition(2)}, str(tmp_path))
    expected = [(t or None, n, t or None) for n, t in enumerate(texts)]
    assert_rows_equal(read_csv(spark, f"{tmp_path}/t", df.schema), expected)

    files = [csv_lines(path) for path in tmp_path.glob("t/part-*")]
    assert all(lines[0] == df.columns for lines in files)
    actual = [line for lines in files for line in lines[1:]]
    assert_rows_equal(actual, [(t or "", str(n), t or "") for n, t in enumerate(texts)])


def test_large_group_is_split_into_files_with_headers(spark, tmp_path):
    headers = [("long", ["n", "a,b"], len(CSV_EDGE_CASES)), ("empty", ["only"], 0)]
    rows = [("long", n, [str(n), text]) for n, text in enumerate(CSV_EDGE_CASES, 1)]
    write_csv_per_group(
        spark.createDataFrame(headers, "g string, names array<string>, n_rows long"),
        spark.createDataFrame(rows, "g string, row_no long, cells array<string>"),
        ["g"],
        str(tmp_path),
        rows_per_file=4,
    )
    files = [csv_lines(path) for path in tmp_path.glob("g=long/part-*")]
    assert len(files) == 4 and all(lines[0] == ["n", "a,b"] for lines in files)
    actual = [line for lines in files for line in lines[1:]]
    assert_rows_equal(actual, [(n, text or "") for _, _, (n, text) in rows])
    assert [csv_lines(path) for path in tmp_path.glob("g=empty/part-*")] == [[["only"]]]


def test_read_table_lowercases_column_names_and_converts_nan_to_null(spark, tmp_path):
    spark.createDataFrame([(float("nan"),)], "AGE double").write.parquet(
        f"{tmp_path}/t.parquet"
    )
    assert read_table(spark, str(tmp_path), "t", ["age"]).first().asDict() == {
        "age": None
    }


def test_large_value_session_inherits_caller_config_without_modifying_it(spark):
    SparkSession.builder.config("spark.executor.memory", "2g").config(
        "own.key", "1"
    ).getOrCreate()
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    session = create_large_value_session(spark)
    assert (session.conf.get("own.key"), session.conf.get(batch_size_key)) == ("1", "4")
    assert (
        spark.conf.get(batch_size_key)
        == SparkSession.active().conf.get(batch_size_key)
        == "4096"
    )


def test_stored_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table, expected = StoredTable(spark, str(tmp_path), ["k"], snapshot_every=2), {}
    with pytest.raises(MissingInputError):
        table.read()
    batches = [{1: "a", 2: "b"}, {1: None, 3: "c"}, {2: "B"}, {}, {1: "A", 3: None}]
    for batch, changes in enumerate(batches):
        changes_df = spark.createDataFrame(list(changes.items()), "k int, v string")
        table.write(
            batch, changes_df.withColumn("keep", isnotnull("v")), keep_column="keep"
        )
        expected = {k: v for k, v in (expected | changes).items() if v}
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(
        table.read(only=spark.createDataFrame([(2,), (3,)], "k int")), [(2, "B")]
    )
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 2


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path, stop_at):
    table = StoredTable(spark, str(tmp_path))
    table.write("first", spark.range(2))
    with stop_at("second"):
        table.write("second", spark.range(2, 4))
    assert not table.has_batch("second") and table.read().count() == 2
    for _ in range(2):
        table.write("second", spark.range(2, 4))
    assert_rows_equal(table.read(), [(n,) for n in range(4)])
    with pytest.raises(ValueError, match="batch name"):
        table.write("../elsewhere", spark.range(1))


def test_upserts_tolerate_reordering_replays_and_interruption(
    spark, awkward_dir, tmp_path, stop_at
):
    ae_df = read_domain(spark, awkward_dir, "ae")
    store = EventStore(spark, str(tmp_path))
    delivery_filters = build_delivery_filters(["2020-02-01", "2023-01-01"])
    store.apply(3, ae_df.where(delivery_filters[3]))
    rows_before = collect_rows(store.latest.read())
    with stop_at("/events/"):
        store.apply(1, ae_df.where(delivery_filters[1]))
    assert_rows_equal(store.latest.read(), rows_before)
    for delivery_no in (1, 3, 2, 1):
        store.apply(delivery_no, ae_df.where(delivery_filters[delivery_no]))
    assert_matches_sql(store.latest.read(), "ae_upsert", awkward_dir)
    n_received = store.latest.read().agg(F.sum("n_received")).first()[0]
    assert n_received + store.quarantine.read().count() == ae_df.count()


def test_small_batches_are_compacted_without_rewriting_large_batch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["id"], snapshot_every=3)
    table.write(
        "large", spark.range(50_000).withColumn("keep", lit(True)), keep_column="keep"
    )
    for key in range(6):
        table.write(
            key, spark.range(key, key + 1).withColumn("keep", lit(False)), "keep"
        )
    assert not list(tmp_path.glob("*-snapshot-*"))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert_rows_equal(table.read().agg(F.min("id"), count("*")), [(6, 49_994)])


def test_append_only_table_is_compacted_and_pruned(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), snapshot_every=2)
    for batch in range(5):
        table.write(
            batch, spark.range(batch, batch + 1), prune=lambda df: df.where("id > 0")
        )
    assert_rows_equal(table.read(), [(1,), (2,), (3,), (4,)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_small_key_lookup_avoids_full_table_scan(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": False})
    table = StoredTable(spark, str(tmp_path), ["id"])
    table.write("large", spark.range(400_000, numPartitions=2))
    matched_df = table.read(only=spark.range(3))
    assert len(matched_df.collect()) == 3
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000


def test_rows_unaffected_by_later_batches_are_not_shuffled(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    table = StoredTable(spark, str(tmp_path), ["id"])
    updates_df = spark.range(59_990, 70_000)
    table.write("first", spark.range(60_000).withColumn("v", lit(1)))
    matched_df = table.read(only=updates_df)
    assert count_shuffled_rows(matched_df) <= 20
    assert_rows_equal(matched_df, [(n, 1) for n in range(59_990, 60_000)])
    table.write("second", updates_df.withColumn("v", lit(2)))
    assert count_shuffled_rows(table.read()) <= 20
    assert_rows_equal(table.read().groupBy("v").count(), [(1, 59_990), (2, 10_010)])


@pytest.mark.parametrize("most_hashes", [0, 1_000])
def test_upserts_are_correct_with_hash_collisions_or_exceeded_broadcast_limit(
    spark, tmp_path, at_scale, monkeypatch, most_hashes
):
    # Patched by name: the hash limit keys must match _LOOKUP_HASHES and _BROADCAST_HASHES.
    limits = {
        "_LOOKUP_HASHES": 0,
        "_SMALL_TABLE_ROWS": 0,
        "_BROADCAST_HASHES": most_hashes,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(f"trialframe.sources.stored.{name}", limit)
    monkeypatch.setattr(
        StoredTable, "_key_hash", lambda table: xxhash64(*table.keys) % 20
    )
    keys = [(f"s{n % 10}", n % 7) for n in range(100)] + [("hot", 1)] * 20
    rows = [
        {
            "usubjid": subject,
            "aeseq": seq,
            "aeterm": f"T{n}",
            "loaded_at": datetime(2018 + n % 6, 1, 1),
        }
        for n, (subject, seq) in enumerate(keys)
    ]
    data_dir = write_tables(tmp_path, sdtm_ae=rows)
    assert_matches_sql(JOBS["ae_upsert"](spark, data_dir), "ae_upsert", data_dir)


@pytest.mark.parametrize("name", ["ae_upsert", "adsl_incremental_refresh"])
def test_rerun_handles_new_rows_and_changed_cutoffs(spark, tmp_path, name):
    tables = awkward.tables()
    output_dir = str(tmp_path / "out")
    one_cutoff = ["2021-01-01"]
    two_cutoffs = ["2019-06-01", "2021-01-01"]
    for offset, cutoffs in [(0, one_cutoff), (1, one_cutoff), (None, two_cutoffs)]:
        if offset is not None:
            data_dir = write_tables(
                tmp_path / "in", **{n: t[offset::2] for n, t in tables.items()}
            )
        result_df = JOBS[name](spark, data_dir, output_dir, cutoffs).drop(
            "last_changed"
        )
        if name == "ae_upsert":
            assert_matches_sql(result_df, name, data_dir)
        else:
            assert_rows_equal(
                result_df, collect_rows(JOBS["adsl_build"](spark, data_dir))
            )


def test_temp_paths_are_unique_and_under_shared_folder(spark):
    assert generate_temp_path(spark, "x").startswith(get_shared_folder(spark))
    assert generate_temp_path(spark, "x") != generate_temp_path(spark, "x")


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_undecodable_rows_are_quarantined_with_raw_bytes(spark, awkward_dir, tmp_path):
    with pytest.raises(DataError, match="not UTF-8"):
        JOBS["decode_byte_columns"](spark, awkward_dir, strict=True)
    decoded_df = JOBS["decode_byte_columns"](spark, awkward_dir, str(tmp_path))
    quarantined_rows = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert [(decoded_df.count() + len(quarantined_rows),)] == run_query(
        awkward_dir, "SELECT count(*) FROM ae_undecoded"
    )
    for row in quarantined_rows:
        with pytest.raises(UnicodeDecodeError):
            row[row.failing_columns[0]].decode()


def test_every_event_is_in_adae_or_reported_as_unmatched(spark, awkward_dir, tmp_path):
    adae_df = JOBS["adae_build"](spark, awkward_dir, str(tmp_path))
    combined_df = adae_df.select("rec_no").union(
        spark.read.parquet(f"{tmp_path}/no_subject").select("rec_no")
    )
    assert_rows_equal(combined_df, run_query(awkward_dir, "SELECT rec_no FROM sdtm_ae"))


def test_strict_key_check_fails_on_duplicate_key(spark, awkward_dir, empty_dir):
    assert JOBS["unique_key_check"](spark, empty_dir, strict=True).isEmpty()
    with pytest.raises(KeyViolationError, match="sdtm_dm"):
        JOBS["unique_key_check"](spark, awkward_dir, strict=True)


def test_data_checks_report_column_types_and_first_rows(spark, sample_dir, tmp_path):
    JOBS["adsl_data_checks"](spark, sample_dir, str(tmp_path))
    (column_types,), (first_rows,) = (
        map(csv_lines, tmp_path.glob(f"{name}/part-*"))
        for name in ("column_types", "first_rows")
    )
    assert {(line[0], line[2]) for line in column_types} >= {
        ("age", "double"),
        ("trtsdt", "date"),
    }
    expected = run_query(
        sample_dir, "SELECT coalesce(usubjid, '') FROM sdtm_dm ORDER BY rec_no LIMIT 5"
    )
    assert [(line[1],) for line in first_rows[1:]] == expected
