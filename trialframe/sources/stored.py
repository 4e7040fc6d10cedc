"""Parquet tables with incremental, exactly-once batch writes.

Each batch is written to its own folder, contains only the changed rows, and is committed once its
marker file exists. An interrupted write therefore leaves the last committed state readable, and
write cost scales with batch size rather than table size. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from trialframe.errors import MissingInputError
from trialframe.operators.keys import keep_last_per_key, find_duplicate_keys
from trialframe.operators.skew import repartition_by_keys
from trialframe.sources import paths
from trialframe.workspace import checkpoint

_COMMIT_MARKER = "_COMMITTED"
# A folder holds one batch's changes, all changes since an earlier batch, or a full snapshot.
_BATCH_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>changes|since\d+|snapshot)-(?P<batch>[\w.-]+)"
)

# Files are sorted by key hash and written in small pages, so predicate pushdown can skip pages for
# lookups of up to this many hashes. A larger lookup would read most pages anyway.
_LOOKUP_HASHES = 2_000
_WRITE_OPTIONS = {"parquet.page.row.count.limit": 1_000}
# Maximum number of key hashes to broadcast when pre-filtering the rows that need a shuffle.
_BROADCAST_HASHES = 1_000_000
# Up to this row count, a full shuffle is cheaper than computing those hashes.
_SMALL_TABLE_ROWS = 50_000


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` that supports upserts with ``unique`` ``keys``, and is append-only otherwise.

    Once ``snapshot_every`` folders are live, the next batch is compacted with the recent, small
    ones. An older folder is included only once they reach half its size. This limits both read and
    write amplification. Compacted folders are retained as an audit trail.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    snapshot_every: int = 20
    unique: bool = True

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return any(map(self._is_complete, self._folders()))

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether the given batch has been committed."""
        return self._folder_of(batch_id) is not None

    def read(
        self,
        only: DataFrame | None = None,
        mostly_stored: bool = False,
        except_batch: int | str | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in the ``only`` DataFrame.

        ``mostly_stored`` hints that most of those keys already exist, which skips the search for
        existing keys and never changes the result. Rows written by ``except_batch`` are excluded.
        """
        folders = self._live_folders()
        if not folders:
            raise MissingInputError(f"nothing has been stored at {self.path} yet")
        history = self._load(folders)
        if except_batch is not None and (folder := self._folder_of(except_batch)):
            history = history.where(col("_batch_no") != int(folder["number"]))
        if only is not None:
            history = self._look_up(history, only.select(*self.keys), mostly_stored)
        if len(folders) > 1:
            history = (
                self._all_current(history) if only is None else self._current(history)
            )
        return _get_live_rows(history)

    def read_batch(self, batch_id: int | str) -> DataFrame:
        """Return the rows written by one batch, including any that have since been superseded."""
        if (folder := self._folder_of(batch_id)) is None:
            raise MissingInputError(
                f"the batch {batch_id} has not been stored at {self.path}"
            )
        return _get_live_rows(
            self._load([folder]).where(col("_batch_no") == int(folder["number"]))
        )

    def write(
        self,
        batch_id: int | str,
        df: DataFrame,
        keep_column: str | None = None,
        prune: Callable[[DataFrame], DataFrame] = lambda history: history,
    ) -> None:
        """Write a batch idempotently, skipping it if it is already committed.

        With unique keys, ``df`` must have at most one row per key and is upserted. Rows whose
        boolean ``keep_column`` is false delete their key instead. During compaction, ``prune`` is
        applied to the rows of earlier batches and may drop obsolete ones.
        """
        if not _BATCH_FOLDER_PATTERN.fullmatch(f"0-changes-{batch_id}"):
            raise ValueError(
                f"a batch name may hold letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        if self.has_batch(batch_id):
            return
        batch_no = (
            max((int(folder["number"]) for folder in self._folders()), default=0) + 1
        )
        if keep_column is None:
            df = df.withColumn("_keep", lit(True))
        else:
            df = df.withColumnRenamed(keep_column, "_keep")
        df = df.withColumns({"_batch_no": lit(batch_no), "_key_hash": self._key_hash()})

        kind = "changes"
        live_folders = self._live_folders()
        if to_compact := self._due_for_merging(live_folders):
            df = self._current(prune(self._load(to_compact)).unionByName(df)).select(
                *df.columns
            )
            kind = f"since{_get_first_batch_number(to_compact[-1])}"
            if len(to_compact) == len(live_folders):
                kind, df = "snapshot", df.where("_keep")
        if self.keys:
            df = df.sortWithinPartitions("_key_hash")
        folder = f"{self.path}/{batch_no:09d}-{kind}-{batch_id}"
        df.write.options(**_WRITE_OPTIONS).parquet(folder)
        paths.create_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _key_hash(self) -> Column:
        return xxhash64(*self.keys) if self.keys else lit(0)

    def _current(self, history: DataFrame) -> DataFrame:
        is_upsert = self.keys and self.unique
        return (
            keep_last_per_key(history, self.keys, ["_batch_no"])
            if is_upsert
            else history
        )

    def _all_current(self, history: DataFrame) -> DataFrame:
        """Deduplicate like :meth:`_current`, without shuffling rows whose key occurs only once."""
        if (
            not (self.keys and self.unique)
            or (n_rows := history.count()) <= _SMALL_TABLE_ROWS
        ):
            return self._current(history)
        hashes = repartition_by_keys(
            history.select("_key_hash"), "_key_hash", n_rows=n_rows
        )
        duplicates = _broadcast_if_small(
            find_duplicate_keys(hashes, ["_key_hash"]).select("_key_hash")
        )
        if duplicates is None:
            return self._current(history)
        unique_df = history.join(duplicates, "_key_hash", "left_anti")
        return unique_df.unionByName(
            self._current(history.join(duplicates, "_key_hash", "left_semi"))
        )

    def _look_up(
        self, history: DataFrame, keys_df: DataFrame, mostly_stored: bool
    ) -> DataFrame:
        """Return the rows matching ``keys_df``, pre-filtering by hash before joining on the keys."""
        keys_df = keys_df.withColumn("_key_hash", self._key_hash())
        columns = history.columns
        hashes = keys_df.select("_key_hash")
        if len(hash_rows := hashes.take(_LOOKUP_HASHES + 1)) <= _LOOKUP_HASHES:
            history = history.where(
                col("_key_hash").isin([value for (value,) in hash_rows])
            )
        elif mostly_stored:
            if hashes.count() <= _BROADCAST_HASHES:
                history = history.join(broadcast(hashes), "_key_hash", "left_semi")
        elif (n_rows := history.count()) > _SMALL_TABLE_ROWS:
            stored_hashes = repartition_by_keys(
                history.select("_key_hash"), "_key_hash", n_rows=n_rows
            )
            matched_hashes = stored_hashes.join(
                hashes.hint("merge"), "_key_hash", "left_semi"
            ).distinct()
            if (broadcast_hashes := _broadcast_if_small(matched_hashes)) is not None:
                history = history.join(broadcast_hashes, "_key_hash", "left_semi")
                keys_df = keys_df.join(broadcast_hashes, "_key_hash", "left_semi")
        return history.join(
            keys_df.drop("_key_hash"), list(self.keys), "left_semi"
        ).select(*columns)

    def _load(self, folders: Sequence[re.Match[str]]) -> DataFrame:
        return self.spark.read.parquet(*map(self._location, folders))

    def _location(self, folder: re.Match[str]) -> str:
        return f"{self.path}/{folder.string}"

    def _folders(self) -> list[re.Match[str]]:
        matches = map(
            _BATCH_FOLDER_PATTERN.fullmatch,
            paths.list_child_names(self.spark, self.path),
        )
        return [match for match in matches if match]

    def _folder_of(self, batch_id: int | str) -> re.Match[str] | None:
        candidates = (
            folder for folder in self._folders() if folder["batch"] == str(batch_id)
        )
        return next(filter(self._is_complete, candidates), None)

    def _is_complete(self, folder: re.Match[str]) -> bool:
        return paths.exists(self.spark, f"{self._location(folder)}/{_COMMIT_MARKER}")

    def _live_folders(self) -> list[re.Match[str]]:
        """Return the committed folders not yet compacted into a later one, newest first."""
        live_folders = []
        for folder in reversed(self._folders()):
            is_compacted = live_folders and int(
                folder["number"]
            ) >= _get_first_batch_number(live_folders[-1])
            if not is_compacted and self._is_complete(folder):
                live_folders.append(folder)
        return live_folders

    def _due_for_merging(
        self, live_folders: list[re.Match[str]]
    ) -> list[re.Match[str]]:
        if len(live_folders) < self.snapshot_every:
            return []
        sizes = [
            paths.get_total_bytes(self.spark, self._location(folder))
            for folder in live_folders
        ]
        count = len(live_folders) // 2 + 1
        while count < len(live_folders) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return live_folders[:count]


def _get_live_rows(history: DataFrame) -> DataFrame:
    return history.where("_keep").drop("_batch_no", "_keep", "_key_hash")


def _broadcast_if_small(hashes: DataFrame) -> DataFrame | None:
    checkpointed = checkpoint(hashes)
    return (
        broadcast(checkpointed) if checkpointed.count() <= _BROADCAST_HASHES else None
    )


def _get_first_batch_number(folder: re.Match[str]) -> int:
    """Return the number of the earliest batch that a folder covers."""
    first_batch_by_kind = {"changes": folder["number"], "snapshot": "0"}
    return int(
        first_batch_by_kind.get(folder["kind"], folder["kind"].removeprefix("since"))
    )
