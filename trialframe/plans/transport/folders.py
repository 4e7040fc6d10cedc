"""Stage the datasets of each study folder and validate them against a job's required inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    lit,
    map_keys,
    max_by,
    size,
    struct,
    when,
)

from trialframe.functions.codes import first_match
from trialframe.sources.xpt import Deliveries, TransportFiles
from trialframe.sources.xpt.reader import STATUS_OK
from trialframe.workspace import checkpoint


def file_name(dataset: str) -> str:
    """Return the lowercase XPT file name for a dataset such as 'DM' or 'SUPPDS'."""
    return f"{dataset.lower()}.xpt"


@dataclass(frozen=True)
class StudyFolders:
    """Selected datasets of every study, staged and inspected for decoding."""

    files: TransportFiles
    studies: DataFrame
    """One row per ``folder``, with a struct per dataset holding its latest catalogue entry."""

    @classmethod
    def stage(
        cls, deliveries: Deliveries, datasets: Sequence[str], path: str
    ) -> StudyFolders:
        """Stage ``datasets`` (lowercase) in ``path``. Folders with none of them still get a row."""
        file_names = [file_name(dataset) for dataset in datasets]
        files = TransportFiles.stage(
            deliveries, file_names, path=path, current_only=True
        )
        catalogue = files.inspect()
        entry = struct(*[name for name in catalogue.columns if name != "folder"])
        latest_entries = [
            max_by(entry, when(col("dataset") == file_name(d), col("file_id"))).alias(d)
            for d in datasets
        ]
        all_entries = catalogue.unionByName(
            deliveries.folders, allowMissingColumns=True
        )
        return cls(
            files, checkpoint(all_entries.groupBy("folder").agg(*latest_entries))
        )

    def read(
        self,
        studies: DataFrame,
        dataset: str,
        columns: Sequence[str],
        numeric_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read ``folder``, ``row_no`` and ``columns`` from a dataset for the given studies."""
        entries = studies.select("folder", f"{dataset}.*")
        return self.files.only(file_name(dataset)).records(
            entries, columns, numeric_columns, convert=True
        )


def validate_inputs(
    required_columns: Mapping[str, Sequence[str]], optional_datasets: Sequence[str] = ()
) -> Column:
    """Return a study's first error (missing file, invalid file or missing columns), or null."""
    rules = []
    for dataset, columns in required_columns.items():
        entry, file = col(dataset), file_name(dataset)
        missing = array_except(lit([*map(str.upper, columns)]), map_keys(entry.places))
        if dataset not in optional_datasets:
            rules.append((entry.isNull(), f"{file} is missing"))
        rules += [
            (
                entry.status != STATUS_OK,
                concat(lit(f"{file} is unsound: "), entry.status),
            ),
            (
                size(missing) > 0,
                concat(lit(f"{file} lacks "), array_join(missing, ", ")),
            ),
        ]
    return first_match(rules)
