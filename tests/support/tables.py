"""Build input tables from partial rows that specify only the columns a test needs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TYPES = {
    **dict.fromkeys(["rec_no", "file_id"], pa.int64()),
    **dict.fromkeys(["age", "exseq", "exdose", "dsseq", "aeseq"], pa.float64()),
    **dict.fromkeys(["lbseq", "lbstresn", "lbstnrlo", "lbstnrhi"], pa.float64()),
    **dict.fromkeys(["loaded_at", "received_at"], pa.timestamp("us")),
    "file_bytes": pa.binary(),
}


def _make_schema(
    column_names: str, default_type: pa.DataType = pa.string()
) -> pa.Schema:
    return pa.schema(
        [(name, _TYPES.get(name, default_type)) for name in column_names.split()]
    )


_SUPP_SCHEMA = _make_schema(
    "rec_no studyid rdomain usubjid idvar idvarval qnam qlabel qval loaded_at"
)
_COMMON_COLUMNS = "rec_no studyid domain usubjid"
SCHEMAS = {
    "sdtm_dm": _make_schema(
        f"{_COMMON_COLUMNS} subjid siteid age ageu sex race arm actarm dmdtc loaded_at"
    ),
    "sdtm_ex": _make_schema(
        f"{_COMMON_COLUMNS} exseq extrt exdose exdosu exstdtc exendtc loaded_at"
    ),
    "sdtm_ds": _make_schema(
        f"{_COMMON_COLUMNS} dsseq dsgrpid dscat dsterm dsdecod dsstdtc loaded_at"
    ),
    "sdtm_ae": _make_schema(
        f"{_COMMON_COLUMNS} aeseq aeterm aedecod aebodsys aesev aeser aerel aeout aestdtc aeendtc loaded_at"
    ),
    "sdtm_lb": _make_schema(
        f"{_COMMON_COLUMNS} lbseq lbtestcd lbstresn lbstresu lbstnrlo lbstnrhi visit lbdtc loaded_at"
    ),
    "sdtm_suppdm": _SUPP_SCHEMA,
    "sdtm_suppds": _SUPP_SCHEMA,
    "sdtm_suppae": _SUPP_SCHEMA,
    "xpt_files": _make_schema("file_id folder file_name received_at file_bytes"),
    "ae_undecoded": _make_schema(
        "rec_no studyid usubjid aeseq aeterm aedecod aesev aestdtc", pa.binary()
    ),
}


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with sequential IDs, default timestamps and nulls for other omitted columns."""
    default_timestamp = datetime(2020, 1, 1)
    defaults = {"loaded_at": default_timestamp, "received_at": default_timestamp}
    records = [
        {"rec_no": n, "file_id": n, **defaults, **row} for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, SCHEMAS[table_name])


def make_domain_df(spark: SparkSession, domain: str, rows: Sequence[dict]) -> DataFrame:
    """Build the pooled DataFrame for an SDTM domain such as 'dm' or 'suppds'."""
    return spark.createDataFrame(make_arrow_table(f"sdtm_{domain}", rows))


def write_tables(folder: Path, n_files: int = 1, **tables: Sequence[dict]) -> str:
    """Append rows to the named Parquet tables, distributed round-robin across `n_files` files each."""
    for name, rows in tables.items():
        table = make_arrow_table(name, rows)
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        n_existing_files = len(list(path.iterdir()))
        for part in range(n_files):
            part_table = table.take(
                pa.array(range(part, len(table), n_files), pa.int64())
            )
            pq.write_table(part_table, path / f"part-{n_existing_files + part}.parquet")
    return str(folder)


def read_rows(folder: str | Path, table_name: str) -> list[dict]:
    """Read all rows of an input table as dictionaries."""
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()
