"""Partition a corpus into blocks and find the first corpus-wide occurrence of each hash.

Deduplication processes far more hashes than documents, too many for one Spark row each. Documents
are therefore partitioned into blocks of a few megabytes. Each task deduplicates its block's
hashes locally and shuffles them packed into one row (a packet) per destination. With many blocks,
hashes reach their bucket through intermediate stages that aggregate them again. At any scale, a
task thus exchanges packets with a bounded number of other tasks and receives at most one entry
per hash from each, however frequent the hash is.

A block's content and order depend only on its rows, so task retries are deterministic. All
passes over the blocks within one query reuse the same shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from trialframe.llm.arrays import TextBuffer, segment_ids, find_runs
from trialframe.llm.tasks import ship_library
from trialframe.operators.columns import require_columns

BLOCK_BYTES_CONF = "spark.trialframe.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 3 << 20
# Added to each row's text size, so that a block of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 64
# Maximum number of destinations that one block or intermediate task sends its hashes to.
FAN_OUT_CONF = "spark.trialframe.llm.fanOut"
DEFAULT_FAN_OUT = 8192

PACKET_SCHEMA = "receiver long, sender long, content binary"


def pack_records(
    columns: Sequence[np.ndarray], receivers: np.ndarray, sender: int = 0
) -> pa.Table:
    """Serialise integer records into one compressed :data:`PACKET_SCHEMA` row per receiver."""
    order = receivers.argsort(kind="stable")
    records = np.column_stack(
        [values.astype(np.int64, copy=False)[order] for values in columns]
    )
    # Group bytes by significance, so the unused high bytes of small integers compress well.
    planes = np.ascontiguousarray(records.view(np.uint8).T)
    starts, lengths = find_runs(receivers[order])
    compress = zstandard.ZstdCompressor(1).compress
    payloads = [
        compress(planes[:, i : i + n].tobytes()) for i, n in zip(starts, lengths)
    ]
    return pa.table(
        {
            "receiver": receivers[order[starts]].astype(np.int64),
            "sender": np.full(len(starts), sender),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packets: pa.Table, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise packets, returning the record columns and the sender of each record."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [
        np.frombuffer(decompress(payload), np.uint8).reshape(8 * n_columns, -1).T
        for payload in packets["content"].to_pylist()
    ]
    lengths = np.array([len(part) for part in parts], np.int64)
    records = np.empty((lengths.sum(), n_columns), np.int64)
    if parts:
        np.concatenate(parts, out=records.view(np.uint8))
    return records.T, packets["sender"].to_numpy().repeat(lengths)


@dataclass(frozen=True)
class Block:
    """The documents of one block, sorted by id. A null id is treated as the maximum int64."""

    number: int
    rows: pa.Table
    doc_ids: np.ndarray
    has_id: np.ndarray
    texts: TextBuffer


@dataclass(frozen=True)
class FirstOccurrences:
    """Corpus-wide statistics for the hash of each occurrence in a block."""

    doc_ids: np.ndarray
    """The smallest id among the documents that contain the hash."""
    positions: np.ndarray
    """The first position of the hash in that document."""
    counts: np.ndarray
    """The total number of occurrences of the hash."""
    shared: np.ndarray
    """Whether the hash occurs in more than one document."""


@dataclass(frozen=True)
class HashOccurrences:
    """Occurrences of 64-bit hashes in a block, each with its row index and position."""

    block: Block
    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    routes: np.ndarray
    """The partition key that selects each hash's bucket. If it is a second, independent hash,
    false matches need a collision within a block or bucket, which does not become more likely as
    the corpus grows."""

    def offer(self, n_buckets: int, modulus: int) -> pa.Table:
        """Build the first-hop request packets that route each distinct hash towards its bucket."""
        buckets = (self.routes % np.uint64(n_buckets)).astype(np.int64)
        return _route_entries(*self._distinct(), buckets, self.block.number, modulus)

    def firsts(self, answers: pa.Table) -> FirstOccurrences:
        """Merge block-local statistics with the responses from :meth:`BlockedCorpus.look_up`."""
        entries, entry_index = self._distinct()
        sample_row = np.empty(entries.shape[1], np.int64)
        sample_row[entry_index] = self.rows
        is_shared = np.zeros(entries.shape[1], bool)
        is_shared[entry_index[sample_row[entry_index] != self.rows]] = True
        is_shared[_apply_responses(entries, answers)] = True
        return FirstOccurrences(
            *(values[entry_index] for values in (*entries[1:], is_shared))
        )

    def _distinct(self) -> tuple[np.ndarray, np.ndarray]:
        doc_ids = self.block.doc_ids[self.rows]
        counts = np.ones(len(self.rows), np.int64)
        return _merge(self.hashes.view(np.int64), doc_ids, self.positions, counts)


class BlockedCorpus:
    """A DataFrame of documents, hash-partitioned into a number of blocks based on its size."""

    def __init__(self, docs: DataFrame, id_column: str, text_column: str) -> None:
        require_columns(docs, [id_column, text_column], "the documents")
        spark = docs.sparkSession
        ship_library(spark)
        self._names = {f"c{i}": name for i, name in enumerate(docs.columns)}
        self._id, self._text = (
            f"c{docs.columns.index(name)}" for name in (id_column, text_column)
        )
        df = docs.toDF(*self._names).withColumn(
            self._text, col(self._text).cast("string")
        )

        row_bytes = (
            coalesce(octet_length(self._text), lit(0)).cast("long")
            + _ROW_OVERHEAD_BYTES
        )
        total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
        block_bytes = int(spark.conf.get(BLOCK_BYTES_CONF, str(DEFAULT_BLOCK_BYTES)))
        self.count = max(
            math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
        )

        partition_hash = xxhash64(
            self._id, when(col(self._id).isNull(), col(self._text))
        )
        self._rows = df.withColumn("block", pmod(partition_hash, lit(self.count)))

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str | StructType,
        *packets: DataFrame,
    ) -> DataFrame:
        """Call ``func`` with each block and its rows from each DataFrame in ``packets``."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)
        id_column = self._id
        text_column = self._text
        sources = range(len(packets))

        def process_block(rows: pa.Table, received: pa.Table | None) -> pa.Table:
            block_packets = [
                received.filter(pc.field("source") == source) for source in sources
            ]
            result = func(_build_block(rows, id_column, text_column), *block_packets)
            return result.select(arrow_schema.names).cast(arrow_schema)

        grouped = self._rows.groupBy("block")
        if not packets:
            return grouped.applyInArrow(lambda rows: process_block(rows, None), schema)
        # Repartition each input separately so later passes reuse its shuffle without recomputing.
        tagged_dfs = [
            df.repartition("receiver").withColumn("source", lit(source))
            for source, df in zip(sources, packets)
        ]
        grouped_packets = reduce(DataFrame.unionByName, tagged_dfs).groupBy("receiver")
        return grouped.cogroup(grouped_packets).applyInArrow(process_block, schema)

    def with_columns(
        self, func: Callable[..., dict], schema: str | StructType, *packets: DataFrame
    ) -> DataFrame:
        """Return the documents with the columns computed by ``func`` added or replaced."""
        new_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        new_fields = {field.name.lower(): field for field in new_schema}
        input_names = {name.lower() for name in self._names.values()}
        fields = [
            new_fields.get(self._names[f.name].lower(), f)
            for f in self._rows.schema[:-1]
        ]
        fields += [
            field for name, field in new_fields.items() if name not in input_names
        ]
        output_names = [
            f.name if f in new_schema.fields else self._names[f.name] for f in fields
        ]
        # Tasks use positional column names, so input names may be duplicated or contain
        # special characters.
        task_schema = StructType(
            [StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)]
        )

        def add_columns(block: Block, *block_packets: pa.Table) -> pa.Table:
            columns = dict(zip(block.rows.column_names, block.rows.columns))
            columns |= func(block, *block_packets)
            return pa.table(
                [columns[field.name] for field in fields], task_schema.names
            )

        return self.apply(add_columns, task_schema, *packets).toDF(*output_names)

    def look_up(
        self, extract: Callable[..., HashOccurrences], *packets: DataFrame
    ) -> DataFrame:
        """Aggregate hashes from ``extract`` across blocks, for :meth:`HashOccurrences.firsts`."""
        fan_out = int(
            self._rows.sparkSession.conf.get(FAN_OUT_CONF, str(DEFAULT_FAN_OUT))
        )
        n_buckets = self.count
        n_hops = max(math.ceil(math.log(n_buckets, fan_out)), 1)
        base = int(n_buckets ** (1 / n_hops)) + 1
        modulus, *next_moduli = (base**hop for hop in range(1, n_hops + 1))
        requests = self.apply(
            lambda *args: extract(*args).offer(n_buckets, modulus),
            PACKET_SCHEMA,
            *packets,
        )
        return _resolve_requests(requests, next_moduli)


def _build_block(rows: pa.Table, id_column: str, text_column: str) -> Block:
    rows = rows.sort_by([(id_column, "ascending"), (text_column, "ascending")])
    ids = rows[id_column].cast(pa.int64())
    return Block(
        number=rows["block"][0].as_py(),
        rows=rows,
        doc_ids=ids.fill_null(np.iinfo(np.int64).max).to_numpy(),
        has_id=ids.is_valid().to_numpy(),
        texts=TextBuffer.from_arrow(rows[text_column]),
    )


def _resolve_requests(offers: DataFrame, moduli: Sequence[int]) -> DataFrame:
    """Return responses to the requests in ``offers``, forwarding them one hop per modulus."""
    grouped = offers.groupBy("receiver")
    if not moduli:
        return grouped.applyInArrow(
            lambda requests: _build_responses(requests, requests[:0]), PACKET_SCHEMA
        )
    forwarded = grouped.applyInArrow(
        lambda requests: _forward_requests(requests, moduli[0]), PACKET_SCHEMA
    )
    responses = _resolve_requests(forwarded, moduli[1:]).groupBy("receiver")
    return grouped.cogroup(responses).applyInArrow(_build_responses, PACKET_SCHEMA)


def _route_entries(
    entries: np.ndarray,
    entry_index: np.ndarray,
    buckets: np.ndarray,
    sender: int,
    modulus: int,
) -> pa.Table:
    """Pack entries for the next hop. Each hop swaps more low sender digits for the bucket's."""
    bucket = np.empty(entries.shape[1], np.int64)
    bucket[entry_index] = buckets
    return pack_records(
        [*entries, bucket], sender - sender % modulus + bucket % modulus, sender
    )


def _forward_requests(offers: pa.Table, modulus: int) -> pa.Table:
    (*columns, buckets), _ = unpack_records(offers, 5)
    return _route_entries(
        *_merge(*columns), buckets, offers["receiver"][0].as_py(), modulus
    )


def _build_responses(offers: pa.Table, answers: pa.Table) -> pa.Table:
    """Respond to each sender with its hashes that other senders share, at this or a later hop."""
    (*columns, _), senders = unpack_records(offers, 5)
    entries, entry_index = _merge(*columns)
    is_shared = np.bincount(entry_index) > 1
    is_shared[_apply_responses(entries, answers)] = True
    return pack_records(
        entries[:, entry_index[is_shared[entry_index]]], senders[is_shared[entry_index]]
    )


def _apply_responses(entries: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Update ``entries`` in place from the response packets, and return the updated indices."""
    updates, _ = unpack_records(answers, len(entries))
    indices = entries[0].searchsorted(updates[0])
    entries[:, indices] = updates
    return indices


def _merge(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the columns by hash. Return the sorted entries and each input's entry index."""
    order = hashes.argsort()
    starts, lengths = find_runs(hashes[order])
    doc_ids = doc_ids[order]
    first_doc = np.minimum.reduceat(doc_ids, starts)
    in_first_doc = doc_ids == first_doc.repeat(lengths)
    positions = np.where(
        in_first_doc, positions[order], np.int64(np.iinfo(np.int64).max)
    )
    entry_index = np.empty(len(order), np.int64)
    entry_index[order] = segment_ids(lengths)
    merged = (
        hashes[order[starts]],
        first_doc,
        np.minimum.reduceat(positions, starts),
        np.add.reduceat(counts[order], starts),
    )
    return np.stack(merged), entry_index
