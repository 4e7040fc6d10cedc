"""Byte-level substring deduplication across documents, using suffix arrays.

A single task cannot sort the suffixes of a whole corpus, so the corpus is partitioned into
*bundles* of passages that colocate equal substrings, and each bundle gets its own suffix array:

1. Each substring selects an anchor within itself, based only on its content. A substring whose
   anchor occurs in no other document cannot be a duplicate and is not shuffled.
2. The remaining substrings are merged into passages and assigned to a bundle by the location of
   their anchor's first occurrence.
3. Equal substrings are adjacent in a bundle's suffix array. Only those in the earliest document
   are kept.
4. A frequent anchor is salted across several bundles. Substrings that are the first occurrence
   within one of those bundles are then matched across bundles by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from trialframe.llm.arrays import (
    TextBuffer,
    to_list_array,
    to_struct_array,
    interval_mask,
    uint64_read_offsets,
    hash_columns,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from trialframe.llm.blocks import (
    PACKET_SCHEMA,
    Block,
    BlockedCorpus,
    HashOccurrences,
    pack_records,
    unpack_records,
)
from trialframe.llm.suffix_array import build_suffix_arrays

MIN_MATCH_LENGTH = 12

# A bundle covers the anchors in one page of a source document, with a target copy count for each.
_PAGE_BYTES = 256
_COPIES_PER_BUNDLE = 24
# Bundles are shuffled to tasks in shards, then sorted in batches of about _SORT_BYTES.
_BLOCKS_PER_SHARD = 4
_SORT_BYTES = 1 << 19
# Anchors are selected in chunks small enough for the CPU cache and for 16-bit offsets.
_STRIP_BYTES = 1 << 15

_PASSAGE_SCHEMA = (
    "bundle long, split boolean, doc_id long, block long, start long, bytes binary"
)
_RESULT_SCHEMA = "removed_spans array<struct<start:long,end:long>>, kept_bytes binary, kept_text string"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross document boundaries. Adds
    these columns:

    - ``removed_spans``: the maximal removed spans, as half-open UTF-8 byte offsets;
    - ``kept_bytes``: exactly the bytes outside those spans;
    - ``kept_text``: the text without any fully or partially removed characters.

    Null text is treated as empty, and text shorter than ``length`` bytes is unchanged. Duplicates
    within a document are kept. Rows with the same id are not deduplicated against each other, and
    null ids sort last. An empty input returns an empty DataFrame.
    """
    corpus = BlockedCorpus(docs, id_column, text_column)
    return corpus.with_columns(
        partial(_remove_repeats, length=length),
        _RESULT_SCHEMA,
        *_find_repeats(corpus, length),
    )


def deduplicate_text_bytes(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace ``text_column`` with the ``kept_text`` from :func:`remove_repeated_bytes`."""

    def deduplicate_block(block: Block, verdicts: pa.Table, rivals: pa.Table) -> dict:
        return {
            text_column: _remove_repeats(block, verdicts, rivals, length)["kept_text"]
        }

    corpus = BlockedCorpus(docs, id_column, text_column)
    schema = StructType().add(text_column, "string")
    return corpus.with_columns(
        deduplicate_block, schema, *_find_repeats(corpus, length)
    )


def _find_repeats(corpus: BlockedCorpus, length: int) -> tuple[DataFrame, DataFrame]:
    """Return packets of suffix array classifications (``verdicts``) and of cross-bundle hash
    matches for the unresolved substrings (``rivals``)."""
    if not MIN_MATCH_LENGTH <= length <= _STRIP_BYTES:
        raise ValueError(
            f"length must be from {MIN_MATCH_LENGTH} to {_STRIP_BYTES}, not {length}"
        )
    sampler = _AnchorSampler(length, hash_bits=min(64, 30 + corpus.count.bit_length()))
    anchor_matches = corpus.look_up(lambda block: sampler.find(block)[0])
    n_cores = anchor_matches.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(corpus.count / _BLOCKS_PER_SHARD), n_cores)
    verdicts = (
        corpus.apply(sampler.cut_passages, _PASSAGE_SCHEMA, anchor_matches)
        .withColumn("shard", pmod("bundle", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(lambda passages: _classify_shard(passages, length), PACKET_SCHEMA)
    )
    return verdicts, corpus.look_up(
        partial(_unresolved_occurrences, length=length), verdicts
    )


@dataclass(frozen=True)
class _AnchorSampler:
    """Sample mod-minimizers (Groot Koerkamp and Pibiri, 2024) of ``length``-byte substrings.

    Anchors are only used to colocate substrings, so collisions of their truncated hashes do not
    affect correctness.
    """

    length: int
    hash_bits: int

    @property
    def n_choices(self) -> int:
        """The number of possible anchor start positions within a substring."""
        return (self.length - 3) // 2

    def find(self, block: Block) -> tuple[HashOccurrences, np.ndarray, np.ndarray]:
        """Return a block's anchors, with the start and size of each anchor's run of substrings."""
        texts = block.texts
        anchor_starts = np.empty(len(texts.raw), np.int32)
        for start in range(0, len(anchor_starts) - self.length + 1, _STRIP_BYTES):
            end = min(start + _STRIP_BYTES, len(anchor_starts) - self.length + 1)
            anchor_starts[start:end] = start + self._pick(
                texts.eight_bytes[start:], end - start
            )
        tail_lengths = np.minimum(np.diff(texts.offsets), self.length - 1)
        anchor_starts[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = (
            -1
        )

        starts, counts = find_runs(anchor_starts)
        in_bounds = anchor_starts[starts] >= 0
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        positions = anchor_starts[starts].astype(np.int64)
        rows = texts.text_at(starts)
        hashes = texts.hash_strings(positions, self.length - self.n_choices + 1)
        hashes >>= np.uint64(64 - self.hash_bits)
        pages = (positions - texts.offsets[rows]) // _PAGE_BYTES
        return (
            HashOccurrences(block, hashes, rows, pages, routes=hashes),
            starts,
            counts,
        )

    def _pick(self, uint64_view: np.ndarray, n_substrings: int) -> np.ndarray:
        """Return each substring's anchor position: its start plus the offset of its minimum-hash
        4- or 5-byte n-gram, modulo ``n_choices``."""
        n_grams = 2 * self.n_choices
        gram_bits = 8 * (self.length - n_grams + 1)
        multiplier = np.uint64((0x9E3779B97F4A7C15 << (64 - gram_bits)) % 2**64)
        gram_hashes = (
            uint64_view[: n_substrings + n_grams - 1] * multiplier
        ) >> np.uint64(48)
        index = np.arange(len(gram_hashes), dtype=np.uint32)
        minima = (gram_hashes.astype(np.uint32) << 16) | index
        width = 1
        while width < n_grams:
            step = min(width, n_grams - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        minima &= 0xFFFF
        return minima - np.uint32(self.n_choices) * (
            minima - index[:n_substrings] >= self.n_choices
        )

    def cut_passages(self, block: Block, anchor_matches: pa.Table) -> pa.Table:
        """Extract passages whose anchors occur in other documents, and assign each to a bundle."""
        anchors, starts, counts = self.find(block)
        first_occurrences = anchors.firsts(anchor_matches)
        shared = np.flatnonzero(first_occurrences.shared)
        starts, counts = starts[shared], counts[shared]
        rows = anchors.rows[shared]

        # Round up to a power of two so neighbouring anchors of similar frequency stay colocated.
        salt_bits = np.ceil(
            np.log2(first_occurrences.counts[shared] / _COPIES_PER_BUNDLE)
        ).clip(min=0)
        n_salts = np.uint64(1) << salt_bits.astype(np.uint64)
        pages = first_occurrences.positions[shared]
        # The distance to the first occurrence is nearly constant within a copy, so its salt is stable.
        distances = (anchors.positions[shared] - pages + 2) // 4
        salts = (
            hash_columns(np.full_like(rows, block.number), rows, distances) % n_salts
        )
        bundle_ids = hash_columns(
            first_occurrences.doc_ids[shared], pages, n_salts, salts
        ).view(np.int64)

        run_starts, _ = find_runs(bundle_ids, starts - lengths_to_offsets(counts)[:-1])
        lengths = np.add.reduceat(counts, run_starts) + self.length - 1
        content = block.texts.data[concat_ranges(starts[run_starts], lengths)].tobytes()
        return pa.table(
            {
                "bundle": bundle_ids[run_starts],
                "split": n_salts[run_starts] > 1,
                "doc_id": block.doc_ids[rows[run_starts]],
                "block": np.full(len(run_starts), block.number),
                "start": starts[run_starts],
                "bytes": TextBuffer(content, lengths_to_offsets(lengths)).to_arrow(),
            }
        )


def _classify_shard(passages: pa.Table, length: int) -> pa.Table:
    """Return per-block packets of duplicate substrings and those needing a cross-bundle check."""
    batch_results = [
        _classify_bundles(batch, length) for batch in _batch_by_bundle_size(passages)
    ]
    block_ids, *verdicts = np.hstack(batch_results)
    return pack_records(verdicts, block_ids)


def _batch_by_bundle_size(passages: pa.Table) -> Iterator[pa.Table]:
    """Batch whole bundles of similar size, since the largest one determines a sort's step count."""
    passages = passages.combine_chunks()
    _, bundle_ids = np.unique(passages["bundle"].to_numpy(), return_inverse=True)
    lengths = np.diff(TextBuffer.from_arrow(passages["bytes"]).offsets)
    order = np.lexsort((bundle_ids, np.bincount(bundle_ids, lengths)[bundle_ids]))
    bundle_starts, _ = find_runs(bundle_ids[order])
    batch_starts, _ = find_runs(
        lengths_to_offsets(lengths[order])[bundle_starts] // _SORT_BYTES
    )
    for rows in np.split(order, bundle_starts[batch_starts[1:]]):
        yield passages.take(rows)


def _classify_bundles(passages: pa.Table, length: int) -> np.ndarray:
    """Classify runs of substrings as duplicate or unresolved.

    Returns four rows: block id, start offset, substring count and status (1 for duplicate, 0 for
    unresolved).
    """
    doc_ids = passages["doc_id"].to_numpy()
    content = passages["bytes"].combine_chunks()
    bundle_ids = segment_ids(find_runs(passages["bundle"].to_numpy())[1])

    # Deduplicate identical passages within a bundle before sorting, keeping their smallest doc id.
    dedup_keys = (
        bundle_ids * len(passages) + content.dictionary_encode().indices.to_numpy()
    )
    _, unique_indices, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    passage_doc_ids = doc_ids[unique_indices]
    np.minimum.at(passage_doc_ids, inverse, doc_ids)
    unique_passages = TextBuffer.from_arrow(content.take(unique_indices))
    min_doc_ids = _min_doc_id_per_position(
        unique_passages, bundle_ids[unique_indices], passage_doc_ids, length
    )

    n_substrings = np.diff(unique_passages.offsets)[inverse] - length + 1
    passage_ids = segment_ids(n_substrings)
    is_duplicate = (
        min_doc_ids[concat_ranges(unique_passages.offsets[inverse], n_substrings)]
        < doc_ids[passage_ids]
    )
    run_starts, counts = find_runs(passage_ids, is_duplicate)
    run_passage_ids = passage_ids[run_starts]
    is_duplicate = is_duplicate[run_starts]
    starts = (passages["start"].to_numpy() - lengths_to_offsets(n_substrings)[:-1])[
        run_passage_ids
    ] + run_starts
    verdicts = np.stack(
        [passages["block"].to_numpy()[run_passage_ids], starts, counts, is_duplicate]
    )
    return verdicts[:, is_duplicate | passages["split"].to_numpy()[run_passage_ids]]


def _min_doc_id_per_position(
    passages: TextBuffer, bundle_ids: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each substring start, return the smallest doc id with that substring in its bundle."""
    size = len(passages.raw)
    ends = passages.offsets[1:]
    bundles = TextBuffer(
        passages.raw, np.append(passages.offsets[find_runs(bundle_ids)[0]], size)
    )
    suffixes = build_suffix_arrays(bundles)
    suffixes = suffixes[~interval_mask(size, ends - length + 1, ends)[suffixes]]

    match_indices = np.arange(1, len(suffixes))
    for shift in reversed(uint64_read_offsets(length)):
        uint64_view = passages.eight_bytes[shift:]
        match_indices = match_indices[
            uint64_view[suffixes[match_indices]]
            == uint64_view[suffixes[match_indices - 1]]
        ]
    run_starts = np.delete(np.arange(len(suffixes)), match_indices)

    min_doc_ids = doc_ids.repeat(np.diff(passages.offsets))
    run_minima = np.minimum.reduceat(min_doc_ids[suffixes], run_starts)
    min_doc_ids[suffixes] = run_minima.repeat(np.diff(run_starts, append=len(suffixes)))
    return min_doc_ids


def _unresolved_occurrences(
    block: Block, verdicts: pa.Table, length: int
) -> HashOccurrences:
    """Hash the substrings that are the first occurrence within a salted bundle."""
    (starts, counts, is_duplicate), _ = unpack_records(verdicts, 3)
    positions = concat_ranges(starts[is_duplicate == 0], counts[is_duplicate == 0])
    hashes, routing_hashes = (
        block.texts.hash_strings(positions, length, seed) for seed in (1, 2)
    )
    return HashOccurrences(
        block,
        hashes,
        block.texts.text_at(positions),
        np.zeros_like(positions),
        routing_hashes,
    )


def _remove_repeats(
    block: Block, verdicts: pa.Table, rivals: pa.Table, length: int
) -> dict:
    texts = block.texts
    (starts, counts, is_duplicate), _ = unpack_records(verdicts, 3)
    unresolved = _unresolved_occurrences(block, verdicts, length)
    has_earlier_match = (
        unresolved.firsts(rivals).doc_ids < block.doc_ids[unresolved.rows]
    )
    cross_bundle_starts = concat_ranges(
        starts[is_duplicate == 0], counts[is_duplicate == 0]
    )[has_earlier_match]
    is_removed = interval_mask(
        len(texts.raw),
        np.concatenate([starts[is_duplicate == 1], cross_bundle_starts]),
        np.concatenate([(starts + counts - 1)[is_duplicate == 1], cross_bundle_starts])
        + length,
    )

    starts, ends = texts.stretches(is_removed)
    rows = texts.text_at(starts)
    spans = to_struct_array(
        start=starts - texts.offsets[rows], end=ends - texts.offsets[rows]
    )
    return {
        "removed_spans": to_list_array(spans, np.bincount(rows, minlength=len(texts))),
        "kept_bytes": texts.without(is_removed).to_arrow(),
        "kept_text": texts.without(_utf8_aligned_mask(texts, starts, ends)).to_arrow(),
    }


def _utf8_aligned_mask(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a byte mask of the spans, each expanded to UTF-8 character boundaries."""
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return interval_mask(len(texts.raw), starts, ends)
