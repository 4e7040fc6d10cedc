"""Per-field and per-section token counts, based on tokenising the whole document.

Encoding sections separately produces different tokens at the boundaries, so the counts do not sum
to the document total. Instead, each document is encoded once and its tokens' character spans are
joined to the sections they overlap. A *section* is a struct of ``name``, ``start`` and ``end``: a
half-open span of zero-based code point offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    greatest,
    least,
    lit,
    regexp_extract,
    substring_index,
)

from trialframe.functions.basics import ColumnOrName, column, make_struct
from trialframe.llm.arrays import (
    TextBuffer,
    to_list_array,
    to_struct_array,
    list_lengths,
    segment_ids,
    concat_ranges,
    find_runs,
)
from trialframe.llm.bpe import ByteLevelBpe
from trialframe.llm.tasks import map_arrow, text_or_empty, with_struct_fields

ALLOCATION_RULES = ("majority", "first", "last", "proportional")

_SECTIONS_SCHEMA = "array<struct<name:string,start:long,end:long>>"
_RESULT_SCHEMA = """struct<n_tokens:long, n_unassigned:long,
    section_tokens:array<struct<name:string,start:long,end:long,tokens:double,n_crossing:long>>>"""


def count_section_tokens(
    docs: DataFrame,
    sections: ColumnOrName,
    vocabulary: ByteLevelBpe,
    rule: str = "majority",
    text_column: ColumnOrName = "text",
) -> DataFrame:
    """Allocate each document's tokens to its ``sections``.

    ``rule`` decides how a token overlapping several sections is allocated: to the one with the
    ``majority`` of its characters (ties go to the later section), to the ``first``, to the
    ``last``, or to all of them in ``proportional`` fractions. Adds these columns:

    - ``n_tokens``: the token count of the whole text;
    - ``n_unassigned``: the number of tokens that overlap no section;
    - ``section_tokens``: the sections in text order, each with its ``tokens`` (which sum to
      ``n_tokens - n_unassigned``) and ``n_crossing``, the number of tokens that also overlap
      another section.

    Sections are clipped to the text. Where they overlap, the one that starts first takes
    precedence, with ties broken by list order. A section with a null bound is empty. Null text and
    null section lists are treated as empty. Rows are processed independently, without a shuffle.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}, not {rule!r}")
    input_struct = make_struct(
        text=text_or_empty(text_column),
        sections=column(sections).cast(_SECTIONS_SCHEMA),
    )
    allocate_tokens = partial(_attribute, vocabulary=vocabulary, rule=rule)
    return with_struct_fields(
        docs, map_arrow(allocate_tokens, input_struct, _RESULT_SCHEMA)
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field. Null fields are treated as empty."""
    texts = [text_or_empty(name) for name in fields]
    sections, start = [], lit(0)
    for name, text in zip(fields, texts):
        sections.append(make_struct(name=name, start=start, end=start + F.length(text)))
        start = start + F.length(text) + len(separator)
    return concat_ws(separator, *texts), array(*sections)


def prose_sections(text: ColumnOrName) -> Column:
    """Split a text into its ``opening`` sentence, the rest of the ``lead`` line, the ``body`` and
    the ``closing`` line. Each section includes its trailing whitespace."""
    text = text_or_empty(text)
    opening_end = F.length(regexp_extract(text, r"^[^.!?\n]*+[.!?]*+ *+", 0))
    length = F.length(text)
    lead_end = least(F.length(substring_index(text, "\n", 1)) + 1, length)
    body_end = greatest(length - F.length(substring_index(text, "\n", -1)), lead_end)
    ends = {
        "opening": opening_end,
        "lead": lead_end,
        "body": body_end,
        "closing": length,
    }
    starts = [lit(0), *ends.values()]
    return array(
        *[
            make_struct(name=name, start=start, end=ends[name])
            for name, start in zip(ends, starts)
        ]
    )


def _attribute(
    rows: pa.StructArray, vocabulary: ByteLevelBpe, rule: str
) -> pa.StructArray:
    texts = TextBuffer.from_arrow(rows.field("text"))
    token_ids, n_tokens = vocabulary.codec.encode(texts)
    token_starts, token_ends, text_offsets = vocabulary.codec.character_spans(
        texts, token_ids
    )
    n_sections = list_lengths(rows.field("sections"))
    row_ids = segment_ids(n_sections)
    names, starts, ends = _resolve_overlaps(
        rows.field("sections").flatten(), row_ids, text_offsets
    )

    # Tokens and sections are both sorted, so each section overlaps a contiguous range of tokens.
    first_token = token_ends.searchsorted(starts, "right")
    n_overlapping = np.where(
        ends > starts, token_starts.searchsorted(ends) - first_token, 0
    )
    section_indices = segment_ids(n_overlapping)
    token_indices = concat_ranges(first_token, n_overlapping)

    sections_per_token = np.bincount(token_indices, minlength=len(token_ids))
    is_crossing = sections_per_token[token_indices] > 1
    section_indices = section_indices[is_crossing]
    token_indices = token_indices[is_crossing]
    overlap_ends = np.minimum(token_ends[token_indices], ends[section_indices])
    overlap_lengths = overlap_ends - np.maximum(
        token_starts[token_indices], starts[section_indices]
    )
    n_crossing = np.bincount(section_indices, minlength=len(starts))
    allocated_tokens = np.bincount(
        section_indices,
        _allocate_token_shares(token_indices, overlap_lengths, rule),
        minlength=len(starts),
    )

    section_counts = to_struct_array(
        name=names,
        start=starts - text_offsets[row_ids],
        end=ends - text_offsets[row_ids],
        tokens=n_overlapping - n_crossing + allocated_tokens,
        n_crossing=n_crossing,
    )
    return to_struct_array(
        n_tokens=n_tokens,
        n_unassigned=np.bincount(
            segment_ids(n_tokens)[sections_per_token == 0], minlength=len(rows)
        ),
        section_tokens=to_list_array(section_counts, n_sections),
    )


def _resolve_overlaps(
    sections: pa.StructArray, row_ids: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return sorted, disjoint sections as names, starts and ends, with batch-relative offsets."""
    names, starts, ends = sections.flatten()
    has_bounds = np.asarray(starts.is_valid()) & np.asarray(ends.is_valid())
    lengths = np.diff(text_offsets)[row_ids] * has_bounds
    starts, ends = (
        text_offsets[row_ids] + bound.fill_null(0).to_numpy().clip(0, lengths)
        for bound in (starts, ends)
    )
    order = np.lexsort((starts, row_ids))
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    return names.take(order), np.maximum(starts[order], np.append(0, ends)[:-1]), ends


def _allocate_token_shares(
    token_indices: np.ndarray, overlap_lengths: np.ndarray, rule: str
) -> np.ndarray:
    """Return the token share of each (section, token) pair. A token's pairs must be contiguous."""
    run_starts, sections_per_token = find_runs(token_indices)
    if rule == "proportional":
        return overlap_lengths / np.add.reduceat(overlap_lengths, run_starts).repeat(
            sections_per_token
        )
    if rule == "first":
        selected_pairs = run_starts
    elif rule == "last":
        selected_pairs = run_starts + sections_per_token - 1
    else:
        selected_pairs = np.lexsort((overlap_lengths, token_indices))[
            run_starts + sections_per_token - 1
        ]
    return np.bincount(selected_pairs, minlength=len(token_indices))
