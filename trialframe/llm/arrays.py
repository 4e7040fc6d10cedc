"""NumPy building blocks for handling many texts at once inside a task."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"

# For each byte, whether it belongs to a word. Bytes beyond ASCII always do.
NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of several consecutive pieces, the number of its piece."""
    return np.arange(len(lengths)).repeat(lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each stretch in which none of the columns changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = columns[0][1:] != columns[0][:-1]
    for values in columns[1:]:
        changes[1:-1] |= values[1:] != values[:-1]
    edges = changes.nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mask of the positions that lie in any of the half-open intervals."""
    if not len(starts):
        return np.zeros(size, bool)
    starts, ends = np.sort(starts), np.sort(ends)
    edges = np.column_stack(
        [starts, np.minimum(ends, np.append(starts[1:], size))]
    ).ravel()
    lengths = np.diff(edges, prepend=0, append=size)
    return (np.arange(len(lengths)) % 2 == 1).repeat(lengths)


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of integer columns, by the SplitMix64 finaliser."""
    state = np.uint64(0)
    for values in columns:
        state = values.astype(np.uint64) + _GOLDEN_RATIO + state
        state ^= state >> np.uint64(30)
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(27)
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int | np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash the ``width`` elements from each start, at a cost that does not depend on the width."""
    base = int(hash_columns(np.array([seed]))[0]) & ~7 | 5
    powers, inverses = (
        np.full(len(hashes) + 1, factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 1 << 64))
    )
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    return hash_columns((sums[starts + width] - sums[starts]) * inverses[starts])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Cut flat values into consecutive lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Zip equally long columns into structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The number of elements of each list; a null list has none."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class TextBuffer:
    """The UTF-8 bytes of several texts, laid end to end. Positions count from the first."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Take a column of strings or bytes; null counts as empty."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]
        )

    def to_arrow(self) -> pa.Array:
        """The texts as a column of bytes."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def data(self) -> np.ndarray:
        """The bytes as numbers."""
        return np.frombuffer(self.raw, np.uint8)

    @cached_property
    def eight_bytes(self) -> np.ndarray:
        """For every position, the eight bytes from there on as one number."""
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=1)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each position lies in."""
        return self.offsets.searchsorted(positions, "right") - 1

    def lower(self) -> TextBuffer:
        """The same texts with A to Z in lower case."""
        return TextBuffer(self.raw.lower(), self.offsets)

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts and ends of the longest stretches of marked bytes within one text."""
        joined = np.zeros(len(mask) + 1, bool)
        joined[1:-1] = mask[1:] & mask[:-1]
        joined[self.offsets] = False
        return (
            np.flatnonzero(mask & ~joined[:-1]),
            np.flatnonzero(mask & ~joined[1:]) + 1,
        )

    def without(self, mask: np.ndarray) -> TextBuffer:
        """The same texts less the marked bytes."""
        starts, ends = self.stretches(mask)
        gone = lengths_to_offsets(ends - starts)[starts.searchsorted(self.offsets)]
        return TextBuffer(self.data[~mask].tobytes(), self.offsets - gone)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each non-empty span."""
        n_pieces = (ends - starts + 7) >> 3
        first_pieces = lengths_to_offsets(n_pieces)[:-1]
        at = (starts - 8 * first_pieces).repeat(n_pieces) + 8 * np.arange(
            n_pieces.sum()
        )
        remaining = ends.repeat(n_pieces) - at
        pieces = self.eight_bytes[at] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return np.add.reduceat(hash_columns(remaining, pieces), first_pieces)

    def hash_strings(
        self, starts: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """A 64-bit hash of the ``length`` bytes, at least eight, from each start."""
        pieces = (
            self.eight_bytes[starts + shift] for shift in uint64_read_offsets(length)
        )
        return hash_columns(np.full(len(starts), seed), *pieces)


def uint64_read_offsets(length: int) -> list[int]:
    """Where to read eight bytes so as to see all of a string and nothing beyond it."""
    return [*range(0, length - 8, 8), length - 8]


class WordIndex:
    """The words of several texts, numbered consecutively."""

    def __init__(
        self, texts: TextBuffer, word_bytes: bytes = NON_WHITESPACE_TABLE
    ) -> None:
        inside = np.frombuffer(texts.raw.translate(word_bytes), bool)
        self.starts, self.ends = texts.stretches(inside)
        self.hashes = texts.hash_spans(self.starts, self.ends)
        self.offsets = self.starts.searchsorted(texts.offsets)
        self.counts = np.diff(self.offsets)
