"""Byte-level BPE encoding and decoding of text columns, by the ``tokenizers`` library."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from trialframe.errors import ConfigurationError
from trialframe.functions.basics import ColumnOrName, column
from trialframe.llm.arrays import (
    WHITESPACE,
    TextBuffer,
    to_list_array,
    to_struct_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from trialframe.llm.tasks import map_arrow, text_or_empty

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The library works on characters. A visible Latin-1 byte stands for itself, and the other bytes
# for the characters from U+0100 on, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + number for number, byte in enumerate(_NON_PRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# For each byte, whether it is white space, and whether it starts a character that cannot be.
_WHITESPACE_TABLE = bytes(byte in WHITESPACE for byte in range(256))
_NON_WHITESPACE_TABLE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)

_MAX_CACHED_CHUNKS = 250_000
_MAX_CACHED_CHUNK_LENGTH = 40
_BYTES_PER_CALL = 1 << 14


@dataclass(frozen=True)
class ByteLevelBpe:
    """A vocabulary in the rank-file format, applied with the GPT-2 split pattern.

    There are no special tokens: their strings in a text are ordinary text. Every method works row
    by row on texts of any length, and takes null as empty.
    """

    ranks: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> ByteLevelBpe:
        """Read a rank file; by default the multilingual one in the folder ``$TOKENIZER_DIR``.

        Its content travels with the tasks, so executors need no copy of the file.
        """
        if not path:
            if "TOKENIZER_DIR" not in os.environ:
                raise ConfigurationError(
                    "give the path of a rank file, or set TOKENIZER_DIR"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        return cls(Path(path).read_bytes())

    @property
    def codec(self) -> Codec:
        """The tokenizer itself, built once in each process."""
        return _get_codec(self.ranks)

    def encode(self, text: ColumnOrName) -> Column:
        """The token ids of each whole text."""

        def encode(texts: pa.Array) -> pa.Array:
            return to_list_array(*self.codec.encode(TextBuffer.from_arrow(texts)))

        return map_arrow(encode, text_or_empty(text), "array<int>")

    def round_trip(self, text: ColumnOrName) -> Column:
        """The ``ids`` of each text and the bytes ``decoded`` from them, in one Python process."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            encoded = self.codec.encode(TextBuffer.from_arrow(texts))
            decoded = self.codec.decode(*encoded).to_arrow()
            return to_struct_array(ids=to_list_array(*encoded), decoded=decoded)

        return map_arrow(
            encode_and_decode,
            text_or_empty(text),
            "struct<ids:array<int>,decoded:binary>",
        )

    def encode_with_offsets(self, text: ColumnOrName) -> Column:
        """Each token's ``id`` and its half-open span, ``start`` and ``end``, in code points.

        Tokens that hold parts of one character all include it in their spans.
        """

        def encode(values: pa.Array) -> pa.Array:
            texts = TextBuffer.from_arrow(values)
            ids, counts = self.codec.encode(texts)
            starts, ends, origins = self.codec.character_spans(texts, ids)
            origin = origins[:-1].repeat(counts)
            return to_list_array(
                to_struct_array(id=ids, start=starts - origin, end=ends - origin),
                counts,
            )

        return map_arrow(
            encode, text_or_empty(text), "array<struct<id:int,start:int,end:int>>"
        )

    def decode_bytes(self, ids: ColumnOrName) -> Column:
        """The bytes that each list of ids stands for; a null or unknown id gives U+FFFD."""

        def decode(lists: pa.Array) -> pa.Array:
            flat = lists.flatten().fill_null(-1).to_numpy()
            return self.codec.decode(flat, list_lengths(lists)).to_arrow()

        return map_arrow(decode, column(ids).try_cast("array<int>"), "binary")

    def decode(self, ids: ColumnOrName) -> Column:
        """The text that each list of ids stands for.

        A character that is split over several tokens is put together again. Where the list starts
        or ends within one, its remains become U+FFFD.
        """
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))


class Codec:
    """Encodes and decodes many texts at once, inside a task."""

    def __init__(self, ranks: bytes) -> None:
        self._vocabulary = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(BYTE_TO_CHARACTER): int(rank)
            for token, rank in map(bytes.split, filter(None, ranks.splitlines()))
        }
        self._unknown = max(self._vocabulary.values()) + 1
        spelling = ["�".encode()] * (self._unknown + 1)
        for token, rank in self._vocabulary.items():
            spelling[rank] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        self._token_bytes = pa.array(spelling, pa.large_binary())
        self._token_lengths = np.array([len(token) for token in spelling])
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's tokenizer, in which two tokens merge by the rank of their result."""
        vocabulary = self._vocabulary
        merges = [
            (token[:cut], token[cut:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for cut in range(1, len(token))
            if token[:cut] in vocabulary and token[cut:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return tokenizer

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and how many each has.

        The split pattern always starts afresh at the last white space before a word. So texts are
        cut into chunks there, and the library sees each distinct chunk once.
        """
        is_cut = _chunk_boundary_mask(texts)
        is_cut[texts.offsets] = True
        cuts = np.flatnonzero(is_cut)
        chunks = TextBuffer(texts.raw, cuts).to_arrow().dictionary_encode()

        encoded = self._encode_chunks(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        chosen = chunks.indices.to_numpy()
        picks = concat_ranges(lengths_to_offsets(lengths)[chosen], lengths[chosen])
        counts = np.diff(
            lengths_to_offsets(lengths[chosen])[cuts.searchsorted(texts.offsets)]
        )
        return np.frombuffer(b"".join(encoded), np.int32)[picks], counts

    def character_spans(
        self, texts: TextBuffer, ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The starts and ends of the tokens, and the offsets of the texts, in code points."""
        characters_before = lengths_to_offsets(texts.data & 0xC0 != 0x80)
        edges = lengths_to_offsets(self._token_lengths[ids])
        starts = characters_before[edges[:-1] + 1] - 1
        ends = characters_before[edges[1:]]
        return starts, ends, characters_before[texts.offsets]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> TextBuffer:
        """The bytes of several texts, given as :meth:`encode` returns them."""
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        tokens = TextBuffer.from_arrow(self._token_bytes.take(ids))
        return TextBuffer(tokens.raw, tokens.offsets[lengths_to_offsets(counts)])

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of each chunk as packed 32-bit integers, from memory where possible."""
        if len(self._remembered) > _MAX_CACHED_CHUNKS:
            self._remembered.clear()
        encoded = list(map(self._remembered.get, chunks))
        new = [number for number, ids in enumerate(encoded) if ids is None]
        unknown = TextBuffer.from_arrow(
            pa.array([chunks[number] for number in new], pa.binary())
        )
        ids = self._tokenize(unknown)
        packed = ids.tobytes()
        cuts = lengths_to_offsets(self._token_lengths[ids]).searchsorted(
            unknown.offsets
        )
        for number, (begin, end) in zip(new, pairwise((4 * cuts).tolist())):
            encoded[number] = packed[begin:end]
            if len(chunks[number]) <= _MAX_CACHED_CHUNK_LENGTH:
                self._remembered[chunks[number]] = encoded[number]
        return encoded

    def _tokenize(self, chunks: TextBuffer) -> np.ndarray:
        """The library's ids for all chunks, which it gets run together wherever that is safe."""
        starts = chunks.offsets[:-1]
        apart = ~_chunk_boundary_mask(chunks)[starts]
        apart[find_runs(starts // _BYTES_PER_CALL)[0]] = True
        ids = []
        for start, end in pairwise([*starts[apart], len(chunks.raw)]):
            ids += self.tokenizer.encode_batch_fast([chunks.raw[start:end].decode()])[
                0
            ].ids
        return np.array(ids, np.int32)


def _chunk_boundary_mask(texts: TextBuffer) -> np.ndarray:
    """For each position and the end, whether it is the last white space before a word."""
    spaces = np.frombuffer(texts.raw.translate(_WHITESPACE_TABLE), bool)
    no_spaces = np.frombuffer(texts.raw.translate(_NON_WHITESPACE_TABLE), bool)
    fresh = np.zeros(len(texts.raw) + 1, bool)
    fresh[:-2] = spaces[:-1] & no_spaces[1:]
    fresh[texts.offsets - 1] = False
    return fresh


@lru_cache(maxsize=2)
def _get_codec(ranks: bytes) -> Codec:
    return Codec(ranks)
