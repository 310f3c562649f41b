"""Vectorized word and line splitting for Arrow text batches stored as flat UTF-8 buffers.

Batches are processed in chunks of about a megabyte. A text is never split across chunks, so task
memory scales with the longest text rather than the partition size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.llm.arrays import (
    pack_binaries,
    counts_to_offsets,
    iter_batch_slices,
    concat_ranges,
    splitmix64,
    unpack_binaries,
)

CHUNK_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"
_MEMO_ENTRIES = 500_000
_MAX_CACHE_KEY_LENGTH = 64


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


NON_WHITESPACE = ~byte_class(WHITESPACE)
LETTERS = byte_class(
    bytes(byte for byte in range(256) if byte > 0x7F or chr(byte).isalnum())
)
STARTS_CODE_POINT = ~byte_class(bytes(range(0x80, 0xC0)))


@dataclass(frozen=True)
class Spans:
    """Ordered, disjoint byte ranges of ``data``; ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        return pack_binaries(self.data, boundaries).take(np.arange(0, 2 * len(self), 2))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the spans, assigning one integer code to each distinct byte string."""
        return self.strings().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each non-empty span, stable across batches."""
        limb_counts = (self.ends - self.starts + 7) // 8
        limb_indices = concat_ranges(np.zeros_like(limb_counts), limb_counts)
        limb_starts = np.repeat(self.starts, limb_counts) + 8 * limb_indices
        excess_bits = 8 * np.maximum(
            limb_starts + 8 - np.repeat(self.ends, limb_counts), 0
        ).astype(np.uint64)
        limbs = uint64_windows(self.data)[limb_starts] << excess_bits
        limb_hashes = splitmix64(
            limbs ^ splitmix64(64 * limb_indices.astype(np.uint64) + excess_bits)
        )
        return np.add.reduceat(limb_hashes, counts_to_offsets(limb_counts)[:-1])

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Concatenate the spans, each followed by a space, and return the bytes and offsets."""
        delimited = self.data.copy()
        delimited[self.ends] = ord(" ")
        padded = Spans(delimited, self.starts, self.ends + 1, self.offsets)
        data, offsets = unpack_binaries(padded.strings(), np.uint8)
        return data.tobytes(), offsets


@dataclass(frozen=True)
class Texts:
    """A batch of newline-terminated texts in one byte array. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        texts = column.cast(pa.binary()).fill_null(b"")
        return cls(
            *unpack_binaries(pc.binary_join_element_wise(texts, b"", b"\n"), np.uint8)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """Return a copy with only ASCII letters lowercased, which preserves byte offsets."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def among(self, lookup_table: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(
            self.data.tobytes().translate(lookup_table.tobytes()), bool
        )

    def words(self, word_class: np.ndarray = NON_WHITESPACE) -> Spans:
        """Return maximal runs of ``word_class``, a :func:`byte_class` that must exclude newline."""
        boundaries = np.flatnonzero(np.diff(self.among(word_class), prepend=False))
        return self._spans(boundaries[::2], boundaries[1::2])

    def lines(self) -> Spans:
        """Split the texts on newlines. Every text has at least one line."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def code_points_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets relative to the start of each text."""
        text_starts = self.offsets[
            np.searchsorted(self.offsets, positions, "right") - 1
        ]
        continuations = np.flatnonzero(~self.among(STARTS_CODE_POINT))
        num_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - num_continuations

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def chunk_slices(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes. An oversized value gets its own slice."""
    return iter_batch_slices(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, max_bytes
    )


def iter_text_chunks(column: pa.Array) -> Iterator[Texts]:
    return (Texts.of(column[row_slice]) for row_slice in chunk_slices(column))


def map_texts(
    function: Callable[..., np.ndarray | pa.Array],
    text: Column,
    return_type: str,
    beside: Sequence[Column] = (),
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to :class:`Texts` chunks of ``text`` in an Arrow UDF.

    ``function`` must return one value per row. The columns in ``beside`` are passed to it as
    additional Arrow array arguments.
    """

    @F.arrow_udf(return_type)
    def map_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = [
            function(
                Texts.of(texts[row_slice]),
                *(column[row_slice] for column in extra_columns),
            )
            for row_slice in chunk_slices(texts, piece_bytes)
        ]
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results).combine_chunks()

    return map_batch(text.cast("string"), *beside)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(lambda texts: texts.words().counts(), text, "long")


def get_or_compute(cache: dict, keys: list, compute: Callable[[list], list]) -> list:
    """Return the values for distinct ``keys``, computing only those missing from ``cache``.

    Long keys are not cached. The cache is cleared when full; frequent keys quickly repopulate it.
    """
    missing = [key for key in keys if key not in cache]
    if missing:
        cache.update(zip(missing, compute(missing)))
    values = [cache[key] for key in keys]
    for key in missing:
        if len(key) > _MAX_CACHE_KEY_LENGTH:
            del cache[key]
    if len(cache) > _MEMO_ENTRIES:
        cache.clear()
    return values
