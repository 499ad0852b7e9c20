"""NumPy views over a batch of texts: raw bytes, word spans, and 64-bit fingerprints of both."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Words are delimited by ASCII whitespace. The lookup table is the per-byte equivalent of the regex.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Per-row overhead on top of the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 64

# Bytes to gather per chunk. Limits memory use, since each byte needs a temporary 8-byte index.
_GATHERED_BYTES = 2**22


class WordSpans(NamedTuple):
    """Byte ranges of words. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Texts in a contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        array = whole(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def where(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that map to 1 in a 256-entry lookup table."""
        return np.frombuffer(bytearray(self.data).translate(lookup_table), bool)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        offsets = lengths_to_offsets(ends - starts)
        cuts = np.searchsorted(
            offsets, range(_GATHERED_BYTES, offsets[-1], _GATHERED_BYTES)
        )
        index_chunks = map(
            ranges, np.split(starts, cuts), np.split(ends - starts, cuts)
        )
        return Texts(
            np.concatenate([self.data[indices] for indices in index_chunks]), offsets
        )

    def words(self) -> WordSpans:
        return self.runs(self.where(_IS_WORD_BYTE))

    def runs(self, mask: np.ndarray, cuts: np.ndarray | None = None) -> WordSpans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries and at ``cuts``."""
        is_boundary = np.ones(len(mask) + 1, bool)
        is_boundary[1:-1] = mask[1:] != mask[:-1]
        is_boundary[self.offsets if cuts is None else np.append(self.offsets, cuts)] = (
            True
        )
        starts = np.flatnonzero(is_boundary[:-1] & mask)
        return WordSpans(
            starts,
            np.flatnonzero(is_boundary[1:] & mask) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def fingerprints(self, words: WordSpans) -> np.ndarray:
        """Fingerprint each word by hashing all of its bytes, eight at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = words.ends - words.starts
        hashes = mix(
            u64_view[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tails = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tails)
        pos = 8 * ranges(np.ones_like(n_tails), n_tails)
        tails = (
            u64_view[words.starts[word_idx] + pos]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - pos, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix(mix(tails) + pos.astype(np.uint64)), lengths_to_offsets(n_tails)[:-1]
        )
        return mix(hashes)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def pieces(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch evenly into row slices of about ``target_bytes``. Individual texts are never split."""
    offsets = Texts.of(texts).offsets + _ROW_BYTES * np.arange(len(texts) + 1)
    n_slices = max(round(offsets[-1] / target_bytes), 1)
    cuts = np.flatnonzero(
        run_starts(offsets[:-1] * n_slices // max(offsets[-1], 1))
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(texts)])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(_MIX_1)
    values ^= values >> np.uint64(27)
    values *= np.uint64(_MIX_2)
    values ^= values >> np.uint64(31)
    return values


def ngram_fingerprints(symbols: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint every n-gram of ``length`` symbols, using a polynomial hash built by doubling."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, width = symbols, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(_GOLDEN, width, 2**64)) + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + symbols[width:]
            width += 1
    return mix(hashes)


def window_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of each window of ``length`` symbols that fits within one text."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return ranges(offsets[:-1], counts), group_indices(counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of consecutive values. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range."""
    starts, ends = np.sort(starts), np.sort(ends)
    # With both arrays sorted, gaps can only occur between an end and the next start.
    boundaries = np.column_stack(
        [starts, np.minimum(ends, np.append(starts, size)[1:])]
    ).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def join_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two key arrays and return the left and right indices of every match."""
    first_match = np.searchsorted(sorted_keys, keys)
    counts = np.searchsorted(sorted_keys, keys, "right") - first_match
    return group_indices(counts), ranges(first_match, counts)
