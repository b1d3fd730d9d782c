"""Vectorized word splitting, line splitting and rolling hashes over batches of UTF-8 text."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# A task processes about this many bytes at a time, or a single text if that is longer. The
# intermediate arrays use roughly 20x as much memory, outside the executor's heap.
CHUNK_BYTES = 1 << 19

_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHORT_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_classes(classify) -> bytes:
    """Build a lookup table of small integer classes by calling `classify` on each single byte."""
    return bytes(int(classify(bytes([value]))) for value in range(256))


NOT_SPACE = build_byte_classes(lambda byte: not byte.isspace())
NOT_LINE_FEED = build_byte_classes(lambda byte: byte != b"\n")
# All non-ASCII characters count as letters.
ALPHANUMERIC = build_byte_classes(lambda byte: byte.isalnum() or not byte.isascii())


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous buffer. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a batch from an Arrow string or binary array. Nulls become empty texts."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        offsets = _get_offsets(array)
        data = array.buffers()[2] or pa.py_buffer(b"")
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def classes(self, table: bytes) -> np.ndarray:
        """Look up the class of each byte in `table`."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def runs(self, table: bytes) -> "Spans":
        """Return the maximal runs of same-class bytes within each text, excluding class 0."""
        classes = np.pad(self.classes(table), 1)
        is_boundary = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        in_run = classes > 0
        starts = np.flatnonzero(is_boundary & in_run[1:])
        ends = np.flatnonzero(is_boundary & in_run[:-1])
        return Spans(self, starts, ends)

    def cut(self, split_mask: np.ndarray) -> "Spans":
        """Split the texts before each byte flagged in `split_mask`, preserving all bytes."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(self, boundaries[:-1], boundaries[1:])

    def code_points(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the code points between each pair of byte offsets."""
        continuations = self._continuation_bytes
        return (
            ends
            - starts
            - (continuations.searchsorted(ends) - continuations.searchsorted(starts))
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)


@dataclass(frozen=True)
class Spans:
    """Sorted, non-empty, non-overlapping byte ranges in a text batch: words, lines or pieces."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def firsts(self) -> np.ndarray:
        """Span offsets per text: text i contains spans `firsts[i]:firsts[i + 1]`."""
        return self.starts.searchsorted(self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of spans from each span to the end of its text, inclusive."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer values for each text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.firsts])

    def contents(self) -> pa.Array:
        """Return the bytes of each span as an Arrow array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return spans_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full span. Short spans are hashed in 8-byte blocks."""
        data = self.texts.data
        lengths = self.ends - self.starts
        blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(extend_rolling_hashes(lengths.astype(np.uint64), first_blocks))
        pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN_BYTES))
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            pending = pending[lengths[pending] > offset]
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] ^ blocks[self.starts[pending] + offset] & masks
            )
        for i in np.flatnonzero(lengths > _SHORT_SPAN_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(data[self.starts[i] : self.ends[i]])
        return hashes

    def windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Compute a rolling hash of `width` spans from each span, truncated at its text's end."""
        window_hashes = hashes.copy()
        for offset in range(1, width):
            extended = extend_rolling_hashes(window_hashes[:-offset], hashes[offset:])
            np.copyto(
                window_hashes[:-offset],
                extended,
                where=self.remaining[:-offset] > offset,
            )
        return mix64(window_hashes)

    def covered(
        self, window_starts: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the spans covered by any window. `window_starts` are span indices."""
        start_counts = np.bincount(window_starts, minlength=len(self) + 1)
        end_counts = np.bincount(window_starts + widths, minlength=len(self) + 1)
        return np.cumsum(start_counts - end_counts)[:-1] > 0


def extend_rolling_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each polynomial rolling hash by one value."""
    return hashes * _ROLLING_HASH_BASE + next_values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective avalanche mix of 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows, each holding about `CHUNK_BYTES` of text."""
    offsets = _get_offsets(texts.cast(pa.large_binary()))
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def _get_offsets(array: pa.LargeBinaryArray) -> np.ndarray:
    if len(array) == 0:
        return np.zeros(1, np.int64)
    return np.frombuffer(array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset)
