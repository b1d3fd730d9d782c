"""Cache tokenization results to avoid re-encoding every occurrence of a word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pledgemill.llm.texts import Spans, Texts

# Each worker's cache uses a fixed 34 MB, regardless of input size.
CACHE_SLOTS = 600_000
MAX_PIECE_BYTES = 32
MAX_RESULT_BYTES = 24


class PieceCache:
    """A fixed-size, direct-mapped cache for an expensive bytes-to-bytes function.

    Each piece hashes to one slot and evicts the previous entry. Slots store the full key, so hash
    collisions cannot cause false hits. Pieces or results too long for a slot are not cached.
    """

    def __init__(self, compute: Callable[[bytes], bytes], slots: int = CACHE_SLOTS):
        self._compute = compute
        self._pieces = np.zeros((slots, MAX_PIECE_BYTES), np.uint8)
        self._results = np.zeros((slots, MAX_RESULT_BYTES), np.uint8)

    def apply(self, pieces: Spans) -> Texts:
        """Return the result for each piece in input order, computing only the cache misses."""
        dict_encoded = pieces.contents().dictionary_encode()
        distinct_pieces = Texts.of(dict_encoded.dictionary)
        keys, key_fits = _to_padded_rows(distinct_pieces, MAX_PIECE_BYTES)
        piece_spans = Spans(
            distinct_pieces, distinct_pieces.offsets[:-1], distinct_pieces.offsets[1:]
        )
        slots = (piece_spans.hashes() % np.uint64(len(self._pieces))).astype(np.intp)
        is_hit = key_fits & (self._pieces[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached = _from_padded_rows(self._results[slots[hits]])

        uncached_pieces = dict_encoded.dictionary.take(misses).to_numpy(
            zero_copy_only=False
        )
        computed = pa.array([*map(self._compute, uncached_pieces)], pa.large_binary())
        results, result_fits = _to_padded_rows(Texts.of(computed), MAX_RESULT_BYTES)
        cacheable = np.flatnonzero(key_fits[misses] & result_fits)
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._pieces[target_slots] = keys[misses[cacheable[first_indices]]]
        self._results[target_slots] = results[cacheable[first_indices]]

        result_indices = np.empty(len(distinct_pieces), np.int64)
        result_indices[np.append(hits, misses)] = np.arange(len(distinct_pieces))
        return Texts.of(
            pa.concat_arrays([cached, computed])
            .take(result_indices)
            .take(dict_encoded.indices)
        )


def _to_padded_rows(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded rows ending in a length byte, and a mask of the texts that fit in full."""
    lengths = np.diff(texts.offsets)
    data = np.frombuffer(texts.data + bytes(width), np.uint8)
    rows = sliding_window_view(data, width)[texts.offsets[:-1]]
    rows *= np.arange(width) < lengths[:, None]
    rows[:, -1] = np.minimum(lengths, width)
    return rows, lengths < width


def _from_padded_rows(rows: np.ndarray) -> pa.Array:
    lengths = rows[:, -1]
    data = rows[np.arange(rows.shape[1]) < lengths[:, None]]
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
