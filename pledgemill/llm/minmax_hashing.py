"""Shingle sets and their min-max hash signatures.

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates
per hash evaluation, with slightly lower variance than two permutations (Ji et al., 2013).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from pledgemill.llm.texts import NOT_SPACE, Texts, extend_rolling_hashes, mix64

SKETCH_SCHEMA = "digest binary, n_shingles bigint, buckets array<bigint>"

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near duplicates.

    Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent`. They are candidates if they agree on any of `bands` bands, each made of the
    minima and maxima of `permutations_per_band` permutations. With the defaults, 1 in 100,000
    pairs at exactly 0.8 is missed, and 1 in 200 pairs at 0.3 becomes a candidate.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    permutations_per_band: int = 4
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.permutations_per_band) < 1:
            raise ValueError(
                "Shingles, bands and permutations each need a size of at least 1."
            )
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"The similarity must lie above 0 and up to 100, not {self.percent}."
            )

    def shingle_sets(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        words = texts.lower().runs(NOT_SPACE)
        hashes = words.windows(words.hashes(), self.shingle_words)
        for start, end in pairwise(words.firsts.tolist()):
            shingles = np.sort(
                hashes[start:end][: max(end - start - self.shingle_words + 1, 1)]
            )
            is_first_occurrence = np.ones(len(shingles), bool)
            is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
            yield shingles[is_first_occurrence]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum and maximum of a non-empty shingle set under each permutation."""
        hashes, extrema = shingles.astype(np.uint32), []
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            extrema += [permuted.min(axis=0), permuted.max(axis=0)]
        return (
            np.sort(extrema, axis=0)[[0, -1]] if len(extrema) > 2 else np.array(extrema)
        )

    def sketch(self, texts: Texts) -> dict:
        """Return the 128-bit digest, size and per-band LSH buckets of each text's shingle set."""
        digests, sizes = [], []
        signatures = np.zeros((len(texts), 2, len(self._multipliers)), np.uint32)
        for row, shingles in enumerate(self.shingle_sets(texts)):
            digests.append(xxhash.xxh3_128_digest(shingles))
            sizes.append(len(shingles))
            if len(shingles):
                signatures[row] = self.signature(shingles)
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), (len(texts), 1))
        banded = signatures.reshape(
            len(texts), 2 * self.permutations_per_band, self.bands
        )
        for values in banded.transpose(1, 0, 2):
            buckets = mix64(extend_rolling_hashes(buckets, values))
        return {
            "digest": pa.array(digests, pa.binary()),
            "n_shingles": pa.array(sizes, pa.int64()),
            "buckets": _to_int64_list_array(buckets),
        }

    def spell_out(self, texts: Texts) -> dict:
        """Return each text's full shingle set, used to verify candidate pairs."""
        return {"shingles": _to_int64_list_array(self.shingle_sets(texts))}

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random multipliers, made odd so that each defines a permutation of the 32-bit values."""
        n_permutations = self.bands * self.permutations_per_band
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=n_permutations, dtype=np.uint32
            )
            | 1
        )


def _to_int64_list_array(rows) -> pa.Array:
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
