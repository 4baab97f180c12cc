"""Shingle sets, their MinHash bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit for each MinHash sample. Samples that two sets share cancel in the XOR
of their sketches, so its population count estimates how many samples differ. The estimate is most
precise when few samples differ, i.e. at the high similarities that matter for deduplication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightaudit.llm.words import (
    DictionaryEncodedWords,
    hash_strings,
    mix64,
    window_hashes,
)

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, MinHash LSH and odd sketch settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6, and a
    pair at 0.85 with probability 2e-9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_rows: int = 6
    samples: int = 512
    sketch_bits: int = 1024
    margin_deviations: float = 5.5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self.bands * self.band_rows > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit in the samples, and sketches in 64-bit words"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with at least one word but fewer than ``shingle_words`` forms a single shingle.
        """
        words = DictionaryEncodedWords.of(pc.ascii_lower(texts))
        hashes = hash_strings(words.distinct)[words.codes]
        return [
            _distinct(
                window_hashes(hashes[start:stop], min(self.shingle_words, stop - start))
            )
            for start, stop in pairwise(words.bounds.tolist())
        ]

    def minhashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, one row per shingle set."""
        multipliers = (
            mix64(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.full((len(sets), self.samples), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, sets):
            hashes = mix64(shingles).astype(np.uint32) | 1
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return mix64(np.arange(self.samples, dtype=np.uint64) << 32 | signatures)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        banded = minhashes[:, : self.bands * self.band_rows]
        return banded.reshape(-1, self.bands, self.band_rows).sum(axis=2).view(np.int64)

    def odd_sketches(self, minhashes: np.ndarray) -> np.ndarray:
        n_rows, n_bits = len(minhashes), self.sketch_bits
        bit_indices = (minhashes % n_bits).astype(np.int64) + n_bits * np.arange(
            n_rows
        )[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=n_rows * n_bits).astype(np.uint8)
            & 1
        )
        return np.packbits(parity).view(np.int64).reshape(n_rows, n_bits // 64)

    def estimate(self, hamming_distance: np.ndarray | float) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        decay = np.maximum(
            1 - 2 * np.asarray(hamming_distance) / self.sketch_bits, 1e-300
        )
        return np.maximum(1 + self.sketch_bits / (4 * self.samples) * np.log(decay), 0)

    def lowest_estimate(self) -> float:
        """Return the lower confidence bound on the estimate for a pair at the threshold."""
        n_bits = self.sketch_bits
        n_differing = self.samples * (1 - self.threshold)
        decay = math.exp(-4 * n_differing / n_bits)
        sampling_variance = 4 * n_differing * self.threshold * decay**2
        collision_variance = n_bits / 4 * (1 - decay**2) - 2 * n_differing * decay**2
        margin = self.margin_deviations * math.sqrt(
            sampling_variance + collision_variance
        )
        return float(self.estimate(n_bits / 2 * (1 - decay) + margin))

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether Jaccard similarity meets the decimal threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each row of ``sketches``."""
    return np.bitwise_count((sketches ^ sketch).view(np.uint64)).sum(
        axis=-1, dtype=np.int64
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
