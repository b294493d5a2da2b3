"""Binary quantization of vectors, and an index for Hamming radius search."""

from dataclasses import dataclass

import numpy as np

SUBSTRING_BITS = 16

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class Quantizer:
    """Encodes each vector as the signs of its rotated components, packed into 16-bit substrings."""

    mean: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, substrings: int, seed: int) -> "Quantizer":
        """Fit a rotation of the principal components of ``sample`` to minimize quantization error.

        Uses iterative quantization (Gong and Lazebnik). There may be more bits than dimensions.
        """
        num_bits = substrings * SUBSTRING_BITS
        mean = sample.mean(axis=0)
        centred = sample - mean
        centred /= (
            np.abs(centred).max(axis=1, keepdims=True).clip(min=np.finfo(float).tiny)
        )
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -num_bits:]
        projected = centred @ components
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(components.shape[1], num_bits))
        )
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
        return cls(mean, components @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Centre and encode stored vectors."""
        return self.query_codes(vectors - self.mean)

    def query_codes(self, queries: np.ndarray) -> np.ndarray:
        """Encode query vectors. They are not centred, since that would change the ranking."""
        return np.packbits(queries @ self.rotation > 0, axis=1).view("<u2")


class MultiIndex:
    """Hamming search index with one hash table per code substring.

    If two codes of m substrings differ in at most m * a + b bits, then by the pigeonhole principle
    one of the first b + 1 substrings differs in at most a bits, or one of the others in fewer
    (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing").
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._rows = [np.argsort(keys, kind="stable") for keys in codes.T]
        self._sizes = [
            np.bincount(keys, minlength=1 << SUBSTRING_BITS) for keys in codes.T
        ]
        self._ends = [np.cumsum(sizes) for sizes in self._sizes]
        self._filled = [np.flatnonzero(sizes) for sizes in self._sizes]
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self._flips_below = [
            np.flatnonzero(popcounts < bits) for bits in range(SUBSTRING_BITS + 2)
        ]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance ``radius`` of ``code``."""
        substring_radius, remainder = divmod(
            min(radius, len(code) * SUBSTRING_BITS), len(code)
        )
        is_candidate = np.zeros(len(self._codes), bool)
        for table_idx, key in enumerate(code):
            buckets = self._buckets_near(
                table_idx, key, substring_radius + (table_idx <= remainder)
            )
            is_candidate[self._look_up(table_idx, buckets)] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distance(self._codes.take(candidates, axis=0), code) <= radius
        ]

    def _buckets_near(self, table_idx: int, key: np.uint16, bits: int) -> np.ndarray:
        """Return the buckets whose keys differ from ``key`` in fewer than ``bits`` bits.

        If such keys outnumber the non-empty buckets, only non-empty buckets are scanned.
        """
        flip_masks = self._flips_below[bits]
        non_empty = self._filled[table_idx]
        if len(flip_masks) <= len(non_empty):
            return key ^ flip_masks
        return non_empty.compress(np.bitwise_count(non_empty ^ key) < bits)

    def _look_up(self, table_idx: int, keys: np.ndarray) -> np.ndarray:
        sizes = self._sizes[table_idx][keys]
        offsets = np.repeat(self._ends[table_idx][keys] - np.cumsum(sizes), sizes)
        return self._rows[table_idx][offsets + np.arange(len(offsets))]


def hamming_distance(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each of ``codes`` to ``code``."""
    return sum(
        np.bitwise_count(keys ^ key).astype(np.int32)
        for keys, key in zip(codes.T, code)
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
