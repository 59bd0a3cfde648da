"""Binary quantization of unit vectors for unbiased inner product estimates with error bounds.

Following Gao and Long's RaBitQ (SIGMOD 2024), each vector is randomly rotated and only its signs are stored.
Rotating the signs back and scaling them by a stored factor yields the vector plus an orthogonal error with a known
norm and a uniformly random direction. Each vector is encoded under two independent rotations, so the first code of
one vector and the second code of another have independent errors, and neither full vector is needed.
"""

import math

import numpy as np

BITS_PER_CODE = 128


class BinaryQuantizer:
    """Quantizes vectors of a fixed dimension using two independent random rotations."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self._dimensions = dimensions
        shape = 2, max(dimensions, BITS_PER_CODE), dimensions
        self._rotations = np.linalg.qr(
            np.random.default_rng([seed, dimensions]).standard_normal(shape)
        ).Q

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each vector as a row of packed bits and a row of two correction factors and two error norms."""
        rotated = unit_vectors @ self._rotations.transpose(0, 2, 1)
        scales = 1 / np.abs(rotated).sum(axis=2)
        decoded = np.where(rotated > 0, 1.0, -1.0) @ self._rotations * scales[..., None]
        error_norms = np.linalg.norm(decoded - unit_vectors, axis=2)
        return np.packbits(np.hstack(rotated > 0), axis=1), np.vstack(
            [scales, error_norms]
        ).T.astype(np.float32)

    def decode(
        self, bits: np.ndarray, factors: np.ndarray, code_index: int
    ) -> np.ndarray:
        """Return unbiased vector estimates from unpacked bits, using the first (0) or second (1) code."""
        rotation = self._rotations[code_index].astype(np.float32)
        signs = (
            bits[:, code_index * len(rotation) : (code_index + 1) * len(rotation)]
            * np.float32(2)
            - 1
        )
        return signs @ rotation * factors[:, [code_index]]

    def shortfall(
        self,
        left_factors: np.ndarray,
        right_factors: np.ndarray,
        cosine: float,
        risk: float,
    ) -> np.ndarray:
        """Return a bound on each pair's underestimation error, assuming its similarity is at least `cosine`.

        The bound is exceeded with probability at most `risk`.
        """
        sine = math.sqrt(1 - cosine**2)
        left_errors = left_factors[:, [2]]
        right_errors = right_factors[:, 3]
        variance = (
            (right_errors * sine) ** 2 + (left_errors * (sine + right_errors)) ** 2
        ) / max(self._dimensions - 1, 1)
        rounding_tolerance = 1e-4
        return np.sqrt(-2 * math.log(risk) * variance) + rounding_tolerance


def bands_needed(cosine: float, band_bits: int, risk: float) -> int:
    """Return the number of LSH bands needed to keep the false negative rate at `cosine` within `risk`."""
    total_bits = 2 * BITS_PER_CODE
    flip_prob = math.acos(cosine) / math.pi
    hamming_pmf = np.array(
        [
            math.comb(total_bits, n)
            * flip_prob**n
            * (1 - flip_prob) ** (total_bits - n)
            for n in range(total_bits + 1)
        ]
    )
    band_mismatch_prob = 1 - (1 - np.arange(total_bits + 1) / total_bits) ** band_bits
    num_bands = 1
    while hamming_pmf @ band_mismatch_prob**num_bands > risk:
        num_bands += 1
    return num_bands
