"""Encode unit vectors as binary codes by iterative quantisation and split them into multi-index Hamming table keys.

Iterative quantisation rotates the centred vectors towards the vertices of a hypercube, which reduces quantisation error
and balances the variance across bits (Gong and Lazebnik, "Iterative quantization", 2011). The bits from several
randomly initialised rotations are concatenated into one code. Each table is keyed by a separate substring of it, so
codes that differ in fewer bits than there are tables are guaranteed to collide, and slightly more distant ones are
likely to (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
"""

from dataclasses import dataclass

import numpy as np

MAX_TABLES = 256
MAX_KEY_BITS = 31

_BITS_PER_ROTATION = 64
_MAX_ROTATIONS = 128
_ITERATIONS = 20
_CALIBRATION_PAIRS = 2_000


@dataclass(frozen=True)
class HammingTables:
    """Hash tables with ``key_bits``-bit keys. Each hyperplane in ``planes``, through ``centre``, yields one bit."""

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int

    @classmethod
    def learn(
        cls,
        sample: np.ndarray,
        key_bits: int,
        cosine: float,
        recall: float,
        seed: int = 0,
    ) -> "HammingTables":
        """Fit enough tables to reach the target ``recall`` for pairs with a similarity of exactly ``cosine``.

        More similar pairs collide more often. Recall is estimated by pairing the sample's unit vectors with synthetic
        neighbours. If ``MAX_TABLES`` tables are not enough, the keys are shortened until the target is reached.
        """
        rng = np.random.default_rng(seed)
        centre = _compute_clipped_mean(sample, cosine)
        axes = np.linalg.eigh((sample - centre).T @ (sample - centre))[1][
            :, -_BITS_PER_ROTATION:
        ]
        projected = (sample - centre) @ axes
        pairs = _generate_calibration_pairs(sample, cosine, rng) - centre

        planes, bit_matches = [], []
        while (
            not bit_matches
            or (recall_curve := _estimate_recall(np.hstack(bit_matches), key_bits))[-1]
            < recall
        ):
            if (
                len(planes) < _MAX_ROTATIONS
                and len(planes) * axes.shape[1] < MAX_TABLES * key_bits
            ):
                planes.append(axes @ learn_rotation(projected, rng))
                bit_matches.append(np.equal(*(pairs @ planes[-1] > 0)))
            else:
                key_bits -= 1
        num_tables = max(int(recall_curve.searchsorted(recall)), 1)
        return cls(centre, np.hstack(planes)[:, : num_tables * key_bits], key_bits)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return hash keys with one row per unit vector and one column per table.

        If the vectors' dimension differs from the training sample's, the planes are truncated or repeated to match.
        """
        if not self.key_bits:
            return np.zeros((len(vectors), 1), np.int32)
        axes = np.arange(vectors.shape[1]) % len(self.centre)
        bits = (
            vectors - self.centre[axes] * (len(axes) == len(self.centre))
        ) @ self.planes[axes] > 0
        return (
            bits.reshape(len(vectors), -1, self.key_bits)
            @ (1 << np.arange(self.key_bits))
        ).astype(np.int32)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit L2 norm in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def learn_rotation(
    centred: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Fit a rotation from a random start by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))[0]
    for _ in range(iterations):
        # Regularising towards the previous rotation keeps it random along axes where the sample has no variance.
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _compute_clipped_mean(sample: np.ndarray, cosine: float) -> np.ndarray:
    """Return the sample mean, clipped to stay at least the match distance away from the unit sphere.

    With a mean any closer to the sphere, two matching vectors could point in opposite directions after centring.
    """
    mean = sample.mean(axis=0)
    max_norm = max(1 - np.sqrt(2 - 2 * cosine), 0)
    return (
        mean if (norm := np.linalg.norm(mean)) <= max_norm else mean * max_norm / norm
    )


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Pair sampled vectors with copies rotated by the threshold angle, in directions along which the sample varies."""
    vectors, left, right = rng.choice(sample, (3, _CALIBRATION_PAIRS))
    directions = left - right + rng.normal(scale=1e-3, size=vectors.shape)
    directions -= vectors * (vectors * directions).sum(axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return np.stack([vectors, cosine * vectors + np.sqrt(1 - cosine**2) * directions])


def _estimate_recall(bit_matches: np.ndarray, key_bits: int) -> np.ndarray:
    """Return the fraction of pairs that collide using 0, 1, 2... tables. With zero-bit keys, every pair collides."""
    num_tables = min(bit_matches.shape[1] // key_bits, MAX_TABLES) if key_bits else 1
    collisions = (
        bit_matches[:, : num_tables * key_bits]
        .reshape(len(bit_matches), num_tables, key_bits)
        .all(axis=2)
    )
    return np.concatenate(
        [[0], np.logical_or.accumulate(collisions, axis=1).mean(axis=0)]
    )
