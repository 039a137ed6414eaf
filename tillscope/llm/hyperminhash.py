"""HyperMinHash sketches of sets (Yu and Weber, 2017).

Hashes are partitioned into buckets, and each bucket stores its minimum in a 16-bit register: the
number of leading zeros and the ten bits after the leading one. The probability that two sets match
in a bucket is roughly their Jaccard similarity, plus a small chance that different hashes collide
in the same register value.
"""

from collections.abc import Sequence

import numpy as np

from tillscope.llm.arrays import mix64

BUCKET_BITS = 8
NUM_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# Empty buckets are densified so that LSH banding works on small sets. `own` flags the buckets that
# were filled before densification.
SKETCH_DTYPE = np.dtype(
    [
        ("registers", "<u2", NUM_BUCKETS),
        ("own", "u1", NUM_BUCKETS // 8),
        ("size", "<i8"),
    ]
)

_FRACTION_BITS = 53
_BUCKET_STARTS = np.arange(NUM_BUCKETS, dtype=np.uint64) << 64 - BUCKET_BITS
_PROBE_HASHES = mix64(np.arange(NUM_BUCKETS * NUM_BUCKETS, dtype=np.uint64)).reshape(
    NUM_BUCKETS, NUM_BUCKETS
)
_PROBE_ORDER = np.argsort(_PROBE_HASHES, axis=0).astype(np.uint8)


def _encode_registers(hashes: np.ndarray) -> np.ndarray:
    """Encode the bits after the bucket prefix as a small float. 0 is reserved for empty buckets."""
    fraction, exponent = np.frexp(hashes << BUCKET_BITS >> 64 - _FRACTION_BITS | 1)
    leading_zeros = _FRACTION_BITS - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (leading_zeros + 1 << MANTISSA_BITS | mantissa).astype(np.uint16)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket by probing the others in a random order shared by all sets."""
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in _PROBE_ORDER:
        if not len(rows):
            break
        dense[rows, buckets] = probed_values = registers[rows, probe_buckets[buckets]]
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return dense


def build_sketches(hash_sets: Sequence[np.ndarray]) -> list[bytes]:
    """Build a packed `SKETCH_DTYPE` record per set of distinct 64-bit hashes, sorted ascending."""
    min_hashes = np.tile(~_BUCKET_STARTS, (len(hash_sets), 1))
    for row, hashes in zip(min_hashes, hash_sets):
        if len(hashes):
            row[:] = hashes.take(hashes.searchsorted(_BUCKET_STARTS), mode="clip")
    is_filled = min_hashes >> 64 - BUCKET_BITS == np.arange(NUM_BUCKETS)
    sketches = np.empty(len(hash_sets), SKETCH_DTYPE)
    sketches["registers"] = _densify(_encode_registers(min_hashes) * is_filled)
    sketches["own"], sketches["size"] = np.packbits(is_filled, axis=1), [
        len(row) for row in hash_sets
    ]
    return [row.tobytes() for row in sketches]


class Sketches:
    """Sketches of non-empty sets, unpacked for comparison."""

    def __init__(self, packed: Sequence[bytes]):
        sketches = np.frombuffer(b"".join(packed), SKETCH_DTYPE)
        self.sizes = sketches["size"]
        self._own = np.ascontiguousarray(sketches["own"]).view(np.uint64)
        self._registers = sketches["registers"] * np.unpackbits(sketches["own"], axis=1)
        survival_probs = (1 - 0.5 ** np.arange(32) / NUM_BUCKETS) ** self.sizes[:, None]
        self._leading_zero_chances = np.diff(survival_probs, axis=1)

    def estimate(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-corrected Jaccard estimates and the number of buckets used for each."""
        registers = np.maximum(self._registers[query], 1)
        num_matches = (self._registers[candidates] == registers).sum(
            axis=1, dtype=np.int16
        )
        num_filled = np.bitwise_count(self._own[candidates] | self._own[query]).sum(
            axis=1
        )
        same_zeros_prob = (
            self._leading_zero_chances[candidates] @ self._leading_zero_chances[query]
        )
        return (
            num_matches - NUM_BUCKETS * same_zeros_prob / 2**MANTISSA_BITS
        ) / num_filled, num_filled

    def may_reach(
        self, query: int, candidates: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Flag candidates whose estimate is above `similarity` or within five standard errors of it.

        The filled buckets sample the union without replacement, so small sets have little error.
        """
        estimates, num_filled = self.estimate(query, candidates)
        union_size = (self.sizes[query] + self.sizes[candidates]) / (1 + similarity)
        variance = (
            similarity
            * (1 - similarity)
            * np.maximum(1 / num_filled - 1 / union_size, 0)
        )
        return estimates >= similarity - 5 * np.sqrt(variance) - 0.5 / num_filled
