"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk embeds a window of words. Each step emits the current word, and a random bit that
depends on the step and the word decides whether to advance. Two walks misaligned by an edit tend
to realign, so a small edit distance becomes a small Hamming distance between their embeddings.
An LSH key samples a few steps of the embedding; similar windows often have the same key.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Keep windows short because the embedding's distortion is quadratic in the number of edits.
MAX_WINDOW_WIDTH = 32

_NUM_RANDOM_BITS = 32
_SAMPLED_STEPS = 4


@dataclass(frozen=True)
class RandomWalk:
    """A walk over `width` words: the hash bit used at each step, and the steps to sample."""

    width: int
    coins: tuple[int, ...]
    samples: tuple[int, ...]


def sample_walk(width: int, rng: np.random.Generator) -> RandomWalk:
    """Generate a random walk whose sampled steps are spaced to cover different words.

    A walk takes two steps per word on average.
    """
    num_steps = 7 * width // 4
    samples = (
        np.arange(_SAMPLED_STEPS) + rng.random(_SAMPLED_STEPS) * 0.75
    ) / _SAMPLED_STEPS
    bit_indices = np.resize(rng.permutation(_NUM_RANDOM_BITS), num_steps)
    return RandomWalk(
        width,
        tuple(bit_indices.tolist()),
        tuple((samples * num_steps).astype(int).tolist()),
    )


class SlidingWindows:
    """Sliding windows over a sequence of 64-bit word hashes, one starting at each word."""

    def __init__(self, hashes: np.ndarray):
        padded = np.concatenate([hashes, np.zeros(2 * MAX_WINDOW_WIDTH, np.uint64)])
        self._starts = np.arange(len(hashes))
        self._symbols = (padded >> 32).astype(np.uint32)
        self._places = np.arange(len(padded)).astype(np.uint8)
        # Use the low bits of each word hash as its random bits, expanding each to a byte mask.
        octets = [
            (padded[:-1] >> shift).astype(np.uint8)
            for shift in range(0, _NUM_RANDOM_BITS, 8)
        ]
        self._moves = [-(octet >> bit & 1) for octet in octets for bit in range(8)]

    def _advance(self, bit_indices: tuple[int, ...]) -> np.ndarray:
        """Return how far the given steps advance a walk from each word.

        Steps are applied in reverse: a word inherits the next word's destination if its random bit
        is set. This reads only adjacent bytes, so it vectorizes across all windows.
        """
        destination = self._places.copy()
        xor_diff = np.empty_like(self._moves[0])
        current_dest = destination[:-1]
        next_dest = destination[1:]
        for bit_index in reversed(bit_indices):
            np.bitwise_xor(current_dest, next_dest, out=xor_diff)
            xor_diff &= self._moves[bit_index]
            current_dest ^= xor_diff
        return destination - self._places

    def keys(self, walk: RandomWalk) -> np.ndarray:
        """Return a 32-bit LSH key for each window. Steps past the window's end emit padding."""
        keys = np.zeros(len(self._starts), np.uint32)
        offsets = np.zeros(len(self._starts), np.uint8)
        positions = self._starts
        for prev_step, step in pairwise((0, *walk.samples)):
            offsets += self._advance(walk.coins[prev_step:step]).take(positions)
            positions = self._starts + offsets
            symbols = self._symbols.take(positions)
            keys += symbols * (offsets < walk.width) if step >= walk.width else symbols
            keys *= np.uint32(0x9E3779B1)
        return keys
