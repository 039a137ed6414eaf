"""Vectorized word tokenization for batches of texts."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from tillscope.llm.arrays import lengths_to_offsets, lengths_to_row_indices, mix64

# Character class bit flags. Each ideograph is its own token, as those scripts use no spaces.
LOWER, UPPER, DIGIT, IDEOGRAPH, SPACE, NEWLINE, PUNCTUATION, SYMBOL = (
    1 << i for i in range(8)
)
_ALPHANUMERIC = LOWER | UPPER | DIGIT
_HASH_BASE = 0xD6E8FEB86659FD93


def _classify_char(character: str) -> int:
    if "\u3040" <= character <= "\u9fff" and character.isalpha():
        return IDEOGRAPH
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return UPPER if character.isupper() else LOWER
    if character.isdigit():
        return DIGIT
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    return PUNCTUATION if character in ".,;:?'\"()-" else SYMBOL


# Code points outside the BMP are clipped to the last entry, so they are classified as symbols.
_BMP_CHARS = [chr(code_point) for code_point in range(2**16)]
_CHAR_CLASSES = np.array(
    [_classify_char(character) for character in _BMP_CHARS], np.uint8
)
_LOWERCASE_CODE_POINTS = np.array(
    [ord(character.lower()[0]) for character in _BMP_CHARS], np.uint16
)


class TokenizedTexts:
    """Alphanumeric tokens of a batch of texts, concatenated with newline separators.

    Offsets are in code points. `origins` holds each text's start offset and `firsts` the index of
    its first token; both have one extra trailing entry. `starts`, `stops`, `text` and `hashes` have
    one entry per token. Hashes are case-insensitive and independent of the rest of the batch.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(["", *texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.kinds = _CHAR_CLASSES.take(code_points, mode="clip")
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1

        is_alnum = (self.kinds & _ALPHANUMERIC) != 0
        is_ideograph = self.kinds == IDEOGRAPH
        self.starts = (
            np.flatnonzero((is_alnum[1:] > is_alnum[:-1]) | is_ideograph[1:]) + 1
        )
        self.stops = (
            np.flatnonzero((is_alnum[:-1] > is_alnum[1:]) | is_ideograph[:-1]) + 1
        )
        self.firsts = np.searchsorted(self.starts, self.origins)
        self.text = lengths_to_row_indices(np.diff(self.firsts))

        self._powers = np.cumprod(
            np.broadcast_to(np.uint64(_HASH_BASE), len(code_points))
        )
        self._lowered = _LOWERCASE_CODE_POINTS.take(code_points, mode="clip")
        self._sums = self._powers * self._lowered
        np.cumsum(self._sums, out=self._sums)
        self.hashes = self._hash(self.starts, self.stops)

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute polynomial span hashes from prefix sums, scaled to be position-independent."""
        size = len(self._powers)
        end_aligned = (self._sums[stops - 1] - self._sums[starts - 1]) * self._powers[
            size - starts
        ]
        return mix64(
            end_aligned * np.uint64(pow(_HASH_BASE, -size, 2**64)) + np.uint64(1)
        )

    def gaps(self) -> np.ndarray:
        """Hash the separator after each token, up to the next token or the end of its text."""
        next_starts = np.append(self.starts, len(self.kinds))[1:]
        return self._hash(
            self.stops, np.minimum(next_starts, self.origins[self.text + 1] - 1)
        )

    def stems(self, selection: np.ndarray) -> np.ndarray:
        """Hash the selected tokens, ignoring a trailing "s"."""
        stops = self.stops[selection]
        return self._hash(
            self.starts[selection], stops - (self._lowered[stops - 1] == ord("s"))
        )

    def shapes(self) -> np.ndarray:
        """Return each token's character class mask, with its first character's in the high 4 bits."""
        if not len(self):
            return np.zeros(0, np.uint8)
        class_masks = np.bitwise_or.reduceat(self.kinds, self.starts) & (
            _ALPHANUMERIC | IDEOGRAPH
        )
        return self.kinds[self.starts] << 4 | class_masks

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous token's value for each token, or 0 at the start of a text."""
        shifted = np.roll(values, 1)
        shifted[self.firsts[self.firsts < len(self)]] = 0
        return shifted

    def following(self, values: np.ndarray) -> np.ndarray:
        """Return the next token's value for each token, or 0 at the end of a text."""
        shifted = np.roll(values, -1)
        shifted[self.firsts[self.firsts > 0] - 1] = 0
        return shifted
