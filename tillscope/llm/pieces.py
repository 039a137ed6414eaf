"""Encode text as SentencePiece ids with unigram Viterbi segmentation, and decode it back.

Each text is split into the pieces with the highest total log score. Out-of-vocabulary characters
fall back to their UTF-8 bytes. No normalisation is applied, so decoding restores the text exactly.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillscope.llm.arrays import lengths_to_offsets, concat_ranges
from tillscope.llm.batches import to_utf8_bytes, add_arrow_columns
from tillscope.llm.trie import DoubleArrayTrie

# SentencePiece's whitespace marker, the decoded text of an unknown id, and the penalty for an
# unknown character relative to the lowest-scoring piece.
WHITESPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class Vocabulary:
    """A vocabulary of pieces and their log scores, ordered by token id.

    `byte_ids` holds the ids of the 256 byte-fallback tokens. `special_tokens` maps decode-only ids,
    such as BOS and EOS, to their text.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        special_tokens: Mapping[int, str],
    ):
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary must have a piece for every byte")
        reserved = {
            token_id: text.encode() for token_id, text in special_tokens.items()
        }
        reserved |= {token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)}
        piece_bytes = [
            piece.replace(WHITESPACE_MARKER, " ").encode() for piece in pieces
        ]
        normal_pieces = {
            text: token_id
            for token_id, text in enumerate(piece_bytes)
            if token_id not in reserved
        }
        surfaces = [
            reserved.get(token_id, text) for token_id, text in enumerate(piece_bytes)
        ]

        self.byte_ids = np.array(byte_ids, np.int32)
        self.scores = np.array(scores, np.float32).astype(np.float64)
        unknown_score = (
            self.scores[list(normal_pieces.values())].min(initial=0) - UNKNOWN_PENALTY
        )
        is_continuation_byte = np.arange(256) >> 6 == 0b10
        self.scores[self.byte_ids] = np.where(is_continuation_byte, 0, unknown_score)

        self._trie = DoubleArrayTrie(normal_pieces)
        self._lengths = np.array([len(surface) for surface in surfaces])
        self._surfaces = pa.array([*surfaces, UNKNOWN_TEXT.encode()], pa.large_binary())
        self._never_joined = np.ones(2**16, bool)
        self._never_joined[
            [a << 8 | b for text in normal_pieces for a, b in pairwise(text)]
        ] = False

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset at which each text's ids start.

        A byte pair that occurs in no piece is always a token boundary. Texts are split at these
        boundaries, mostly into words, and each distinct segment is encoded once.
        """
        texts = [b" " + text if text else b"" for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        if not len(data):
            return np.zeros(0, np.int32), text_offsets
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = _to_binary_array(data, boundaries).dictionary_encode()
        ids, offsets = self._viterbi(*_data_and_offsets(segments.dictionary))
        segment_ids = segments.indices.to_numpy()
        token_counts = np.diff(offsets)[segment_ids]
        first_segments = np.searchsorted(boundaries, text_offsets)
        return (
            ids.take(concat_ranges(offsets[segment_ids], token_counts)),
            lengths_to_offsets(token_counts)[first_segments],
        )

    def _viterbi(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each segment's highest-scoring path, byte by byte and vectorised across segments."""
        sizes = np.diff(offsets)
        positions = concat_ranges(np.zeros_like(sizes), sizes).astype(
            np.min_scalar_type(sizes.max())
        )
        remaining_bytes = np.repeat(sizes.astype(positions.dtype), sizes) - positions
        (single_byte_starts, single_byte_ids), *multibyte_matches = self._trie.matches(
            data, remaining_bytes
        )
        per_byte_ids = self.byte_ids.take(data)
        per_byte_ids[single_byte_starts] = single_byte_ids
        starts, ids = map(
            np.concatenate,
            zip((np.arange(len(data)), per_byte_ids), *multibyte_matches),
        )

        relative_starts = positions.take(starts)
        order = np.argsort(relative_starts, kind="stable")
        starts, ids = starts.take(order), ids.take(order)
        stops = starts + self._lengths.take(ids)
        scores = self.scores.take(ids)
        best_scores = np.full(len(data) + 1, -np.inf)
        best_ids = np.zeros(len(data) + 1, np.int32)
        for low, high in pairwise(lengths_to_offsets(np.bincount(relative_starts))):
            path_scores = scores[low:high] + (
                best_scores.take(starts[low:high]) if low else 0
            )
            improved = (path_scores > best_scores.take(stops[low:high])).nonzero()[0]
            improved_stops = stops[low:high].take(improved)
            best_scores[improved_stops], best_ids[improved_stops] = path_scores.take(
                improved
            ), ids[low:high].take(improved)

        is_piece_end = np.zeros(len(data) + 1, bool)
        is_piece_end[offsets] = True
        stops = offsets[1:]
        while len(stops):
            stops = stops - self._lengths.take(best_ids.take(stops))
            stops = stops[~is_piece_end.take(stops)]
            is_piece_end[stops] = True
        path = np.flatnonzero(is_piece_end)
        return best_ids.take(path[1:]), np.searchsorted(path, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each row of token ids, removing the leading space that `encode` adds."""
        unknown_id = len(self._lengths)
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, starts = _data_and_offsets(surfaces)
        return [
            data[a:b].tobytes().removeprefix(b" ") for a, b in pairwise(starts[offsets])
        ]


@lru_cache(maxsize=4)
def load_vocabulary(model_file: str) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model with byte fallback.

    Unigram scores are used as is. A BPE model stores integer merge ranks instead and lists its
    pieces by descending frequency, so their log probabilities are estimated with Zipf's law.
    The resulting ids are valid for that model, but may differ from those its merges would produce.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    ids = list(range(model.get_piece_size()))
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, np.round(scores)):
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    special_tokens = {i: "" for i in ids if model.is_control(i) or model.is_unused(i)}
    special_tokens[model.unk_id()] = UNKNOWN_TEXT
    return Vocabulary(
        model.id_to_piece(ids),
        scores,
        [i for i in ids if model.is_byte(i)],
        special_tokens,
    )


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode each full `text`, adding `token_ids`, `n_tokens`, `n_byte_tokens` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text. A null or empty text has no
    tokens. Rows are processed independently. `keep` lists the columns to pass through (default:
    all). Added columns replace any of the same name.
    """
    is_byte = np.isin(np.arange(len(vocabulary.scores)), vocabulary.byte_ids)

    def encode_batch(column: pa.Array) -> tuple:
        texts = to_utf8_bytes(column)
        ids, offsets = vocabulary.encode(texts)
        byte_token_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_byte.take(ids)), offsets)
        )
        round_trip_ok = [a == b for a, b in zip(texts, vocabulary.decode(ids, offsets))]
        token_ids = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        return token_ids, np.diff(offsets), byte_token_counts, round_trip_ok

    added_schema = (
        "token_ids array<int>, n_tokens long, n_byte_tokens long, round_trip boolean"
    )
    return add_arrow_columns(documents, ["text"], encode_batch, added_schema, keep)


def decode_tokens(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode each row's `token_ids` into `text`, replacing that column if it exists.

    A null list decodes to an empty string. Control ids are skipped, null or unknown ids decode to
    " ⁇ ", and invalid UTF-8 bytes decode to U+FFFD.
    """

    def decode_batch(token_ids: pa.Array) -> tuple:
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        texts = vocabulary.decode(token_ids.flatten().fill_null(-1).to_numpy(), offsets)
        return ([text.decode(errors="replace") for text in texts],)

    return add_arrow_columns(encoded, ["token_ids"], decode_batch, "text string", keep)
