import os
import random
import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tests.llm.support import random_prose
from tests.support import make_df, collect_rows
from tillscope.llm import jobs
from tillscope.llm.pieces import (
    Vocabulary,
    decode_tokens,
    encode_texts,
    load_vocabulary,
)
from tillscope.llm.trie import DoubleArrayTrie

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]
SCORES = {
    "▁": -2.5,
    "a": -3.25,
    "b": -3,
    "ab": -4,
    "ba": -7.5,
    "▁a": -4.5,
    "bab": -5,
    "é": -6,
}
TINY_VOCABULARY = Vocabulary(
    [*BYTE_PIECES, *SCORES], [0] * 256 + [*SCORES.values()], range(256), {}
)


def test_trie_finds_all_keys_at_all_positions():
    rng = random.Random(5)
    alphabet = b"ab\0\xff"
    keys = {bytes(rng.choices(alphabet, k=rng.randint(1, 5))): i for i in range(150)}
    data = bytes(rng.choices(alphabet + b"c", k=400))
    matches = DoubleArrayTrie(keys).matches(
        np.frombuffer(data, np.uint8), np.arange(400, 0, -1)
    )
    assert {pair for starts, key_ids in matches for pair in zip(starts, key_ids)} == {
        (i, key_id)
        for key, key_id in keys.items()
        for i in range(400)
        if data.startswith(key, i)
    }


@given(st.text("ab ", min_size=1, max_size=9))
@settings(deadline=None, database=None)
def test_encode_selects_highest_scoring_segmentation(text):
    def score_segmentations(suffix):
        prefixes = [piece for piece in SCORES if suffix.startswith(piece)]
        return [
            SCORES[p] + score
            for p in prefixes
            for score in score_segmentations(suffix[len(p) :])
        ] or [0]

    ids, _ = TINY_VOCABULARY.encode([text.encode()])
    assert TINY_VOCABULARY.scores[ids].sum() == max(
        score_segmentations("▁" + text.replace(" ", "▁"))
    )


def test_unknown_character_uses_byte_fallback():
    ids, _ = TINY_VOCABULARY.encode(["éñ".encode()])
    assert ids.tolist() == [256, 263, 0xC3, 0xB1]


@given(st.lists(st.text() | st.text(" ▁\n\tthe<s>"), max_size=5))
@settings(deadline=None, database=None)
def test_arbitrary_text_round_trips(texts):
    vocabulary = jobs.load_default_vocabulary()
    data = [text.encode() for text in texts]
    assert vocabulary.decode(*vocabulary.encode(data)) == data


def build_unigram_model(pieces, scores):
    """Serialize a SentencePiece unigram model protobuf with byte fallback and no normalization."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    piece_types = [2, 3, 3, *[6] * 256, *[1] * len(pieces)]
    options = encode_field(2, b"\x18\x01\x98\x02\x01") + encode_field(
        3, b"\x18\x01\x20\x00"
    )
    return b"".join(map(encode_piece, pieces, scores, piece_types)) + options


def test_token_ids_match_sentencepiece_for_unigram_model(tmp_path):
    model = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    )
    # Multiples of 1/256 sum exactly in float32, so both implementations see the same ties.
    scores = np.round(jobs.load_default_vocabulary().scores * 256) / 256
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model(model.id_to_piece(list(range(len(scores)))), scores)
    )
    texts = [random_prose(random.Random(i), 8) for i in range(200)]
    texts += [
        "  two  spaces ",
        "Grüße, 世界 😀🦩\tЖук",
        "=" * 500,
        "x_1 = f(2.50);\r\n",
    ]
    ids, offsets = load_vocabulary(str(path)).encode([text.encode() for text in texts])
    expected = SentencePieceProcessor(str(path)).encode(texts, num_threads=1)
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_rows_round_trip_on_spark(spark):
    vocabulary = jobs.load_default_vocabulary()
    texts = [None, "", " ", "twice", "twice", "▁ <s>"]
    texts += [random_prose(random.Random(6), 30_000), "a" * 70_000]
    docs_df = make_df(spark, "text string, doc_id long", [(text,) for text in texts])
    encoded_df = encode_texts(docs_df.withColumn("N_Tokens", lit("old")), vocabulary)
    decoded = decode_tokens(encoded_df, vocabulary).collect()
    assert [row.text for row in decoded] == [text or "" for text in texts]
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in decoded)
    assert [row.n_tokens for row in decoded[:2]] == [0, 0]
    assert decoded[5].n_byte_tokens == 3 and 1 not in decoded[5].token_ids


def test_decode_handles_null_control_and_invalid_token_ids(spark):
    rows = [(None,), ([],), ([1, 2],), ([3 + 0x61, None, -5, 10**6],), ([3 + 0xFF],)]
    encoded_df = make_df(spark, "token_ids array<int>", rows)
    decoded = collect_rows(
        decode_tokens(encoded_df, jobs.load_default_vocabulary(), keep=[])
    )
    assert decoded == [("",), ("",), ("",), ("a ⁇  ⁇  ⁇ ",), ("�",)]


def test_empty_input_yields_no_tokens(spark):
    assert encode_texts(make_df(spark, "text string", []), TINY_VOCABULARY).count() == 0
