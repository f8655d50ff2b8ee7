"""Test encoding and decoding against the SentencePiece library."""

import struct
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from postpulse.llm import queries
from postpulse.llm.piece_model import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceHashIndex,
    PieceModel,
)
from postpulse.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.comparison import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_texts_by_id,
)

ID_LIST_TYPE = pa.list_(pa.int32())


@pytest.fixture(scope="module")
def model_path():
    return queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(library):
    return PieceCodec(PieceModel.parse(library.serialized_model_proto()))


def build_model(model_type, scores):
    """Build a serialized SentencePiece model with the given pieces and no byte fallback."""

    def serialize_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        serialize_piece("<unk>", 0, UNKNOWN),
        *(serialize_piece(*entry, NORMAL) for entry in scores.items()),
    ]
    return (
        b"".join(pieces)
        + serialize_field(2, bytes([0x18, model_type]))
        + serialize_field(3, serialize_field(1, b"identity"))
    )


def test_encoding_random_piece_sequences_matches_sentencepiece(codec, library):
    rng = Random(5)
    fragments = [library.id_to_piece(n) for n in range(259, library.vocab_size())]
    fragments += [*" \n\t-=.*aé漢😀\x00", "   ", "----"] * 1_000
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(4_000)]
    texts += [
        character * count for character in " -a=" for count in [*range(70), 200_003]
    ]
    texts.append("".join(rng.choices("acgt", k=5_000)))
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize(
    "remembered_bytes", [0, 2_000, 1 << 20], ids=["none", "some", "all"]
)
def test_word_cache_does_not_change_token_ids(remembered_bytes):
    rng = Random(7)
    serialized = build_model(
        BPE, {"a": -9, "b": -9, "▁": -9, "ab": -1, "ba": -2, "▁a": -3}
    )
    library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    codec = PieceCodec(PieceModel.parse(serialized), remembered_bytes)
    blocks = [
        ["".join(rng.choices("aaabbb ?", k=n)) for n in range(40)] for _ in range(6)
    ]
    for texts in [[""], *blocks, [""], *blocks]:
        assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_hash_index_finds_every_piece_and_rejects_adjacent_hashes(library):
    model = PieceModel.parse(library.serialized_model_proto())
    index = PieceHashIndex(model)
    ids = list(model.normal_pieces().values())
    hashes = index.hashes[ids]
    boundary_hashes = np.array([0, 2**64 - 1], np.uint64)
    positions, matched_ids = index.find(
        np.concatenate([hashes, hashes - 1, hashes + 1, boundary_hashes])
    )
    assert positions.tolist() == [*range(len(ids))] and matched_ids.tolist() == ids


def test_decoding_random_ids_matches_sentencepiece(codec, library):
    rng = Random(6)
    ids = [0, 1, 2, library.piece_to_id("▁")] * 40 + [*range(600)]
    id_lists = [rng.choices(ids, k=rng.randrange(6)) for _ in range(3_000)]
    assert codec.decode(pa.array(id_lists, ID_LIST_TYPE)).to_pylist() == list(
        map(library.decode, id_lists)
    )


def test_decoding_handles_null_lists_and_invalid_ids(codec):
    id_lists = pa.array([None, [], [-1], [None], [10**6]], ID_LIST_TYPE)
    assert codec.decode(id_lists).to_pylist() == [None, "", " ⁇ ", " ⁇ ", " ⁇ "]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(4))
def test_encoding_with_random_piece_scores_matches_sentencepiece(model_type, seed):
    rng = Random(seed)
    multi_char_pieces = (
        "".join(rng.choices("ab▁", k=rng.randint(2, 4))) for _ in range(40)
    )
    scores = {piece: -rng.randint(1, 12) for piece in [*"ab▁", *multi_char_pieces]}
    serialized = build_model(model_type, scores)
    texts = ["".join(rng.choices("aaabbb é?", k=rng.randrange(25))) for _ in range(500)]
    texts += [piece * 700 for piece in scores]
    expected = sentencepiece.SentencePieceProcessor(model_proto=serialized).encode(
        texts
    )
    assert (
        PieceCodec(PieceModel.parse(serialized)).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_edge_case_rows_round_trip_through_encode_and_decode(spark, model_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (9, "long text " * 500_000),
    ]
    encoded_df = encode_pieces(make_docs_df(spark, rows), model_path)
    decoded_df = decode_pieces(encoded_df, model_path, output_column="key")
    assert (
        set(CONFLICTING_COLUMNS) < set(decoded_df.columns)
        and decoded_df.columns.count("ids") == 1
    )
    assert collect_rows(decoded_df.selectExpr("key = coalesce(text, '')")) == [
        (True,)
    ] * len(rows)
    empty_df = encode_pieces(make_docs_df(spark, []), model_path)
    assert collect_rows(decode_pieces(empty_df, model_path)) == []


def test_piece_ids_query_matches_sentencepiece(spark, small_data, library):
    encoded = {
        n: library.encode(text)
        for n, text in sorted(read_texts_by_id(small_data).items())
    }
    expected = [(n, ids, len(ids), True) for n, ids in encoded.items()]
    assert collect_rows(queries.piece_ids(spark, small_data)) == expected
