"""Test token ID parity between the rebuilt tokenizer and SentencePiece. The small models and texts are synthetic."""

import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from logwright.llm import piece_codec
from logwright.llm.piece_codec import Codec, SentencePiece
from logwright.llm.piece_model import PieceType, PieceModel
from tests.llm.corpus import documents, edge_case_rows
from tests.support import values

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "b",
    "ab",
    "the",
    "ing",
    "é",
    "Ｗ",
    "😀",
    "\x00",
    "12",
    "<s>",
    "---",
    "梦",
]


def random_texts(count=400):
    random = Random(1)
    texts = [
        "".join(random.choices(FRAGMENTS, k=random.randrange(30))) for _ in range(count)
    ]
    return texts + [
        prefix + " " * num_spaces + suffix
        for num_spaces in range(40)
        for prefix in ("", "a")
        for suffix in ("", "the")
    ]


def encode_proto_field(field_number, payload):
    """Encode a float, integer or bytes payload as a protobuf field."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    if isinstance(payload, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", payload)
    if isinstance(payload, int):
        return encode_varint(field_number << 3) + encode_varint(payload)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


def unigram_model(byte_fallback, normalizer_spec):
    random = Random(2)
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [("---", 0, PieceType.USER_DEFINED)]
    normal_pieces = "▁ a b t h e i n g W ab ba ▁a ▁ab aba th he ▁the ing in ▁▁".split()
    pieces += [
        (text, -random.uniform(1, 9), PieceType.NORMAL) for text in normal_pieces
    ]
    entries = [
        encode_proto_field(1, text.encode())
        + encode_proto_field(2, float(score))
        + encode_proto_field(3, piece_type)
        for text, score, piece_type in pieces
    ]
    return (
        b"".join(encode_proto_field(1, entry) for entry in entries)
        + encode_proto_field(2, encode_proto_field(35, byte_fallback))
        + encode_proto_field(3, normalizer_spec)
    )


@pytest.fixture(
    scope="module", params=["bpe", "unigram with bytes", "unigram with NFKC"]
)
def serialized(request, model_path):
    if request.param == "bpe":
        return Path(model_path).read_bytes()
    if request.param == "unigram with bytes":
        return unigram_model(
            True, encode_proto_field(3, False) + encode_proto_field(4, False)
        )
    nfkc_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    return unigram_model(
        False,
        nfkc_spec
        + encode_proto_field(3, True)
        + encode_proto_field(4, True)
        + encode_proto_field(5, True),
    )


def test_rebuilt_tokenizer_matches_sentencepiece_without_correction(
    serialized, monkeypatch
):
    monkeypatch.setattr(piece_codec, "_CACHE_BYTES", 20_000)
    codec = Codec(serialized, threads=2)
    texts = random_texts()
    batches = [
        codec.encode(pa.array(texts[start : start + 70]))
        for start in range(0, len(texts), 70)
    ]
    encoded = pa.concat_arrays(batches).to_pylist()
    assert [row["ids"] for row in encoded] == SentencePieceProcessor(
        model_proto=serialized
    ).encode(texts)
    # In a unigram model, splitting three spaces into "▁" and "▁▁" scores the same in either order.
    has_ties = PieceModel.parse(serialized).is_unigram
    assert all(
        row["parity"] or (has_ties and "   " in text)
        for text, row in zip(texts, encoded)
    )


def test_decode_matches_sentencepiece_for_arbitrary_ids(serialized):
    reference = SentencePieceProcessor(model_proto=serialized)
    random = Random(3)
    regular_ids = range(3, min(reference.get_piece_size(), 600))
    sequences = [
        [1, *random.choices([0, *regular_ids], k=random.randrange(9)), 2]
        for _ in range(500)
    ]
    sequences += reference.encode(random_texts())
    assert Codec(serialized, threads=1).decode(pa.array(sequences)).to_pylist() == [
        reference.decode(ids) for ids in sequences
    ]


def test_parity_mismatch_is_flagged_and_corrected(model_path, monkeypatch):
    monkeypatch.setattr(PieceModel, "_merges", lambda model: [])
    encoded = (
        Codec(Path(model_path).read_bytes(), threads=1)
        .encode(pa.array(["the thing", "1"]))
        .to_pylist()
    )
    assert [row["parity"] for row in encoded] == [False, True]
    assert [row["ids"] for row in encoded] == SentencePieceProcessor(
        model_file=model_path
    ).encode(["the thing", "1"])


def test_edge_case_rows_round_trip(spark, like_a_cluster, model_path):
    texts = [row[1] for row in edge_case_rows()] + ["x" * 200_000, "a▁ b"]
    tokenizer = SentencePiece(spark, model_path)
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", tokenizer.encode(F.col("text")).alias("encoded")
    )
    actual = values(
        encoded_df.select("doc_id", "encoded.*", tokenizer.decode(F.col("encoded.ids")))
    )
    reference = SentencePieceProcessor(model_file=model_path)
    for text, (_, ids, parity, round_trip, decoded) in zip(
        [text or "" for text in texts], actual, strict=True
    ):
        assert (ids, parity) == (reference.encode(text), True)
        assert (round_trip, decoded) == ("▁" not in text, text.replace("▁", " "))


def test_out_of_vocabulary_ids_decode_to_null(spark, model_path):
    ids_df = spark.createDataFrame(
        enumerate([None, [32_000], [-1], [5, None], []]),
        "number int, ids array<bigint>",
    )
    decoded_df = ids_df.select(
        "number", SentencePiece(spark, model_path).decode(F.col("ids"))
    )
    assert values(decoded_df) == list(enumerate([None, None, None, None, ""]))


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        documents(spark, [])
        .select(SentencePiece(spark, model_path).encode(F.col("text")))
        .collect()
        == []
    )


def test_rejects_corrupt_model(model_path):
    for corrupt_model in (b"", Path(model_path).read_bytes()[:-3]):
        with pytest.raises(ValueError):
            PieceModel.parse(corrupt_model)
