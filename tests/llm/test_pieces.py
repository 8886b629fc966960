"""Piece encoding against the SentencePiece library and by round trips."""

from __future__ import annotations

import random

import pytest

from lintab.llm.pieces import Memory, Pieces, decode_documents, default_model, encode_documents

#: Made-up texts with odd blanks, line ends, marks and characters without a piece.
TEXTS = ["", " ", "a", "  two  blanks ", "line\nend \n\n next\t tab", "▁ mark ▁▁", "日本語 ünï 🙂🙂", "<s> </s> <0x0A>", "\r\n\x00", "long " * 3000]


@pytest.fixture(scope="module")
def pieces() -> Pieces:
    return Pieces.load(default_model())


def test_documents_come_back_exactly(spark, pieces):
    rows = [(i, t, "clash") for i, t in enumerate([*TEXTS, None, TEXTS[3]])]
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), pieces)
    got = encoded.collect()
    assert all(r["decodes"] and r["n_tokens"] == len(r["ids"]) for r in got) and len(got) == len(rows)
    assert {r["doc_id"]: r["text"] for r in decode_documents(encoded, pieces).collect()} == {i: t or "" for i, t, _ in rows}
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), pieces).collect() == []


def test_best_segmentation_is_the_library_s(tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    draw, model = random.Random(1), proto.ModelProto()
    add = lambda piece, score, kind: model.pieces.add(piece=piece, score=score, type=kind)
    add("<unk>", 0, 2), add("<s>", 0, 3), add("</s>", 0, 3)
    for byte in range(256):
        add(f"<0x{byte:02X}>", 0, 6)
    texts = {"▁" * (draw.random() < 0.4) + "".join(draw.choices("abcd", k=draw.randrange(1, 5))) for _ in range(150)} | {"▁", "a", "b"}
    for text in sorted(texts - {"d"}):
        add(text, -draw.uniform(1, 12), 1)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "identity", False
    (tmp_path / "made_up.model").write_bytes(model.SerializeToString())
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "made_up.model"))
    own = Pieces.load(str(tmp_path / "made_up.model"))
    for _ in range(300):
        text = "".join(draw.choices("abcd é", k=draw.randrange(1, 40)))
        ids, theirs = own.encode(text, Memory()).tolist(), library.encode(text)
        total = lambda found: sum(map(library.get_score, found))
        # Equal pieces in another order score alike but for rounding.
        assert ids == theirs or sorted(ids) == sorted(theirs) and abs(total(ids) - total(theirs)) < 1e-4, text
