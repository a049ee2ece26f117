import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as formats

from runnel.llm import pieces

TEXTS = ["It's they're", "  two  spaces \n\t and more   ", "ﬁne Ａｂｃ ①② ㌔ é é 한글 ｶﾞ", "▁ raw ▁marks▁", "naïve 東京 \U0001F600",
         "　wide　space​", "x" * 500, "a\x00b \x07", "<s> </s> <0x41> <unk>", "é", " ", "same words same words"]


def model_bytes(rule=None, fallback=True, own=()):
    """The vocabulary file, with the library's own character rules, unknown characters or symbols put in."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), "rb") as f:
        proto = formats.ModelProto.FromString(f.read())
    if rule:
        rules = formats.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
        proto.normalizer_spec.remove_extra_whitespaces = True
    if not fallback:
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            if piece.type == piece.BYTE:
                piece.type = piece.UNUSED
    for piece, text in zip(reversed(proto.pieces), own):
        piece.piece, piece.type = text, piece.USER_DEFINED
    return proto.SerializeToString()


@pytest.mark.parametrize("options", [{}, {"rule": "nmt_nfkc"}, {"rule": "nfkc_cf"}, {"fallback": False},
                                     {"rule": "nmt_nfkc", "own": ["Ａｂｃ", "aïv"]}])
def test_ids_and_spans_equal_the_library(spark, options):
    file = model_bytes(**options)
    library = sentencepiece.SentencePieceProcessor(model_proto=file)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    for row in pieces.encode(docs, pieces.parse_model(file)).collect():
        text = TEXTS[row["doc_id"]]
        want = library.encode(text, return_type="proto").pieces
        assert row["ids"] == [*(p.id for p in want), library.eos_id()], text
        for piece, start, end in zip(want, row["starts"], row["ends"]):
            if not library.is_byte(piece.id):  # of a character in bytes, the library gives the last one all
                assert (start, end) == (piece.begin, piece.end), (text, piece.piece)


def test_identity_spans_cover_the_text(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    for row in pieces.encode(docs, pieces.read_model()).collect():
        assert row["starts"][0] == 0 and row["starts"][1:] == row["ends"][:-1]
        assert row["ends"][-1] == len(TEXTS[row["doc_id"]].encode())


def test_decoding_gives_back_odd_rows(odd_docs):
    model = pieces.read_model()
    docs = odd_docs.withColumnRenamed("source", "ids")  # a clashing name is replaced
    back = pieces.decode(pieces.encode(docs, model), model).collect()
    assert sorted(r["text"] for r in back) == sorted(r["text"] or "" for r in odd_docs.collect())
    assert {r["size"] for r in back} == {"kept"}
    assert {len(r["ids"]) for r in back if not r["text"]} == {1}
    assert pieces.decode(pieces.encode(docs.limit(0), model), model).count() == 0
