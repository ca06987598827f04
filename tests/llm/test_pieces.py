from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import pieces

SCHEMA = "doc_id long, text string, ids string, n_tokens int"
# Made-up texts with what tokenizers treat specially.
ODD = [None, "", " ", "  ", "a", "a ", " a", "  a  b   ", "a\n\n b\t\tc\r\n", "▁a▁ b", "<s> </s> <unk> <0x0A>", "\x00\x07", "naïve ﬁn é",
       "中文字 漢 😀😀 x", "ꙮ ꙮꙮ", "x" * 5000, "ab " * 3000, " " * 1000, "\n" * 1000, "　 a  b   c", "12345 67,890.12"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.default_model())


def test_ids_and_texts_equal_those_of_the_library(spark, library):
    rng = random.Random(5)
    known = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    mixed = ["".join(rng.choice(known) for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    letters = ["".join(rng.choice("ab tehilsn  .,\n1éü") for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    texts = ODD + mixed + letters + ["a", "a"]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r.doc_id: r for r in pieces.decode(pieces.encode(docs)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[i].ids == ids, repr(text)[:100]
        assert found[i].text == library.decode(ids), repr(text)[:100]


def test_any_ids_decode_as_in_the_library(spark, library):
    rng = random.Random(6)
    rows = [(i, [rng.choice([rng.randint(0, 258), rng.randint(259, 31999)]) for _ in range(rng.randint(0, 6))]) for i in range(3000)]
    found = {r.doc_id: r.text for r in pieces.decode(spark.createDataFrame([*rows, (-1, None)], "doc_id long, ids array<int>")).collect()}
    assert found.pop(-1) == ""
    for i, ids in rows:
        assert found[i] == library.decode(ids), ids


def test_an_empty_table_gives_no_rows(spark):
    assert pieces.decode(pieces.encode(spark.createDataFrame([], SCHEMA))).collect() == []


def test_other_vocabularies_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(pieces.default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    path = os.path.join(tmp_path, "other.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    with pytest.raises(ValueError, match="not a merge-type vocabulary"):
        pieces.Encoder(path)
