from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from tallyhouse.llm import packing

SCHEMA = "doc_id long, text string, ids string, offset long"


def _byte_encoder():
    """An encoder whose ids are a text's bytes; nested, so that tasks get it by value."""
    def make():
        return lambda text: np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    return make


def _documents(n: int):
    rng = np.random.default_rng(3)
    texts = ["".join(chr(c) for c in rng.integers(97, 123, int(k))) for k in rng.integers(0, 90, n)]
    odd = [(10_001, None, None, None), (10_002, "", "x", 1), (10_003, "z" * 1000, "x", 1), (10_003, "z" * 1000, "x", 1)]
    return [(i, t, "clash", i) for i, t in enumerate(texts)] + odd


def test_every_id_lies_in_one_piece_and_windows_need_no_padding(spark):
    docs = _documents(700)
    rows = packing.pack(spark.createDataFrame(docs, SCHEMA).repartition(3), window=64, encoder=_byte_encoder()).collect()
    windows, parts = defaultdict(list), defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id].append((r.start, r.length, np.frombuffer(r.ids, "<u4"), r.doc_tokens))
    for spans in windows.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end and length > 0
            end += length
        assert end <= 64 and (end == 64 or end & (end - 1) == 0)
    whole = {doc: text for doc, text, *_ in docs}
    for doc, text in whole.items():
        expected = [*(text or "").encode(), 0]
        copies = 2 if doc == 10_003 else 1
        pieces = sorted(parts[doc], key=lambda p: p[0])
        assert sum(p[1] for p in pieces) == copies * len(expected)
        assert {p[3] for p in pieces} == {len(expected)}
        if copies == 1:
            assert np.concatenate([p[2] for p in pieces]).tolist() == expected
    assert len(windows) < 1.02 * sum(len(p[2]) for ps in parts.values() for p in ps) / 64 + 3 * 7


def test_the_rule_picks_the_level_with_the_smallest_sum_of_squares():
    rng = np.random.default_rng(4)
    packer = packing.SumOfSquares(16)
    for i, size in enumerate(rng.integers(1, 16, 500)):
        before = packer.counts.copy()
        options = []
        for level in range(16):
            if (level == 0 or before[level]) and level + size <= 16:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 16
                options.append(int((after ** 2).sum()))
        packer.add((i, 0, np.zeros(size, np.uint32), int(size)))
        assert int((packer.counts ** 2).sum()) == min(options)


def test_few_documents_are_cut_when_placed_online(spark):
    docs = spark.createDataFrame(_documents(3000)[:3000], SCHEMA).coalesce(1)
    pieces = packing.pack(docs, window=128, encoder=_byte_encoder()).groupBy("doc_id").count().filter("count > 1").count()
    assert pieces < 60


def test_an_empty_table_gives_no_pieces(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), encoder=_byte_encoder()).collect() == []


def test_ids_equal_those_of_the_reference_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.byte_pair_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    texts = ["Hello  world\n\n it's 12345 <|endoftext|> x", "ñandú 中文 🙂  z\r\n", " ", "''s a\tb  ", "\x00\x07 é"]
    for text in texts:
        assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_packed_whole(spark):
    from tokenizers import Tokenizer

    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "short"]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
        assert ids.tolist() == [*reference.encode(text, add_special_tokens=False).ids, 0]
