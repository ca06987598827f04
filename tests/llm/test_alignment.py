from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import alignment, pieces

SCHEMA = "doc_id long, text string, links string, row int"
# Made-up texts with what tokenizers treat specially.
ODD = [None, "", " ", "   ", "a", "a ", " a", "a  b\n\n  c \n", "It's 12345 o'clock", "中文字 漢 😀😀 x😀", "ꙮ ꙮꙮ", "a▁b", "é è　 ü", "<|endoftext|> <s>",
       "\x00\x07 x", "\n", "x\n", "　", " " * 300, "=" * 500, "ééé" * 200, "and the and the", "e.g. x.y,z ×. ÷, é. É,a ².,3.5 a.,b\n.c"]


def _bytes_of_a(tokenizer):
    values = alignment.byte_values()
    return lambda i: bytes(values[c] for c in tokenizer.id_to_token(i))


def _expected(text, a, b):
    """Groups of ids by the bytes of whole texts, token by token."""
    if not text:
        return []
    own = _bytes_of_a(a)
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_a = [own(i) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
    if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
    groups, begin = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(ids_a, ends_a) if begin < e <= end], [i for i, e in zip(ids_b, ends_b) if begin < e <= end]))
        begin = end
    return groups


def test_groups_and_counts_equal_those_of_whole_texts(spark):
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=pieces.default_model())
    rng = random.Random(8)
    known = [b.id_to_piece(i).replace("▁", " ") for i in range(262, b.get_piece_size())]
    texts = ODD + ["".join(rng.choice(known) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    texts += ["".join(rng.choice("abc the in,.\n é中") for _ in range(rng.randint(1, 80))) for _ in range(400)] + ["and the"] * 3
    groups = [_expected(t, a, b) for t in texts]
    links = [Counter((x, y) for left, right in g for x in left for y in right) for g in groups]
    held = Counter(pair for own in links for pair in own)
    most: dict[int, int] = {}
    for (x, _), n in held.items():
        most[x] = max(most.get(x, 0), n)
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for frequent in (20, 1 << 17):
        found = {r.doc_id: r for r in alignment.score_links(alignment.align(docs), frequent).collect()}
        assert len(found) == len(texts)
        for i, (g, own) in enumerate(zip(groups, links)):
            r = found[i]
            assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g), repr(texts[i])
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(own.values()))
            assert r.n_best == sum(n for pair, n in own.items() if held[pair] == most[pair[0]])
            assert r.count_sum == sum(n * held[pair] for pair, n in own.items())


def test_an_empty_table_gives_no_rows(spark):
    assert alignment.score_links(alignment.align(spark.createDataFrame([], SCHEMA))).collect() == []
