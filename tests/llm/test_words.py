from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from tallyhouse.llm import words

TEXTS = ["a b c", None, "", "  b c\n\td a ", "é x b\x0bc   d", "a b c a b c", "\n"]


def test_words_are_runs_between_ascii_white_space():
    got = words.split(TEXTS)
    for i, text in enumerate(TEXTS):
        own = slice(got.first[i], got.first[i + 1])
        found = [got.data[a:b].decode() for a, b in zip(got.start[own], got.end[own], strict=True)]
        assert found == re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_equal_words_and_only_those_share_a_fingerprint():
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["ab", "ba", "aab", "b", "a", "aba"], 40)) for _ in range(50)]
    got = words.split(texts)
    names = [got.data[a:b] for a, b in zip(got.start, got.end, strict=True)]
    assert len({*zip(names, got.hash.tolist(), strict=True)}) == len(set(names)) == len(set(got.hash.tolist()))


def test_windows_match_exactly_when_their_words_do():
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(["x", "y"], int(n))) for n in rng.integers(0, 30, 60)]
    got = words.split(texts)
    prints, inside = got.windows(4)
    seen = {}
    for i, text in enumerate(texts):
        parts = text.split()
        for j in range(len(parts) - 3):
            at = got.first[i] + j
            assert inside[at]
            assert seen.setdefault(tuple(parts[j:j + 4]), prints[at]) == prints[at]
    assert inside.sum() == sum(max(0, len(t.split()) - 3) for t in texts)
    assert len(set(seen.values())) == len(seen)


def test_chunks_cover_all_texts_and_keep_long_ones_alone():
    def sizes(texts):
        batch = pa.record_batch({"text": pa.array(texts, pa.string())})
        return [len(part) for part in words.chunks(batch)]

    assert sizes(["x" * n for n in (10, words.CHUNK_BYTES * 2, 5, 5)] + [None]) == [1, 1, 3]
    assert sizes([]) == []
