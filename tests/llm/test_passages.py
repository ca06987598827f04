from __future__ import annotations

import re

import numpy as np

from tallyhouse.llm import passages


def brute_force(docs, window):
    """Kept words by (id, text): each window is looked up among all earlier ones."""
    seen, out = set(), {}
    order = sorted({(d, t) for d, t in docs}, key=lambda x: (x[0] is None, x[0] or 0))
    for doc, text in order:
        ws = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(ws)
        for i in range(len(ws) - window + 1):
            w = tuple(ws[i:i + window])
            if w in seen:
                gone[i:i + window] = [True] * window
            seen.add(w)
        out[doc, text] = [w for w, g in zip(ws, gone, strict=True) if not g]
    return out


def _documents():
    rng = np.random.default_rng(5)
    pool = [" ".join(f"w{k}" for k in rng.integers(0, 400, n)) for n in (6, 8, 9, 15, 40, 300)]
    docs = []
    for i in rng.permutation(160):
        parts = [" ".join(f"v{k}" for k in rng.integers(0, 3000, int(rng.integers(0, 25))))]
        for _ in range(int(rng.integers(0, 4))):
            parts.append(pool[int(rng.integers(len(pool)))])
            parts.append(" ".join(f"v{k}" for k in rng.integers(0, 3000, int(rng.integers(0, 5)))))
        docs.append((int(i) * 7 - 300, rng.choice([" ", "\n", " \t "]).join(parts)))
    docs += [(5000, None), (5001, ""), (5002, " \n "), (5003, "same " * 100), (5004, "a b c " * 90), (None, pool[4]),
             (5005, pool[4] + " é"), (5005, pool[4] + " é"), (-9999, pool[5][:900]), (5006, pool[5] * 3)]
    return docs


def test_removed_words_equal_brute_force(spark):
    docs = _documents()
    frame = spark.createDataFrame([(d, t, 7, "x", None) for d, t in docs],
                                  "doc_id long, text string, n_words int, spans string, doc string").repartition(5)
    rows = passages.remove_repeated_passages(frame, window=8, phrase=4).collect()
    expected = brute_force(docs, 8)
    assert len(rows) == len(docs)
    by_id = {}
    for d, t in docs:
        by_id.setdefault(d, []).append(t)
    for r in rows:
        text = by_id[r.doc_id][0]
        assert re.findall(r"[^\x20\x09-\x0D]+", r.text or "") == expected[r.doc_id, text]
        assert r.n_words == len((text or "").split()) and r.n_removed == r.n_words - len(expected[r.doc_id, text])
        assert r.spans == "x" and (r.text is None) == (text is None)
    assert sum(r.n_removed for r in rows) > 1000


def test_different_texts_with_one_id_keep_their_own_words(spark):
    a, b = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    frame = spark.createDataFrame([(1, a), (2, a), (2, b)], "doc_id long, text string")
    kept = {(r.doc_id, r.text.strip()) for r in passages.remove_repeated_passages(frame).collect()}
    assert kept == {(1, a), (2, ""), (2, b)}


def test_an_empty_table_stays_empty(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
