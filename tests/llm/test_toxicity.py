from __future__ import annotations

import numpy as np

from tallyhouse.llm import toxicity

SCHEMA = "doc_id long, text string, toxicity string"


def _labelled(n: int, seed: int):
    """Invented texts; those labelled toxic hold a mild insult somewhere."""
    rng = np.random.default_rng(seed)
    syllables = ["ra", "lo", "ti", "men", "ka", "sur", "ve", "no"]
    rows = []
    for i in range(n):
        text = ["".join(rng.choice(syllables, int(rng.integers(1, 4)))) for _ in range(int(rng.integers(5, 120)))]
        toxic = int(i % 4 == 0)
        if toxic:
            text.insert(int(rng.integers(len(text))), str(rng.choice(["blockhead", "nitwit", "dimwit"])))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_new_texts_and_misspellings_are_told_apart(spark):
    train, test = _labelled(500, 1), _labelled(400, 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in train], SCHEMA)
    labels = spark.createDataFrame([(i, k) for i, _, k in train] + [(None, 1), (3, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = model.score([t for _, t, _ in test])
    truth = np.array([k for *_, k in test])
    assert ((scores >= 0.7) == truth).mean() > 0.95
    assert model.score(["ra lo blokhead men ka"])[0] > 0.7 > model.score(["ra lo ti men ka"])[0]


def test_every_row_gets_a_score_and_toxic_rows_go(spark):
    rows = _labelled(300, 3)
    labels = spark.createDataFrame([(i, k) for i, _, k in rows], "doc_id long, toxic int")
    odd = [(1000, None, "x"), (1001, "", None), (None, "ra ra", "x"), (1002, "ra " * 5000 + "nitwit", "x"), (1003, "\n", "x")]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + odd, SCHEMA)
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.toxicity <= 1 for r in scored)
    kept = toxicity.remove_toxic(docs, labels)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and 1002 not in ids and {1000, 1001, None, 1003} <= ids


def test_one_class_of_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.fit(docs, none)).first().toxicity < 0.01
    assert toxicity.score(docs.limit(0), toxicity.fit(docs, none)).collect() == []
