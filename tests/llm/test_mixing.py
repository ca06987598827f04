from __future__ import annotations

import numpy as np

from tallyhouse.llm import mixing
from tallyhouse.llm.quality_rules import COMMON_WORDS

SCHEMA = "doc_id long, text string, domain string, tokens int"
TARGETS = {"en": 3.0, "de": 1.0, "fr": 2.0}


def _documents():
    rng = np.random.default_rng(12)
    rows = []
    for i in range(400):
        lang = str(rng.choice(["en", "en", "en", "en", "de", "fr"]))
        words = [str(rng.choice(COMMON_WORDS[lang].split())) if rng.random() < 0.5 else f"w{rng.integers(99)}" for _ in range(int(rng.integers(5, 200)))]
        rows.append((i, " ".join(words), lang, 1))
    return rows


def test_expected_tokens_meet_the_targets(spark):
    rows = _documents()
    odd = [(1000, None, None, 1), (1001, "", "en", 1), (None, "the of and", "en", 1), (1002, "zz " * 50, "xx", 1)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    rated = mixing.rates(docs, docs.filter("doc_id % 2 = 0"), TARGETS).collect()
    assert len(rated) == len(rows) + len(odd) and all(r.rate >= 0 and abs(sum(r.posterior) - 1) < 1e-9 for r in rated)
    whole = sum(r.tokens for r in rated)
    for i, weight in enumerate(TARGETS.values()):
        assert abs(sum(r.tokens * r.rate * r.posterior[i] for r in rated) / whole - weight / 6) < 1e-3
    lang = {i: d for i, _, d, _ in rows}
    right = [lang[r.doc_id] == list(TARGETS)[int(np.argmax(r.posterior))] for r in rated if r.doc_id in lang and r.doc_id % 2]
    assert np.mean(right) > 0.95


def test_rows_are_repeated_by_their_rate(spark):
    docs = spark.createDataFrame([(i, "x", "en", 1) for i in range(2000)] + [(None, "x", "en", 1), (9999, "x", "en", 1)], SCHEMA)
    rated = spark.createDataFrame([(i, 2.25 if i % 2 else 0.0) for i in range(2000)], "doc_id long, rate double")
    taken = [r.doc_id for r in mixing.take(docs, rated).collect()]
    assert mixing.take(docs, rated).columns == docs.columns
    assert 2200 < len(taken) < 2300 and all(i is None or i % 2 for i in taken) and taken.count(9999) == taken.count(None) == 1


def test_an_empty_table_gives_no_rates(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.rates(docs, docs, TARGETS).collect() == []
