from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm import quality_rules as rules

SCHEMA = "doc_id long, text string, lang string, parts string"


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places, seen, repeated = defaultdict(list), set(), 0
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    covered = {j for own in places.values() if len(own) > 1 for i in own for j in range(i, i + 8)}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(rules.SYMBOLS, text)), repeated, len(covered)


def _texts() -> dict[int, tuple[str | None, str | None]]:
    rng = np.random.default_rng(9)
    common = rules.COMMON_WORDS["en"].split()
    texts: dict[int, tuple[str | None, str | None]] = {}
    for i in range(120):
        words = [str(rng.choice(common)) if rng.random() < 0.4 else f"{rng.choice(list('abcdefgh'))}ord{'s' * int(rng.integers(3))}"
                 + "." * int(rng.random() < 0.1) for _ in range(int(rng.integers(10, 300)))]
        texts[i] = (" ".join(words) + "\n" + " ".join(words[:12]) * int(rng.integers(0, 2)), "en")
    shout = " ".join(["LOUD%d!!" % (k * 7) for k in range(200)])
    return texts | {200: (None, "en"), 201: ("", None), 202: (" \n\x0b\n", "xx"), 203: ("a b c d " * 60, "en"), 204: ("x\nx\nx\n", None),
                    205: (shout, "en"), 206: ("é " * 5000 + "| # $", "fr"), 207: ("a b c d e f g h", "en"), 208: ("a b c d e f g h " * 2, "en")}


def test_counts_equal_brute_force_and_odd_texts_fail(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in texts.items()] * 2, SCHEMA)
    rows = rules.apply_rules(docs).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        n, *_, repeated = expected = _counts(texts[r.doc_id][0])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
        assert r.base_failed == (n < 20 or 100 * repeated > 30 * n)
    kept = {r.doc_id: r.kept for r in rows}
    judged = [r for r in rows if r.doc_id < 200 and not r.base_failed]
    assert sum(r.kept for r in judged) > 0.95 * len(judged) > 95 and not kept[205] and not kept[203]


def test_distance_is_jensen_shannon(spark):
    p, q = [0.5, 0.5, 0.0, 0.0], [0.1, 0.2, 0.7, 0.0]
    frame = spark.createDataFrame([(p, q)], "p array<double>, q array<double>")
    mean = [(a + b) / 2 for a, b in zip(p, q, strict=True)]
    kl = lambda x: sum(a * math.log2(a / m) for a, m in zip(x, mean, strict=True) if a)
    got = frame.select(rules.distance(F.col("p"), F.col("q")), rules.distance(F.col("p"), F.col("p"))).first()
    assert abs(got[0] - math.sqrt((kl(p) + kl(q)) / 2)) < 1e-12 and got[1] == 0


def test_histograms(spark):
    frame = spark.createDataFrame([("Ab1, the THE x\n", "en"), ("", "en"), ("x", None)], "text string, lang string")
    parts = F.array_remove(F.split("text", rules.SPACE), "")
    rows = frame.select(rules.character_histogram(F.col("text")), rules.common_word_histogram(parts, F.col("lang"))).collect()
    counts = Counter(lower=5, upper=4, digit=1, mark=1)
    assert np.allclose(rows[0][0], np.array([counts["lower"], counts["upper"], 0, 1, 1, 0]) / 11)
    assert np.allclose(rows[0][1], [0.5, *[0] * 14, 0.5]) and sum(rows[1][0]) == 0 and rows[2][1] is None


def test_an_empty_table_gives_no_rows(spark):
    assert rules.apply_rules(spark.createDataFrame([], SCHEMA)).collect() == []
