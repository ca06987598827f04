from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm import near_duplicates as near
from tallyhouse.llm.components import components


def _brute_components(pairs):
    label = {x: x for p in pairs for x in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_label_propagation(spark, seed):
    rng = np.random.default_rng(seed)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 120, (70, 2))] + [(500 + i, 501 + i) for i in range(20)] + [(7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame([*pairs, (None, 3)], "a long, b long")).collect()}
    expected = _brute_components([p for p in pairs if p[0] != p[1]])
    assert found == expected


def _texts():
    rng = np.random.default_rng(6)
    word = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    texts = {}
    for base in range(12):
        original = word(int(rng.integers(60, 400)))
        for _ in range(int(rng.integers(1, 12))):
            copy = list(original)
            for at in rng.integers(0, len(copy), int(rng.integers(0, 8))):
                copy[at] = "edit" + str(rng.integers(10**6))
            texts[len(texts)] = " ".join(copy)
    for _ in range(40):
        texts[len(texts)] = " ".join(word(int(rng.integers(1, 80))))
    n = len(texts)
    texts |= {n: None, n + 1: "", n + 2: " \n", n + 3: "one two", n + 4: "one two", n + 5: "one  two", n + 6: texts[0], n + 7: texts[0]}
    return texts


def test_classes_equal_brute_force_over_all_pairs(spark):
    texts = _texts()
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, id int, class_id string").repartition(4)
    idf = near.rarity(frame)
    profile = {}
    for i, t in texts.items():
        _, prints, often = near.shingles([t])
        profile[i] = dict(zip(prints.tolist(), near.weight(often, idf, prints).tolist(), strict=True))

    def jaccard(a, b):
        shared = sum(min(w, b[k]) for k, w in a.items() if k in b)
        return shared / (sum(a.values()) + sum(b.values()) - shared) if a and b else 0

    ids = list(texts)
    links = [(a, b) for a in ids for b in ids[:a] if jaccard(profile[a], profile[b]) >= near.SIMILARITY]
    expected = {i: i for i in ids} | _brute_components(links)
    found = {r.doc_id: r.class_id for r in near.classes(frame).collect()}
    assert found == expected
    assert len(set(expected.values())) < len(ids) - 20


def test_draws_agree_as_often_as_the_weighted_similarity():
    rng = np.random.default_rng(8)
    prints = rng.integers(0, 2**63, 300).astype(np.uint64)
    weights = rng.uniform(0.5, 4, 300)
    other = np.where(rng.random(300) < 0.7, weights, weights * rng.uniform(0.3, 2, 300))
    keep = rng.random(300) < 0.9
    expected = np.minimum(weights, other)[keep].sum() / (np.maximum(weights, other)[keep].sum() + weights[~keep].sum())
    agree = []
    for _ in range(40):
        seed = rng.integers(1, 2**62, dtype=np.uint64)
        turned = prints * (seed * np.uint64(2) + np.uint64(1))
        a = near.draw(np.zeros(300, int), turned, weights, 30)
        b = near.draw(np.zeros(keep.sum(), int), turned[keep], other[keep], 30)
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - expected) < 0.05


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"a{i}" for i in range(50))
    rows = [(1, text), (1, text), (None, text), (None, "x y z"), (3, text + " b"), (4, None), (4, None)]
    found = defaultdict(list)
    for r in near.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id].append(r.class_id)
    assert found[1] == [1, 1] and found[3] == [1] and found[4] == [4, 4]
    assert sorted(found[None], key=str) == [1, None]
    assert near.classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_pairs_among_many_pages_on_one_template_are_found(spark):
    rng = np.random.default_rng(12)
    made = lambda n: [f"w{k}" for k in rng.integers(0, 50_000, n)]
    texts = []
    for share in (0.6, 0.86):
        template = made(int(300 * share))
        for _ in range(300):
            page = template + made(300 - len(template))
            texts += [" ".join(page), " ".join([*page[:-1], "edited"])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in near.classes(frame).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}
