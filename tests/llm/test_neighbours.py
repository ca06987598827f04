from __future__ import annotations

import math

import numpy as np

from tallyhouse.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def _vectors():
    rng = np.random.default_rng(10)
    made = [(i, [float(x) for x in np.float32(rng.normal(size=16))]) for i in range(1500)]
    same = [(5000 + i, made[3][1]) for i in range(120)]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [math.nan] * 16), (9004, [None] + [1.0] * 15), (9005, [math.inf] * 16),
           (None, made[0][1]), (9006, [1.0, 2.0]), (9007, [2.0, 1.0]), (7, made[7][1])]
    return [(i, v, "x") for i, v in made + same + odd]


def test_recall_order_and_scores_against_brute_force(spark):
    rows = _vectors()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = neighbours.nearest(frame, frame.filter("vec_id % 10 = 0 or vec_id > 9000"), k=8, block=400).collect()
    usable = {i: np.array(v, float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == {i for i in usable if i % 10 == 0 or i > 9000}
    right = total = 0
    for q, found in by_query.items():
        found.sort(key=lambda r: r["rank"])
        scores = {i: float(v @ usable[q]) for i, v in usable.items() if i != q and len(v) == len(usable[q])}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:8]
        assert [r["rank"] for r in found] == list(range(1, len(best) + 1))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in found)
        assert [(-round(r.score, 9), r.vec_id) for r in found] == sorted((-round(r.score, 9), r.vec_id) for r in found)
        right += len({r.vec_id for r in found} & set(best))
        total += len(best)
    assert right >= 0.95 * total
    assert [r.vec_id for r in by_query[9006]] == [9007]


def test_a_few_equal_vectors_do_not_end_the_search(spark):
    rng = np.random.default_rng(4)
    made = [(i, [float(x) for x in rng.normal(size=32)], "x") for i in range(488)]
    copies = [(1000 + i, made[3][1], "x") for i in range(12)]
    frame = spark.createDataFrame(made + copies, SCHEMA)
    found = neighbours.nearest(frame, frame.filter("vec_id >= 1000 or vec_id = 3 or vec_id = 5")).groupBy("query_id").count().collect()
    assert len(found) == 14 and {r["count"] for r in found} == {20}


def test_empty_tables_give_no_neighbours(spark):
    frame = spark.createDataFrame(_vectors()[:5], SCHEMA)
    assert neighbours.nearest(frame.limit(0), frame).collect() == []
    assert neighbours.nearest(frame, frame.limit(0)).collect() == []
