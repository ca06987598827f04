"""Products bought together, against counting all pairs in memory; one order holds very many products."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.plans.baskets import products_bought_together


@pytest.mark.parametrize("least", [2, 4])
def test_pairs_equal_brute_force(spark, least):
    rng = random.Random(4)
    lines = [(rng.randrange(300), rng.choice([None, 1, 1, *range(60)])) for _ in range(2500)]
    lines += [(1000, p) for p in range(250)] + [(1001, p) for p in range(0, 250, 2)] + [(1002, None)]
    orders: dict[int, set[int]] = {}
    for order, product in lines:
        if product is not None:
            orders.setdefault(order, set()).add(product)
    single = Counter(p for own in orders.values() for p in own)
    pairs = Counter(pair for own in orders.values() for pair in combinations(sorted(own), 2))
    df = spark.createDataFrame(lines, "l_orderkey long, l_partkey long").repartition(4)
    found = {(r.product_a, r.product_b): r for r in products_bought_together(df, least, block=16).collect()}
    assert {k: r.orders_together for k, r in found.items()} == {k: n for k, n in pairs.items() if n >= least}
    for (a, b), r in found.items():
        assert (r.orders_a, r.orders_b) == (single[a], single[b])
        assert r.lift == pytest.approx(pairs[a, b] * len(orders) / (single[a] * single[b]))
