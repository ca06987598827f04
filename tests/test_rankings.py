"""Top-k reports against brute-force rankings on hand-built rows with ties, shared names and NULLs."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from tallyhouse.plans.marts import top_customers_by_spend
from tallyhouse.plans.profiling import top_products


def test_top_products_merges_names_and_breaks_ties_by_name(spark):
    # Made-up products: two share a name, one has no name, one is missing from the dimension.
    products = [(1, "bolt"), (2, "nut"), (3, "bolt"), (4, "washer"), (5, None), (6, "gear"), (7, "axle")]
    lines = [1, 1, 2, 2, 2, 3, 4, 4, 4, 5, 5, 5, 6, 6, 6, 7, 9, 9, 9]
    dim = spark.createDataFrame(products, "product_key long, product_name string")
    fact = spark.createDataFrame([(k,) for k in lines], "product_key long")

    names = dict(products)
    counts = Counter(names.get(k) for k in lines)
    # Count descending, then name ascending with NULL last.
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:4]

    got = [(r.rank_no, r.product_name, r.product_count) for r in top_products(fact, dim, n=4).collect()]
    assert got == [(i + 1, name, n) for i, (name, n) in enumerate(expected)]
    # "bolt" is products 1 and 3 together; three names tie at three lines and sort by name.
    assert got[0] == (1, None, 6)
    assert got[1] == (2, "bolt", 3)
    assert [g[1] for g in got[1:]] == ["bolt", "gear", "nut"]


def test_top_customers_ties_by_key_and_skips_null_spend(spark):
    # Made-up customers: equal spend on several keys, a NULL spend and a NULL key.
    rows = [
        (5, "e", "GOLD", Decimal("100.00")), (2, "b", "GOLD", Decimal("100.00")),
        (9, "i", "VIP", Decimal("250.50")), (1, "a", "SILVER", Decimal("10.00")),
        (7, "g", "GOLD", Decimal("100.00")), (3, "c", None, None), (None, "x", "VIP", Decimal("999.00")),
    ]
    ltv = spark.createDataFrame(
        rows, "customer_key long, customer_name string, customer_tier string, total_spent decimal(18,2)"
    )
    kept = [r for r in rows if r[0] is not None and r[3] is not None]
    expected = sorted(kept, key=lambda r: (-r[3], r[0]))[:3]

    got = [tuple(r) for r in top_customers_by_spend(ltv, k=3).collect()]
    assert got == [(i + 1, *r) for i, r in enumerate(expected)]
    assert [g[1] for g in got] == [9, 2, 5]
