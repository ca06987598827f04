"""RFM scores against exact quintiles, on hand-built customers and on the test tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import numpy as np

from tallyhouse.plans.marts import RFM_AS_OF, customer_rfm_scores, rfm_segments
from tallyhouse.sources.tables import Sources

from conftest import data_root


def _exact_score(values, x, reverse=False):
    xs = sorted(values)
    n = len(xs)
    cuts = [xs[max(0, math.ceil(q * n) - 1)] for q in (0.2, 0.4, 0.6, 0.8)]
    s = 1 + sum(1 for c in cuts if x > c)
    return 6 - s if reverse else s


def test_scores_match_exact_quintiles_on_distinct_values(spark):
    # Made-up customers with distinct recency, frequency and spend.
    rows = [(k, f"c{k}", k * 3 % 101, 1 + k, Decimal(k * 7 % 97) * 100) for k in range(1, 101)]
    rfm = spark.createDataFrame(rows, "c_custkey long, c_name string, recency_days int, frequency long, "
                                      "monetary decimal(22,2)")
    rfm = rfm.unionByName(spark.createDataFrame([(0, "never", 0, 0, Decimal(0))], rfm.schema))
    got = {r["c_custkey"]: r for r in rfm_segments(rfm).collect()}
    assert 0 not in got and len(got) == 100
    rec = [r[2] for r in rows]
    freq = [r[3] for r in rows]
    money = [r[4] for r in rows]
    for k, _, recency, frequency, monetary in rows:
        row = got[k]
        assert row["r_score"] == _exact_score(rec, recency, reverse=True)
        assert row["f_score"] == _exact_score(freq, frequency)
        assert row["m_score"] == _exact_score(money, monetary)
        assert row["rfm_score"] == f"{row['r_score']}{row['f_score']}{row['m_score']}"


def test_segments_follow_scores(spark):
    rfm = customer_rfm_scores(*[Sources(spark, os.path.join(data_root(), "sf0.01"))[t]
                                for t in ("raw_customer", "raw_orders")], as_of=RFM_AS_OF)
    out = rfm_segments(rfm).collect()
    assert out and all(1 <= r[c] <= 5 for r in out for c in ("r_score", "f_score", "m_score"))
    for r in out:
        rs, fs, ms = r["r_score"], r["f_score"], r["m_score"]
        expect = ("champions" if rs >= 4 and fs >= 4 and ms >= 4 else "loyal" if rs >= 3 and fs >= 3
                  else "new_or_promising" if rs >= 4 and fs <= 2 else "at_risk" if rs <= 2 and fs >= 3
                  else "hibernating" if rs <= 2 and fs <= 2 else "needs_attention")
        assert r["segment"] == expect
    by_money = sorted(out, key=lambda r: r["monetary"])
    assert all(a["m_score"] <= b["m_score"] for a, b in zip(by_money, by_money[1:]))
    assert np.mean([r["m_score"] for r in out]) > 2
