"""Customer spend tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier names and their lower spend limits, highest first.
TIER_LIMITS = [("VIP", 500000), ("GOLD", 200000), ("SILVER", 100000), ("BRONZE", 50000)]
DEFAULT_TIER = "STANDARD"


def customer_tier(revenue: str | Column, inclusive: bool = True) -> Column:
    """Tier of a spend amount; cents count, and NULL falls to ``STANDARD``.

    ``inclusive=True`` gives a tier from its limit on (``>=``), as the SQL tier
    function does; the lifetime-value mart uses strict limits (``>``).
    """
    value = F.col(revenue) if isinstance(revenue, str) else revenue
    expr = None
    for name, limit in TIER_LIMITS:
        cond = value >= F.lit(limit) if inclusive else value > F.lit(limit)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_TIER))
