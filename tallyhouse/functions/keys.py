"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part of a surrogate key, so NULL and '' hash differently.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the columns' text joined by ``-``, NULL parts as ``NULL_TOKEN``.

    ``concat_ws`` skips NULLs, so each part is coalesced first.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
