"""Column profiles against exact values."""

from __future__ import annotations

import os

import pytest

from tallyhouse.plans.column_profiles import profile_columns, profile_raw_columns_job

from conftest import data_root, duckdb_with_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_equal_exact_values_and_distinct_counts_are_close(spark, folder):
    root = os.path.join(data_root(), folder)
    con = duckdb_with_tables(root)
    found = profile_raw_columns_job(spark, root).collect()
    assert len(found) == 61
    for r in found:
        c, kind = r.column_name, con.sql(f"select {r.column_name} from {r.table_name}").types[0]
        longest = f"max(length({c}))" if str(kind) == "VARCHAR" else "null"
        exact = con.sql(f"select count(*), count(*) - count({c}), cast(min({c}) as varchar), cast(max({c}) as varchar), {longest}, "
                        f"count(distinct {c}) from {r.table_name}").fetchall()[0]
        assert (r.row_count, r.null_count, r.min_value, r.max_value, r.max_length) == exact[:5], (r.table_name, c)
        assert abs(r.approx_distinct - exact[5]) <= max(1, 0.05 * exact[5])


def test_columns_of_nulls_and_empty_tables(spark):
    schema = "a string, b decimal(12,2), c date"
    for rows in ([], [(None, None, None)] * 3):
        for r in profile_columns(spark.createDataFrame(rows, schema), "t").collect():
            assert tuple(r)[2:] == (len(rows), len(rows), 0, None, None, None)


def test_distinct_counts_of_large_columns_are_close(spark):
    r = profile_columns(spark.range(400_000).repartition(5), "t").first()
    assert abs(r.approx_distinct - 400_000) < 20_000
