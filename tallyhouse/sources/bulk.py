"""Bulk loading of the eight source tables from staged CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.csv_files import append_table, load_csv
from tallyhouse.sources.schemas import RAW_SCHEMAS


def bulk_load(spark: SparkSession, folders: dict[str, str], raw_dir: str) -> DataFrame:
    """Strictly load each table's CSV folder and append accepted tables under ``raw_dir``.

    Returns one report row per table: source_rows, rejected_rows, loaded_rows.
    A table with any rejected row appends nothing.
    """
    reports = []
    for name, folder in folders.items():
        result = load_csv(spark, name, folder, RAW_SCHEMAS[name], raw_dir)
        append_table(result.rows, f"{raw_dir.rstrip('/')}/{name}")
        reports.append(result.report)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
