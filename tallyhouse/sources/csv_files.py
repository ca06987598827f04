"""Bulk loading of CSV files into typed raw tables.

Files have one header line, comma delimiters, optional ``"`` quoting with
doubled quotes inside (a bare empty field is NULL, ``""`` the empty string),
and optional gzip compression detected from the file
extension. A file is read by one task, as gzip files and quoted line breaks do
not split, so a large table should come in several files. Fields bind to the declared schema by position.

Strict loading (``load_csv``) rejects a row with a wrong field count, a value
that fails its cast or text longer than its declared length, and a table with
any rejected row loads nothing. Every column is parsed: the rows are written
once to a validation folder before they are counted, since counting alone
would let the CSV reader skip unparsed columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.sources.schemas import TEXT_LENGTHS
from tallyhouse.workspace import run_id

CORRUPT = "_corrupt_record"


def csv_reader(spark: SparkSession, schema: T.StructType, mode: str = "PERMISSIVE"):
    return (
        spark.read.format("csv").schema(schema)
        .option("header", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        # A bare empty field is NULL, a quoted empty one the empty string.
        .option("nullValue", "\\N")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", mode)
    )


# Rows of one written CSV file. A file with quoted line breaks, or a gzipped one, is read by a single task.
FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, gzip: bool = False, file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as CSV files, each with a header, into the new folder ``path``; NULL as an empty field.

    Every task writes its own rows, in files of at most ``file_rows``, so that
    a large table is written and loaded again in parallel.
    """
    writer = (
        df.write.option("maxRecordsPerFile", file_rows).option("header", "true").option("quote", '"')
        .option("escape", '"').option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    )
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)


def over_long(schema: T.StructType, lengths: dict[str, int]) -> F.Column:
    checks = [
        F.coalesce(F.length(F.col(f.name)) > F.lit(lengths[f.name]), F.lit(False))
        for f in schema.fields if isinstance(f.dataType, T.StringType) and f.name in lengths
    ]
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


@dataclass
class LoadResult:
    table_name: str
    report: DataFrame  # one row: table_name, source_rows, rejected_rows, loaded_rows
    rows: DataFrame    # the accepted rows (empty when the table was rejected)


def load_csv(spark: SparkSession, table_name: str, path: str, schema: T.StructType, work_dir: str,
             lengths: dict[str, int] | None = None, partitions: int | None = None) -> LoadResult:
    """Strictly load the CSV files at ``path`` with ``schema``; reject the table on any bad row."""
    lengths = TEXT_LENGTHS if lengths is None else lengths
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    parsed = csv_reader(spark, with_corrupt).option("columnNameOfCorruptRecord", CORRUPT).load(path)
    if partitions:
        parsed = parsed.repartition(partitions)
    checked = parsed.withColumn("_rejected", F.col(CORRUPT).isNotNull() | over_long(schema, lengths))
    validation = f"{work_dir.rstrip('/')}/_validated/{table_name}-{run_id()}"
    checked.select(*[f.name for f in schema.fields], "_rejected").write.parquet(validation)
    validated = spark.read.parquet(validation)
    report = validated.agg(
        F.count(F.lit(1)).alias("source_rows"), F.count_if(F.col("_rejected")).alias("rejected_rows")
    ).select(
        F.lit(table_name).alias("table_name"), "source_rows", "rejected_rows",
        F.when(F.col("rejected_rows") == 0, F.col("source_rows")).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"),
    )
    any_rejected = validated.filter(F.col("_rejected")).limit(1).count() > 0
    rows = validated.filter(F.lit(not any_rejected)).drop("_rejected")
    return LoadResult(table_name, report, rows)


def load_csv_lenient(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read fields as text, tolerating a wrong field count (missing NULL, extra dropped), then cast.

    A failed cast still raises, as the casts are ANSI casts.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = csv_reader(spark, as_text).load(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_ingest_metadata(df: DataFrame, stage_uri: str, at=None) -> DataFrame:
    """Add ``file_name`` (the source file below ``stage_uri``) and ``ingestion_time`` (default: now).

    ``df`` must come straight from a file read, whose rows carry file metadata.
    ``current_timestamp`` is one value per query, so rows of one load tie.
    """
    from tallyhouse.sources.stage import relative_name

    loaded = F.current_timestamp() if at is None else F.lit(at)
    return df.select(
        "*",
        relative_name(F.col("_metadata.file_path"), stage_uri.rstrip("/")).alias("file_name"),
        loaded.cast("timestamp_ntz").alias("ingestion_time"),
    )


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append rows to the Parquet table at ``path`` and return a reader of the whole table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)
