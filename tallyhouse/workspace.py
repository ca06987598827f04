"""Where jobs keep their outputs: catalog namespaces, run folders and small files.

Jobs write tables through the catalog (``saveAsTable``) and keep versioned
tables, stream checkpoints and exports under a shared folder. The shared folder
is the one the cluster names in ``spark.checkpoint.dir``; when that is unset the
session's warehouse folder is used. File access goes through Hadoop's
FileSystem API so that the same code runs on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

STAGING = "staging"
ANALYTICS = "analytics"

# Hashed keys and comments take much less room so than by the default, snappy.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_shared"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root; never reused."""
    return f"{shared_root(spark)}/{job}/{run_id()}"


def ensure_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_location(spark: SparkSession, name: str, namespace: str = ANALYTICS) -> str:
    """A fresh folder for one build of a stored table: ``<warehouse>/<namespace>.db/<name>/build-<id>``."""
    base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{namespace}.db/{name}"
    return f"{base}/build-{run_id()}"


def save_table(df: DataFrame, name: str, namespace: str = ANALYTICS) -> DataFrame:
    """Create or replace a catalog table from ``df`` and return a reader of the stored rows.

    Each build writes a new folder and the catalog entry is pointed at it, so
    the table is replaced whether or not this session's catalog knew it and
    no earlier build's files are touched. Only tables this function registers
    (external ones) are replaced. The returned DataFrame reads the written
    table, so later steps reuse the stored rows instead of recomputing the plan.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    full = f"{namespace}.{name}"
    location = table_location(spark, name, namespace)
    df.write.option("compression", COMPRESSION).parquet(location)
    if spark.catalog.tableExists(full):
        kind = spark.catalog.getTable(full).tableType
        if kind not in ("EXTERNAL", "TEMPORARY", "VIEW"):
            raise ValueError(f"{full} is a {kind.lower()} table; it is not replaced")
        if spark.table(full).schema == spark.read.parquet(location).schema:
            # One step, so other sessions can read the table all the time.
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            spark.catalog.refreshTable(full)
            return spark.table(full)
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(full, path=location, source="parquet")
    return spark.table(full)


def save_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing its rows (a session view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (atomic on file systems with atomic rename); False if ``dst`` exists."""
    fs, hsrc = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    hdst = jvm.org.apache.hadoop.fs.Path(dst)
    if fs.exists(hdst):
        return False
    fs.mkdirs(hdst.getParent())
    return bool(fs.rename(hsrc, hdst))


def commit_folder(spark: SparkSession, target: str, write) -> bool:
    """Publish a folder exactly once: ``write(staging)`` fills a fresh hidden folder, then it is renamed.

    The staging folder sits beside ``target`` under ``_staging`` (hidden from
    readers of the parent folder). Returns False, writing nothing, when
    ``target`` already exists; a concurrent or replayed writer that loses the
    rename leaves only its hidden staging folder behind.
    """
    if path_exists(spark, target):
        return False
    parent, leaf = target.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging/{leaf}-{uuid.uuid4().hex[:12]}"
    write(staging)
    return rename(spark, staging, target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small manifest or marker file; an existing file is never replaced."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
