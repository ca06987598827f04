"""Tables published as numbered versions in a folder, for merges on plain Parquet.

Version ``n`` lives in ``<root>/v=<n>`` with a small JSON manifest. A version
is written whole into a hidden staging folder and then renamed into place, so
a version folder that exists is complete, a replayed batch whose version
exists is skipped, and nothing is ever overwritten or deleted. Readers take
the highest version.

``VersionedTable`` keeps a full copy per version (for small tables);
``BucketedVersionedTable`` lays the table out in hash buckets of its key and
writes only the buckets a batch touched. Neither is a storage engine: both
are folders of Parquet files that any reader can open through the manifest.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.workspace import (
    COMPRESSION, STAGING, commit_folder, ensure_namespace, list_dirs, path_exists, read_text, run_id, write_text,
)

MANIFEST = "_manifest.json"
BUCKET = "_bucket"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def consumed_path(self, version: int) -> str:
        """Where the source files of the batch that made ``version`` are listed."""
        return f"{self.path(version)}/_consumed_files"

    def is_committed(self, version: int) -> bool:
        return path_exists(self.spark, self.path(version))

    def versions(self) -> list[int]:
        names = list_dirs(self.spark, self.root)
        return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def manifest(self, version: int) -> dict:
        return json.loads(read_text(self.spark, f"{self.path(version)}/{MANIFEST}"))

    def read(self, version: int | None = None) -> DataFrame:
        """A committed version (default: the latest), else the base table."""
        v = self.latest_version() if version is None else version
        if v is None:
            if self.base is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.base
        return self.spark.read.parquet(self.path(v))

    def _write_extras(self, staging: str, extras: dict[str, DataFrame] | None) -> None:
        for name, frame in (extras or {}).items():
            frame.write.parquet(f"{staging}/_{name}")

    def publish(self, df: DataFrame, version: int, manifest=None,
                extras: dict[str, DataFrame] | None = None) -> bool:
        """Write ``df`` as ``version`` unless it exists; True if this call published it.

        ``manifest`` is a dict, or a function returning one that is called
        after the rows are written (for counts gathered during the write).
        ``extras`` are written beside the rows as hidden ``_<name>`` folders.
        """
        def write(staging: str) -> None:
            df.write.parquet(staging)
            self._write_extras(staging, extras)
            content = manifest() if callable(manifest) else (manifest or {})
            write_text(self.spark, f"{staging}/{MANIFEST}", json.dumps(content, default=str))

        return commit_folder(self.spark, self.path(version), write)

    def repoint(self, view: str) -> DataFrame:
        """Point the session view ``view`` at the latest version."""
        df = self.read()
        df.createOrReplaceTempView(view)
        return df


class BucketedVersionedTable(VersionedTable):
    """A versioned table laid out in hash buckets of its key, rewritten bucket by bucket.

    Version ``n`` holds only the buckets its batch touched, in
    ``v=<n>/_bucket=<b>``; its manifest maps every bucket to the version
    holding its current rows. A merge reads and rewrites the touched buckets
    alone, so its cost follows the batch, not the table. The bucket list is at
    most ``buckets`` entries long, whatever the data size.

    With ``cluster_by``, one of the keys, the buckets are those of Spark's
    ``bucketBy`` on that column. Joins and aggregates by it then need no shuffle
    of the table, if it has as many buckets as the session has shuffle partitions.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 256,
                 base: DataFrame | None = None, cluster_by: str | None = None):
        super().__init__(spark, root, base)
        self.keys = keys
        self.buckets = buckets
        self.cluster_by = cluster_by

    def bucket_of(self):
        from pyspark.sql import functions as F

        if self.cluster_by:
            # The number that ``bucketBy`` gives a row.
            return F.pmod(F.hash(F.col(self.cluster_by)), F.lit(self.buckets)).cast("int")
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def bucket_path(self, version: int, bucket: int) -> str:
        return f"{self.path(version)}/{BUCKET}={bucket}"

    def layout(self, version: int | None = None) -> dict[int, int]:
        v = self.latest_version() if version is None else version
        if v is None:
            return {}
        return {int(b): int(src) for b, src in self.manifest(v).get("buckets", {}).items()}

    def _schema(self, version: int):
        from pyspark.sql import types as T

        return T.StructType.fromJson(json.loads(self.manifest(version)["schema"]))

    def read_buckets(self, buckets: list[int] | None = None, version: int | None = None) -> DataFrame:
        """Rows of the given buckets (default: all) as of ``version`` (default: latest)."""
        v = self.latest_version() if version is None else version
        if v is None:
            if self.base is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            if buckets is None:
                return self.base
            return self.base.filter(self.bucket_of().isin(list(buckets)))
        layout = self.layout(v)
        wanted = layout if buckets is None else {b: layout[b] for b in buckets if b in layout}
        schema = self._schema(v)
        if not wanted:
            return self.spark.createDataFrame([], schema)
        paths = [self.bucket_path(src, b) for b, src in sorted(wanted.items())]
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        # Spark reads a table's buckets from one folder; rows of several versions are read as plain files.
        if self.cluster_by is None or v is None or set(self.layout(v).values()) != {v}:
            return self.read_buckets(None, v)
        schema = self._schema(v)
        ensure_namespace(self.spark, STAGING)
        # Only a catalog entry tells Spark of the buckets. The rows stay readable without it.
        name = f"{STAGING}.clustered_{run_id().replace('-', '_')}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{self.cluster_by}`) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{self.path(v)}'")
        rows = self.spark.table(name).select(*schema.fieldNames())
        self.spark.sql(f"DROP TABLE {name}")
        return rows

    def _write_rows(self, df: DataFrame, path: str) -> None:
        writer = df.withColumn(BUCKET, self.bucket_of()).write.option("compression", COMPRESSION).partitionBy(BUCKET)
        if self.cluster_by is None:
            writer.parquet(path)
            return
        ensure_namespace(self.spark, STAGING)
        # Spark writes buckets only through the catalog; dropping the entry of an external table keeps its files.
        name = f"{STAGING}.clustered_{run_id().replace('-', '_')}"
        writer.bucketBy(self.buckets, self.cluster_by).format("parquet").option("path", path).saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")

    def publish_buckets(self, df: DataFrame, version: int, touched: list[int], manifest=None,
                        extras: dict[str, DataFrame] | None = None) -> bool:
        """Write ``df`` (rows of the touched buckets only) as ``version``; True if this call published it.

        ``df`` should lie by ``bucket_of``, or each task writes a file for every bucket. Buckets left empty by the batch drop out of the layout.
        """
        previous = self.layout()
        schema = df.schema

        def write(staging: str) -> None:
            self._write_rows(df, staging)
            present = {int(name.split("=", 1)[1]) for name in list_dirs(self.spark, staging)
                       if name.startswith(f"{BUCKET}=")}
            layout = dict(previous)
            for b in touched:
                if b in present:
                    layout[b] = version
                else:
                    layout.pop(b, None)
            self._write_extras(staging, extras)
            content = manifest() if callable(manifest) else dict(manifest or {})
            content["buckets"] = {str(b): v for b, v in sorted(layout.items())}
            content["schema"] = schema.json()
            write_text(self.spark, f"{staging}/{MANIFEST}", json.dumps(content, default=str))

        return commit_folder(self.spark, self.path(version), write)
