"""Session settings for running the warehouse on large data.

The jobs set no session configuration themselves; these are the settings
they are planned for, to be applied when a session is built::

    spark = tallyhouse.session.builder("warehouse").getOrCreate()
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution (runtime join choice
# from measured sizes, skew splitting, partition coalescing), partition sizes
# that fit executor memory, UTC session time.
RECOMMENDED: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(app_name: str, master: str | None = None,
            conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with ``RECOMMENDED`` settings, then ``conf`` (keys as Spark spells them)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = dict(RECOMMENDED)
    settings.update(conf or {})
    for key, value in settings.items():
        b = b.config(key, value)
    return b
