"""tallyhouse: a star-schema sales warehouse built from Spark DataFrame jobs.

The package loads CSV files in bulk or as they arrive, merges change feeds into
current tables, models order lines as a star schema, computes sales marts and
customer analytics, profiles and tests the data, and publishes role-masked
views. Every job is a composition of Spark DataFrame operators.

Sub-packages:

* ``sources``   – declared schemas, table readers, CSV loading, stage files
* ``functions`` – column functions: surrogate keys, tiers, validators, masks
* ``operators`` – general DataFrame operators: junk dimensions, merges, checks
* ``plans``     – the warehouse itself: staging, star, marts, quality, sharing
* ``streaming`` – continuous file ingestion and continuous merges
"""

__version__ = "0.1.0"
