"""Sensitive customer data, role-masked views, curated public views and exports.

The masked view is bound to the session's reading role (a SQL session
variable), so every query through it is masked for whoever reads it, and the
role never comes from the data. Only the curated views are exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.masking import apply_masking
from tallyhouse.functions.sql import (
    ROLE_VARIABLE, declare_role, register_masking_functions, register_sql_functions, set_role,
)
from tallyhouse.functions.validators import validate_phone
from tallyhouse.plans import staging, star
from tallyhouse.sources.tables import Sources
from tallyhouse.workspace import run_id, save_table, shared_root, write_text

# Roles for which role-dependent views are shown side by side.
SHOWN_ROLES = ["TPCH_ADMIN", "TPCH_ANALYST", "TPCH_VIEWER"]
SHARE_CONSUMER_ROLE = "TPCH_VIEWER"
EMAIL_DOMAIN = "company.com"
SSN_FACTOR = 123456789
SSN_MODULUS = 10 ** 9

SENSITIVE_COLUMNS = [
    "c_custkey", "c_name", "c_address", "c_phone", "c_acctbal", "nation", "region",
    "c_mktsegment", "email", "ssn_last_9",
]
MASKED_COLUMNS = ["c_custkey", "c_name", "nation", "email", "c_phone", "ssn_last_9", "c_acctbal"]
PUBLIC_COLUMNS = ["c_custkey", "c_name", "c_address", "nation", "region", "c_mktsegment"]


def derived_email(key: F.Column) -> F.Column:
    return F.concat(F.lit("customer_"), key.cast("string"), F.lit("@" + EMAIL_DOMAIN))


def ssn_last_9(key: F.Column) -> F.Column:
    """|key x 123456789 mod 10^9|, zero-padded to 9; the key is reduced first to avoid overflow."""
    reduced = (key % F.lit(SSN_MODULUS)) * F.lit(SSN_FACTOR) % F.lit(SSN_MODULUS)
    return F.lpad(F.abs(reduced).cast("string"), 9, "0")


def customer_sensitive(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Customers with a known nation in a known region, plus email and identifier."""
    n = nation.select(F.col("n_nationkey"), F.col("n_name").alias("nation"), F.col("n_regionkey"))
    r = region.select(F.col("r_regionkey"), F.col("r_name").alias("region"))
    joined = (
        customer.join(F.broadcast(n), customer["c_nationkey"] == n["n_nationkey"], "inner")
        .join(F.broadcast(r), F.col("n_regionkey") == r["r_regionkey"], "inner")
    )
    return joined.select(
        "c_custkey", "c_name", "c_address", "c_phone", "c_acctbal", "nation", "region",
        "c_mktsegment", derived_email(F.col("c_custkey")).alias("email"),
        ssn_last_9(F.col("c_custkey")).alias("ssn_last_9"),
    )


def bind_masked_view(sensitive: DataFrame, name: str = "customer_sensitive_masked",
                     default_role: str | None = None) -> str:
    """Publish ``name``: the sensitive table with its masks bound to the session role.

    The view is defined in SQL over the session variable, so it follows
    ``set_role`` on every read. Binding declares the variable afresh with
    ``default_role`` (NULL: every column fully masked until a role is set).
    """
    spark = sensitive.sparkSession
    register_masking_functions(spark)
    declare_role(spark, default_role)
    base = f"{name}_base"
    sensitive.createOrReplaceTempView(base)
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT c_custkey, c_name, c_address, "
        f"mask_phone(c_phone, {ROLE_VARIABLE}) AS c_phone, "
        f"mask_balance(c_acctbal, {ROLE_VARIABLE}) AS c_acctbal, nation, region, c_mktsegment, "
        f"mask_email(email, {ROLE_VARIABLE}) AS email, "
        f"mask_ssn(ssn_last_9, {ROLE_VARIABLE}) AS ssn_last_9 FROM {base}"
    )
    return name


def masked_customers(sensitive: DataFrame, roles: list[str] = SHOWN_ROLES) -> DataFrame:
    """The masked view as each role reads it, one block of rows per role."""
    spark = sensitive.sparkSession
    view = bind_masked_view(sensitive)
    parts = []
    for role in roles:
        set_role(spark, role)
        parts.append(spark.table(view).select(F.lit(role).alias("role"), *MASKED_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_public(sensitive: DataFrame) -> DataFrame:
    return sensitive.select(*PUBLIC_COLUMNS)


def customer_summary(sensitive: DataFrame, role: str) -> DataFrame:
    """Per nation: customers and the mean of the balance as masked for ``role``."""
    masked = apply_masking(sensitive, role)
    return masked.groupBy("nation").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("c_acctbal").cast("decimal(16,6)").alias("avg_acctbal_range"),
    )


def customer_summary_by_role(sensitive: DataFrame, roles: list[str] = SHOWN_ROLES) -> DataFrame:
    """``customer_summary`` for several roles from one scan: each row is tagged with every role."""
    tagged = sensitive.withColumn("role", F.explode(F.array(*[F.lit(r) for r in roles])))
    masked = apply_masking(tagged, F.col("role"))
    return masked.groupBy("role", "nation").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("c_acctbal").cast("decimal(16,6)").alias("avg_acctbal_range"),
    )


def export_share(views: dict[str, DataFrame], path: str) -> DataFrame:
    """Write each curated view as a new export under ``path`` and list what was exported.

    Each export run writes ``path/<run>/<name>`` and then the marker
    ``path/_latest/<run>``; the newest marker names the current export, which
    replaces earlier ones for readers while leaving their files in place.
    Only the views passed in are written; the base table is never exported.
    """
    spark = next(iter(views.values())).sparkSession
    run = run_id()
    rows = []
    for name, df in views.items():
        target = f"{path.rstrip('/')}/{run}/{name}"
        df.write.parquet(target)
        written = spark.read.parquet(target)
        rows.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset_name"), "row_count",
            F.lit(",".join(written.columns)).alias("column_list"),
        ))
    write_text(spark, f"{path.rstrip('/')}/_latest/{run}", ",".join(views))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def validate_contacts(customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Phone and email validity for customers (derived email) and suppliers, via SQL functions."""
    register_sql_functions(customer.sparkSession)
    parties = customer.select(
        F.lit("customer").alias("party"), F.col("c_custkey").alias("party_key"),
        F.col("c_phone").alias("phone"), derived_email(F.col("c_custkey")).alias("email"),
    ).unionByName(supplier.select(
        F.lit("supplier").alias("party"), F.col("s_suppkey").alias("party_key"),
        F.col("s_phone").alias("phone"), F.lit(None).cast("string").alias("email"),
    ))
    return parties.withColumns({
        "is_phone_valid": F.call_function("udf_validate_phone", F.col("phone")),
        "is_email_valid": F.call_function("udf_validate_email", F.col("email")),
    })


def contact_quality_by_nation(dim_customer: DataFrame) -> DataFrame:
    phone = F.col("customer_phone")
    valid = validate_phone(phone)
    return (
        dim_customer.groupBy("nation_name")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(phone.isNotNull() & valid).alias("valid_phones"),
            F.count_if(phone.isNotNull() & ~valid).alias("invalid_phones"),
            F.count_if(phone.isNull()).alias("missing_phones"),
        )
        .withColumn("valid_share", F.col("valid_phones").cast("double") / F.col("customers"))
    )


# Jobs over the raw tables in ``root``.

def _sensitive(src: Sources) -> DataFrame:
    return customer_sensitive(src["raw_customer"], src["raw_nation"], src["raw_region"])


def customer_sensitive_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the sensitive customer table."""
    return save_table(_sensitive(Sources(spark, root)), "customer_sensitive")


def masked_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return masked_customers(_sensitive(Sources(spark, root)))


def customer_public_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_public(_sensitive(Sources(spark, root)))


def customer_summary_by_role_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_summary_by_role(_sensitive(Sources(spark, root)))


def secure_share_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the two curated views for the consumer role to the shared export folder."""
    sensitive = _sensitive(Sources(spark, root))
    views = {
        "customer_public": customer_public(sensitive),
        "customer_summary": customer_summary(sensitive, SHARE_CONSUMER_ROLE),
    }
    return export_share(views, f"{shared_root(spark)}/exports/{SHARE_CONSUMER_ROLE.lower()}")


def validate_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return validate_contacts(src["raw_customer"], src["raw_supplier"])


def contact_quality_by_nation_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    stg = staging.stg_customer(src["raw_customer"], src["raw_nation"], src["raw_region"])
    return contact_quality_by_nation(star.dim_customer(stg))
