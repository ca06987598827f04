"""SQL-callable versions of the warehouse's column functions.

``register_sql_functions`` creates temporary SQL functions; Spark inlines their
bodies into the calling plan, so they run as ordinary expressions. Their
results equal those of the column functions of the same name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.functions.masking import ADMIN_ROLES, ANALYST_ROLE, MASKED_EMAIL, MASKED_PHONE, MASKED_SSN
from tallyhouse.functions.tiers import DEFAULT_TIER, TIER_LIMITS
from tallyhouse.functions.validators import EMAIL_PATTERN, PHONE_PATTERN

ROLE_VARIABLE = "tallyhouse_role"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _tier_body(arg: str) -> str:
    cases = " ".join(f"WHEN {arg} >= {limit} THEN '{name}'" for name, limit in TIER_LIMITS)
    return f"CASE {cases} ELSE '{DEFAULT_TIER}' END"


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create ``udf_customer_tier``, ``udf_validate_phone`` and ``udf_validate_email``."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION udf_customer_tier(revenue DECIMAL(38,2)) "
        f"RETURNS STRING RETURN {_tier_body('revenue')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION udf_validate_phone(phone STRING) "
        f"RETURNS BOOLEAN RETURN phone RLIKE {_sql_string(PHONE_PATTERN)}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION udf_validate_email(email STRING) "
        f"RETURNS BOOLEAN RETURN email RLIKE {_sql_string(EMAIL_PATTERN)}"
    )
    return ["udf_customer_tier", "udf_validate_phone", "udf_validate_email"]


def register_masking_functions(spark: SparkSession) -> list[str]:
    """Create SQL masks taking (value, role), the same rules as ``functions.masking``."""
    admins = ", ".join(_sql_string(r) for r in ADMIN_ROLES)
    analyst = _sql_string(ANALYST_ROLE)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION mask_email(v STRING, r STRING) RETURNS STRING RETURN "
        f"CASE WHEN r IN ({admins}) THEN v WHEN r = {analyst} THEN "
        f"regexp_replace(v, {_sql_string('^([^@]{2})[^@]+')}, {_sql_string('$1***')}) "
        f"ELSE {_sql_string(MASKED_EMAIL)} END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION mask_phone(v STRING, r STRING) RETURNS STRING RETURN "
        f"CASE WHEN r IN ({admins}) THEN v WHEN r = {analyst} THEN concat('XXX-XXX-', right(v, 4)) "
        f"ELSE {_sql_string(MASKED_PHONE)} END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION mask_ssn(v STRING, r STRING) RETURNS STRING RETURN "
        f"CASE WHEN r IN ({admins}) THEN v ELSE {_sql_string(MASKED_SSN)} END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION mask_balance(v DECIMAL(12,2), r STRING) "
        "RETURNS DECIMAL(12,2) RETURN "
        f"CAST(CASE WHEN r IN ({admins}) THEN v WHEN r = {analyst} THEN "
        "CASE WHEN v IS NULL THEN NULL WHEN v < 1000 THEN 1000 ELSE floor(v / 1000) * 1000 END "
        "ELSE NULL END AS DECIMAL(12,2))"
    )
    return ["mask_email", "mask_phone", "mask_ssn", "mask_balance"]


def declare_role(spark: SparkSession, default: str | None = None) -> None:
    """Declare the session's reading role, read by masked views at query time."""
    value = "CAST(NULL AS STRING)" if default is None else _sql_string(default)
    spark.sql(f"DECLARE OR REPLACE VARIABLE {ROLE_VARIABLE} STRING DEFAULT {value}")


def set_role(spark: SparkSession, role: str) -> None:
    """Switch the session's reading role; masked views follow on their next read."""
    spark.sql(f"SET VAR {ROLE_VARIABLE} = {_sql_string(role)}")
