"""Role-dependent masks for contact and account columns.

A mask maps (value, role) to the value the role may see. Admin roles see
values as stored, the analyst role sees partial values and every other role,
unknown ones included, sees constants or NULL. Masks are plain column
expressions, so a literal role folds each mask to one branch at planning time.

Masking is not access control: whoever can read the base files sees all
values. The boundary is the curated export plus storage permissions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that see unmasked values, and the role that sees partial values.
ADMIN_ROLES = ("ACCOUNTADMIN", "TPCH_ADMIN")
ANALYST_ROLE = "TPCH_ANALYST"

# Constants shown to every other role.
MASKED_EMAIL = "***@company.com"
MASKED_PHONE = "XX-XXX-XXX-XXXX"
MASKED_SSN = "***-**-****"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _role(role: str | Column) -> Column:
    return F.lit(role) if isinstance(role, str) else role


def is_admin(role: str | Column) -> Column:
    return _role(role).isin(*ADMIN_ROLES)


def is_analyst(role: str | Column) -> Column:
    return _role(role) == F.lit(ANALYST_ROLE)


def mask_email(email: str | Column, role: str | Column) -> Column:
    """Analyst: first two characters, ``***`` and the domain (short local parts stay)."""
    value = _col(email)
    return (
        F.when(is_admin(role), value)
        .when(is_analyst(role), F.regexp_replace(value, r"^([^@]{2})[^@]+", "$1***"))
        .otherwise(F.lit(MASKED_EMAIL))
    )


def mask_phone(phone: str | Column, role: str | Column) -> Column:
    """Analyst: ``XXX-XXX-`` and the last four characters."""
    value = _col(phone)
    return (
        F.when(is_admin(role), value)
        .when(is_analyst(role), F.concat(F.lit("XXX-XXX-"), F.right(value, F.lit(4))))
        .otherwise(F.lit(MASKED_PHONE))
    )


def mask_ssn(ssn: str | Column, role: str | Column) -> Column:
    """Only admins see the identifier."""
    return F.when(is_admin(role), _col(ssn)).otherwise(F.lit(MASKED_SSN))


def mask_balance(balance: str | Column, role: str | Column) -> Column:
    """Analyst: 1000 below 1000, else rounded down to a multiple of 1000; others NULL."""
    value = _col(balance)
    bucket = F.when(value < F.lit(1000), F.lit(1000)).otherwise(F.floor(value / F.lit(1000)) * F.lit(1000))
    return (
        F.when(is_admin(role), value)
        .when(is_analyst(role), F.when(value.isNotNull(), bucket.cast("decimal(12,2)")))
        .otherwise(F.lit(None).cast("decimal(12,2)"))
        .cast("decimal(12,2)")
    )


# Column -> mask, as bound to the sensitive customer table.
CUSTOMER_POLICIES = {
    "email": mask_email,
    "c_phone": mask_phone,
    "ssn_last_9": mask_ssn,
    "c_acctbal": mask_balance,
}


def apply_masking(df, role: str | Column, policies=None):
    """Replace each policy column of ``df`` with its masked value for ``role``."""
    policies = CUSTOMER_POLICIES if policies is None else policies
    return df.withColumns({c: mask(c, role) for c, mask in policies.items() if c in df.columns})
