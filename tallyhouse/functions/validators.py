"""Contact validators: phone numbers and e-mail addresses.

Patterns are anchored with ``\\A`` and ``\\z`` so a trailing line break fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A phone number is 10 to 15 ASCII digits and nothing else.
PHONE_PATTERN = r"\A[0-9]{10,15}\z"
# Local part, '@', domain, a literal dot and a top-level domain of 2+ letters.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def validate_phone(phone: str | Column) -> Column:
    """True when the whole value is 10 to 15 ASCII digits; NULL for NULL."""
    return _col(phone).rlike(PHONE_PATTERN)


def validate_email(email: str | Column) -> Column:
    """True for a well-formed address (``user@localhost`` fails); NULL for NULL."""
    return _col(email).rlike(EMAIL_PATTERN)


def validate_contacts(df, phone: str = "phone", email: str = "email"):
    """Add ``is_phone_valid`` and ``is_email_valid`` to a table."""
    return df.withColumns(
        {"is_phone_valid": validate_phone(phone), "is_email_valid": validate_email(email)}
    )
