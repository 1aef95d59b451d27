"""Column expressions for detecting, generalizing and masking PII."""

from __future__ import annotations

import secrets
import string
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    rand,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    transform,
    translate,
    trunc,
)

from fallow.functions.dates import format_pg_timestamp

# Matches a maximal run of email address characters containing an '@'. The lookbehind and the
# possessive quantifiers keep matching linear on long runs without an '@'.
EMAIL_TOKEN = r"(?<![A-Za-z0-9._+@-])[A-Za-z0-9._+-]*+@[A-Za-z0-9._+@-]*+"


def tombstone_name(
    account_id: Column | str, marker: str, erased_at: datetime
) -> Column:
    """The name of an erased account, such as ``7-PURGED-2024-02-29 12:00:00+00``."""
    return concat(account_id, lit(f"-{marker}-{format_pg_timestamp(erased_at)}"))


def generalize_dob(dob: Column | str) -> Column:
    """Truncate a date of birth to 1 January of its year."""
    return trunc(dob, "year")


def random_password() -> Column:
    """Generate a random number in [0, 1) as a string, with a new secret seed on every call."""
    return format_string("%.17f", rand(secrets.randbits(62)))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. ``lower`` would also convert the Kelvin sign to 'k'."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_email_tokens(text: Column | str) -> Column:
    """Extract candidate email addresses, lowercased and stripped of trailing dots."""
    tokens = regexp_extract_all(text, lit(EMAIL_TOKEN), 0)
    return transform(tokens, lambda token: ascii_lower(rtrim(token, lit("."))))


def mask_emails(text: Column | str, mask: str = "[email]") -> Column:
    """Replace every candidate email address with ``mask``, preserving trailing dots."""
    return regexp_replace(text, EMAIL_TOKEN.removesuffix("+") + r"(?<!\.)", mask)
