"""Surrogate keys and hashed identities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate key.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-hex MD5 of the values as text joined by '-', NULL written as a fixed token."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def sha256_hex(c: Column) -> Column:
    """Lower-hex SHA-256 of a text value."""
    return F.sha2(c, 256)
