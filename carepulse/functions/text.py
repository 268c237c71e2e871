"""Text helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(c: Column | str) -> Column:
    """Trim surrounding spaces and turn the empty string into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.trim(c), F.lit(""))


def strip_patient_prefix(reference: Column) -> Column:
    """Patient id of a ``Patient/<id>`` reference: every ``Patient/`` removed, '' if absent."""
    return F.coalesce(F.replace(reference, F.lit("Patient/"), F.lit("")), F.lit(""))


def contains_any(c: Column, terms: Iterable[str]) -> Column:
    """Three-valued substring test: NULL for NULL input, else true if any term occurs."""
    result = None
    for term in terms:
        test = c.contains(term)
        result = test if result is None else (result | test)
    # ``a | b`` is false only when every test is false and NULL only for NULL input.
    return result
