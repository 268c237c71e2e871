"""Column helpers: cleaning, lenient parsing, calendar arithmetic, rounding and keys.

All helpers are built from Spark's own expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from carepulse.functions.text import clean, strip_patient_prefix, contains_any
from carepulse.functions.time import (
    parse_timestamp, parse_date, days_between, hour_boundaries, epoch_micros,
    months_before, timestamp_literal, iso_text,
)
from carepulse.functions.numeric import round_ratio, round_half_even
from carepulse.functions.keys import surrogate_key, sha256_hex

__all__ = [
    "clean", "strip_patient_prefix", "contains_any",
    "parse_timestamp", "parse_date", "days_between", "hour_boundaries", "epoch_micros",
    "months_before", "timestamp_literal", "iso_text", "round_ratio", "round_half_even", "surrogate_key", "sha256_hex",
]
