"""Run parameters shared by every operator.

Nothing reads the wall clock: the analysis date ``as_of`` and the build stamp
``run_ts`` are always explicit, so a rebuild with the same inputs and
parameters gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column


@dataclass(frozen=True)
class Params:
    # Analysis date: windows and "days since" are measured against it. A column gives every
    # patient a date of their own.
    as_of: dt.date | Column = dt.date(2026, 7, 1)
    # Build timestamp stamped on mart rows and on ingested rows.
    run_ts: dt.datetime = dt.datetime(2026, 7, 1, 6, 0, 0)
    # A measure is overdue when its last result is at least this many days old.
    gap_days: int = 365
    # Measures with a number of days of their own, by condition type.
    measure_gap_days: Mapping[str, int] = field(default_factory=dict)
    # CSV or Parquet file with the chronic-condition codes; None takes the input table.
    code_set: str | None = None
    # Utilization and medication windows look back this many months.
    lookback_months: int = 12
    # An inpatient stay starting this many days after the previous discharge
    # is a readmission.
    readmission_days: int = 30
    # Probability at or above which a score is flagged.
    threshold: float = 0.65
    # Stale-patient refresh: age in hours and batch size.
    stale_hours: int = 23
    stale_limit: int = 5000
    # Outreach worklist size per care-gap type.
    outreach_k: int = 100
    # Customer the product events are emitted for.
    customer_id: str = "carepulse"
    seed: int = 42
    # Scoped loads: inclusive clinical date range (None, the default, leaves that side open).
    scope_from: dt.date | None = None
    scope_to: dt.date | None = None

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)


DEFAULT = Params()
