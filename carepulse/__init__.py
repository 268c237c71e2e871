"""carepulse: clinical care-gap analytics on Apache Spark.

FHIR R4 bundles are flattened into raw resource tables, staged into typed
tables, summarised into a one-row-per-patient spine and turned into care-gap,
utilization and population-health marts, together with data-quality checks,
product-event validation and a calibrated gap-closure model on Spark ML.

Every operator is a plain function from DataFrames (and explicit parameters
such as ``as_of``) to a DataFrame, so the whole build is one Catalyst plan per
output table.
"""

from carepulse.config import Params

__all__ = ["Params"]
