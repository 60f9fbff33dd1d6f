"""tripwire: account-takeover detection on Spark DataFrames.

The package turns login, payment-instrument and deposit tables into review
queues and monitoring tables.  Every job is a lazy DataFrame plan; nothing is
collected to the driver, and callers decide where results are written.

Sub-packages:

* ``sources``   -- declared table schemas, typed readers and idempotent sinks.
* ``functions`` -- column expressions (calendar gaps, distances, normalisation).
* ``operators`` -- reusable DataFrame operators (de-duplication, skew-safe
  previous-row lookup, time-bucketed range joins, graph links, sketches).
* ``plans``     -- the jobs built from those operators: detectors, audits,
  ingestion, profiles and calibration.
* ``streaming`` -- Structured Streaming versions of the detectors.
"""

__all__ = ["session"]
