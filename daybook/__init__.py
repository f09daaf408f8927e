"""Daybook: account-lifecycle analytics on Spark.

Builds a tested warehouse around a dense account-by-day fact table from four raw event tables
(accounts created, closed, reopened, and daily transaction counts), updates it incrementally, and
provides queries on activity, retention and closures.
"""

__version__ = "0.1.0"
