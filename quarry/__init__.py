"""quarry: Spark DataFrame jobs for text ranking, Q&A clustering, survey cohorts,
word-list n-grams and keyed user lookups.

Every operator is a function from DataFrames to a DataFrame built only from Spark's
own expressions, so Catalyst can push filters and projections into the scans and
the work stays inside whole-stage code generation.  Jobs in ``quarry.plans`` take a
session and the folder that holds the input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
