"""barsmith: market time-series and market-text analytics as Spark DataFrame jobs.

Every operator is a lazy ``DataFrame -> DataFrame`` function that handles all
symbols in one plan.  Ordered operators partition by the series key
(``symbol`` by default) and order by ``ts``; they count rows, not days.
"""

__all__ = ["session"]
