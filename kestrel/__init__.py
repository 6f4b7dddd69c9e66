"""kestrel: retail, wine-measurement and tick-stream analytics as Spark DataFrame jobs.

Every operator is a plain function from DataFrame(s) to a DataFrame, so jobs
compose with ``df.transform``.  Column names and thresholds are parameters.
Only scalars, model summaries and small listings ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "sources", "streaming", "ml", "plans"]
