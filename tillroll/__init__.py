"""Customer value analytics for retail order lines, built on Spark DataFrames.

The package cleans and audits raw order lines, reports sales by month, country
and product, estimates and measures conversion funnels, scores customers by
recency, frequency and monetary value (RFM), checks the segments with K-Means,
and keeps these results current from streams.

Layout:

* ``functions``  – column helpers (rounding, text clean-up) and exact
  distributed order statistics.
* ``sources``    – table readers, CSV ingestion and report writers.
* ``operators``  – ``DataFrame -> DataFrame`` building blocks.
* ``plans``      – jobs that read the tables and compose operators.
* ``streaming``  – Structured Streaming jobs over the same logic.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
