"""Company-registry data lake on Spark.

Loads the public company-registry extracts (headerless ``;``-separated
ISO-8859-1 shards) into trusted and refined Parquet zones, keeps the
multi-release feed reducible to current state, and computes indicator and
data-quality tables from it, all as DataFrame plans.

Subpackages:

* ``functions``  – Column -> Column scalars (date, money, code decoding, keys).
* ``sources``    – scans: CSV shards, ZIP archives, file listings, index pages.
* ``operators``  – DataFrame -> DataFrame building blocks (current state,
  lookups, graph components, reachability).
* ``plans``      – the jobs: dataset loads, analytics, ingestion, history.
* ``streaming``  – Structured Streaming versions of the landing jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
