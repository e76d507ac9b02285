"""aidlens: how business-aid money is spread over time, territory and sector, on Spark.

The package turns raw payment lines and cumulative snapshot feeds into typed facts,
then into chart-ready series: per period, the five largest business sectors of a
territory and one remainder row for all other sectors.

Layout:

- ``functions``: column expressions (missing-value tokens, strict number and day
  parsing, ISO weeks).
- ``sources``: readers of the raw tables and the typing/quarantine of facts.
- ``operators``: reusable DataFrame -> DataFrame building blocks (cells, top-N with
  remainder, increments, labels, territory scoping, versioned tables).
- ``plans``: the user-level jobs, one function per job.
- ``streaming``: Structured Streaming versions of the ingest and upsert jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
