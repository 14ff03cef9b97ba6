"""feedloom: load pipe-delimited feeds into partitioned Parquet tables with Spark,
and run the quality, replay and analytics jobs that surround such loads.

Everything is expressed with the DataFrame / SQL API so that Catalyst plans it;
modules are grouped by role:

* ``functions``  column expressions (decoding, field splitting, load-date keys, tags)
* ``sources``    readers for the raw feed tables, delimited files and SQL text
* ``sinks``      partitioned table creation, appends and partition listings
* ``operators``  quality checks, marts and analytics over feeds, events and questions
* ``plans``      whole jobs: single-file ingest, request replay and restartable replay
* ``streaming``  Structured Streaming versions of the ingest and counting jobs
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
