"""segmentry: audience preparation and delivery as Spark DataFrame jobs.

The package turns raw person files into hashed match keys and size-limited
upload payloads, plans delivery jobs from an event log, keeps a per-file
delivery ledger, and computes backlog metrics and service alerts.

Layout:

* ``functions``  column expressions (strict JSON reads, hashing, dates)
* ``sources``    table and file readers (JSON Lines, Parquet, event log)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs composed from operators, with their side effects
* ``sinks``      destinations and table writers
* ``streaming``  Structured Streaming forms of the jobs and monitors
* ``queries``    one function per named query, taking (spark, tables_dir)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
