"""gamepulse: game telemetry validation, enrichment and reporting on Spark.

Three event streams (player inits, in-app purchases, matches) and two lookup
changelogs (platforms, countries) go through one dataflow:

* quality: resolve lookup ids to names, reject reserved names, and validate
  purchases and matches against the latest valid init of their record key;
* enrichment: add players' countries, looked up by payload player id among
  the profiles that existed when each event arrived;
* reports: daily distinct players and per-minute revenue, purchases, players
  and matches, in batch and as watermarked Structured Streaming queries.

Every operator is a function from DataFrames to DataFrames built from
built-in Spark expressions, so the same code serves batch jobs and
micro-batches.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
