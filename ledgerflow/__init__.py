"""ledgerflow: lending, insurance-agency, toll-stream and document jobs on Spark DataFrames.

Layout:

* ``sources``   - readers for the stored tables and for raw files (CSV, JSON lines, XML,
  fixed-width text, HTML pages).
* ``functions`` - column expressions shared by the jobs (text cleaning, date rules, tiers).
* ``operators`` - reusable table operations (interval joins, snapshot joins, hierarchy
  walks, level roll-ups, exact k-NN, profiling, sinks).
* ``plans``     - the business jobs, as functions from DataFrames to a DataFrame.
* ``streaming`` - Structured Streaming ingestion of the toll-plaza topic.
* ``jobs``      - one entry point per report, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
