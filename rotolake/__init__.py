"""rotolake: fantasy-baseball auction-league analytics on Apache Spark.

The library links player identities across data providers, lands and cleans
forecast, valuation, keeper and auction data, scores rotisserie standings with
tie-aware ranking, analyses auction spending and value against price, and
builds filterable draft boards.  Every job is a function from DataFrames to a
DataFrame, so one run scores every league at once.

Layout:

* ``rotolake.sources``   -- declared table schemas, landed-document parsers, sinks
* ``rotolake.functions`` -- column expressions (rounding, folding, labels, ages)
* ``rotolake.operators`` -- generic table operators (ranking, guarded aggregates,
  null-safe joins, pivots, filters, latest-row selection, connected components)
* ``rotolake.plans``     -- the domain jobs built from those operators
* ``rotolake.streaming`` -- incremental versions of the ingest jobs
* ``rotolake.jobs``      -- each job as a function of ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
