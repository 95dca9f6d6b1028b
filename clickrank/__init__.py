"""clickrank: product popularity from clickstream and order history, on Spark.

The package counts clicks per product in event-time, arrival-time or trailing
windows, joins the counts to all-time order totals, scores and ranks products,
and publishes the ranking as an analytical mart and as key-value serving views.
Every step is a DataFrame transformation, so the same code serves a batch
backfill over years of history and a live Structured Streaming job.

Layout:

* ``functions``  column expressions: JSON coercion, time formatting, scoring
* ``sources``    readers for raw tables, message envelopes and the order CSV
* ``operators``  DataFrame -> DataFrame building blocks (windows, ranking, audits)
* ``sinks``      table, topic and serving-view writers
* ``plans``      whole batch jobs built from the operators
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
