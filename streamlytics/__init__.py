"""Stream and batch analytics on Spark: topic decoding, keyed running
aggregates, tumbling windows with watermarks, per-key state with timers,
word counts, and the report jobs built from them.

Operators are plain functions from DataFrame to DataFrame built on Spark SQL
and Structured Streaming; jobs in :mod:`streamlytics.plans` compose them.
"""

__version__ = "0.1.0"
