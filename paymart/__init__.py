"""paymart: premium-payment analytics on Spark.

Cleans landed premium transaction files, models them as a star schema of
customers, policies and dates, builds an operations payment mart with a
collection priority per transaction, checks every layer for data-quality
problems and reports on revenue, overdue exposure and collection rates.

Every operator is a plain function from DataFrames to a DataFrame, written
with built-in Spark SQL expressions so Catalyst can prune, push down and
plan it. Only the jobs in ``paymart.plans`` and ``paymart.streaming`` write
anything.
"""

__version__ = "0.1.0"
