"""eventlens: event-analytics operators and jobs on Apache Spark.

The library turns raw shop logs (behaviour, ad clicks, marketing actions,
orders and receipts, sensor feeds, text feeds, JSON access topics, price
changelogs and a user dimension) into traffic, marketing, order and sensor
metrics.  Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark's own relational operators, so Catalyst plans it and it scales with
the cluster.  Streaming forms live in :mod:`eventlens.streaming`.
"""

__version__ = "0.1.0"
