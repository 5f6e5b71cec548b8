"""Retail event analytics on Spark.

Turns clickstream, cart, inventory and product-metadata logs into user and
product profiles, and serves catalog queries, vector search, recommendations,
merchandising reports and monitoring gauges from them. Every operator is a
``DataFrame -> DataFrame`` function usable in batch jobs and, where it makes
sense, under Structured Streaming.
"""

__version__ = "0.1.0"
