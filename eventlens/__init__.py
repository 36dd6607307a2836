"""eventlens: event analytics on Spark SQL and Structured Streaming.

Sliding-window leaderboards, sign-in abuse and unpaid-order alerts, call-record
and sensor metrics with late-data handling, word counts, and readers and writers
for files, databases, key-value stores and message topics. Every operator is a
plain ``DataFrame -> DataFrame`` function that composes with ``df.transform``.
"""

__version__ = "0.1.0"
