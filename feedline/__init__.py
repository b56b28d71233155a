"""feedline: Spark jobs for a wiki change-event feed.

The same DataFrame transforms serve batch and Structured Streaming input:
landed Server-Sent-Events captures and Kafka-style topics are parsed,
validated, flattened, batched and delivered to topics, relational tables and
a partitioned Parquet archive, and the feed is analysed with ordinary
Spark SQL aggregations, windows and joins.
"""

__version__ = "0.1.0"
