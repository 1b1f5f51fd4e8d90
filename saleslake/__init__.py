"""saleslake: a Spark-native streaming sales analytics pipeline.

Sale messages are decoded into a day-partitioned Bronze table, rolled into per-customer
time windows (Silver) with an event-time watermark, and summarised by dashboard reports.
The transforms are plain DataFrame functions, so a live stream and a batch replay run the
same logic.
"""

__version__ = "0.1.0"
