"""topiclake: keyed message logs as Spark DataFrames.

Reads broker-shaped topic logs (Parquet folders or a Kafka source with the
same columns), decodes text and JSON payloads with fixed schemas, counts
words, enriches messages, turns logs into latest-value tables, joins those
tables and maintains per-customer bills under updates and deletes. Every job
is a plain DataFrame plan, batch or Structured Streaming.
"""

__version__ = "0.1.0"
