"""quoteline: market-quote ingestion and analytics as Spark DataFrame jobs.

The package turns a topic of JSON tick messages and a log of price bars into
clean, typed ticks, lands them in an append-only table, checks the table's
freshness, and derives quote analytics (bars, returns, reconciliation, topic
health), in batch and with Structured Streaming.

Layout:
  functions/  Column -> Column helpers (prices, times, messages, symbols)
  sources/    readers and writers: topic, tables, snapshots, dimension tables
  operators/  DataFrame -> DataFrame operators
  plans/      named jobs over a folder of tables, one per report or load
  streaming/  Structured Streaming versions of the ingest and stateful jobs
"""

__version__ = "0.1.0"
