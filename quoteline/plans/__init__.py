"""Named jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds the Parquet tables
(tick_topic, price_bars, landed_ticks, ingest_offsets, securities,
watch_entries), runs the operators with the job's parameters and returns the
result as a DataFrame. Parameters have the defaults of the standard reports
and can be overridden by keyword.
"""
