"""Structured Streaming jobs over the tick topic and the bar log.

All of them keep their progress (and state) in a checkpoint folder, so a
stopped query restarts where it left off. Sinks are exactly-once: file
sinks commit per micro-batch through the checkpoint, and foreachBatch
sinks write each batch to a folder named by its batch id (or a snapshot
numbered by it), so a replayed batch overwrites rather than adds.
"""
