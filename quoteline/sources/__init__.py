"""Readers and writers: the tick topic, the landed table, snapshots and dimension tables."""
