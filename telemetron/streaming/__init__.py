"""Structured Streaming jobs over the message topic.

Append-style jobs write through Spark's file sink, whose commit log makes
each micro-batch visible exactly once, or through ``foreachBatch`` writes that
overwrite the micro-batch's own partition, so a replayed batch replaces its
rows instead of doubling them.  Keyed results (windows, per-sensor running
statistics, latest readings, de-duplicated payloads, sessions) come from
Spark's state store in update mode and are merged into bucketed result
tables by :mod:`telemetron.sinks.upsert`.
"""
