"""Batch jobs.  Each wires sources to operators to sinks.

Functions named ``run_<job>(spark, tables_dir)`` read the telemetry tables
stored as ``<name>.parquet`` under ``tables_dir`` and return the job's result
as a DataFrame.
"""
