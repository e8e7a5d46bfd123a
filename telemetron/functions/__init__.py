"""Column expressions shared by batch and streaming jobs.

Everything here returns ``pyspark.sql.Column`` objects built from Spark's
built-in functions, so it runs inside whole-stage code generation and works
unchanged on batch and streaming DataFrames.  The one exception is the Avro
encoder, which is an Arrow-batched ``mapInArrow`` function.
"""
