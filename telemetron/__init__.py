"""telemetron: sensor-telemetry processing on Spark DataFrames and Structured Streaming.

Temperature, emission and humidity sensors report through an HTTP gateway onto a
message topic.  This package decodes those messages into typed readings, stamps
and routes them, archives them, republishes them as Avro, checks them against
seasonal comfort ranges and computes incremental and latest-seen statistics per
sensor, enriched with type and location dictionaries.

Layout:
    functions   column expressions (decoding, event time, kinds, seasons, ranges, Avro)
    sources     batch and streaming readers (tables, topic, CSV, access log, JDBC)
    sinks       writers (table append, CSV, partitioned archives, topic, upserts)
    operators   DataFrame -> DataFrame building blocks (statistics, joins, sequences, graphs)
    plans       batch jobs that wire sources to operators to sinks
    streaming   Structured Streaming jobs
"""

__version__ = "0.1.0"
