"""Fixed schemas of the telemetry data model (one measurement per row)."""

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Decoded reading, as stored by the table ingest (plus batch_id).
READING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("input_time", T.StringType()),
    T.StructField("ip", T.StringType()),
])

SENSORS = T.StructType(READING.fields + [T.StructField("batch_id", T.LongType())])

# Reading stamped with its per-record processing time (stamped CSV, Avro record).
STAMPED = T.StructType(READING.fields + [T.StructField("time_bucket", T.LongType())])

AGGREGATION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("avg", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])

SENSOR_DATA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("description", T.StringType()),
])

SENSOR_LOCATION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("location", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("remote_addr", T.StringType()),
    T.StructField("start_time", T.DecimalType(16, 3)),
])

ARCHIVE = T.StructType(STAMPED.fields + [
    T.StructField("dateid", T.StringType()),
    T.StructField("batchId", T.LongType()),
])
