"""Reading checks: sensor kinds, seasons, comfort ranges, value grids and distributions.

The rules are those the device simulator draws values from (see
``telemetron.functions.sensors``); here they are applied to stored readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.functions import sensors as SN
from telemetron.functions import timefmt as TF
from telemetron.functions.readings import checked_readings, with_event_ms, with_kind, with_season
from telemetron.sources.tables import read_table

# SQL fragments (DuckDB) for the same rules.
KIND_SQL = """CASE WHEN regexp_full_match(id, '[TEH][0-9]+') AND TRY_CAST(substr(id, 2) AS BIGINT) IS NOT NULL
  THEN CASE substr(id, 1, 1) WHEN 'T' THEN 'temperature' WHEN 'E' THEN 'emission' ELSE 'humidity' END END"""
SEASON_SQL = """CASE WHEN m IN (3, 4, 5) THEN 'spring' WHEN m IN (6, 7, 8) THEN 'summer'
  WHEN m IN (9, 10, 11) THEN 'autumn' WHEN m IN (12, 1, 2) THEN 'winter' END"""
# NaN test for the SQL engine; a text comparison, which also holds for NaNs read from Parquet.
NAN_SQL = "(lower(CAST({v} AS VARCHAR)) IN ('nan', '-nan'))"
_EVENT_MS = "CASE WHEN regexp_full_match(input_time, '[0-9]{1,13}') THEN CAST(rpad(input_time, 13, '0') AS BIGINT) END"

CLASSIFY_SENSORS_SQL = f"""
SELECT id, {KIND_SQL} AS kind,
       CASE WHEN ({KIND_SQL}) IS NOT NULL THEN CAST(substr(id, 2) AS BIGINT) END AS ordinal
FROM (SELECT DISTINCT id FROM sensors)
"""

TAG_SEASON_SQL = f"""
SELECT id, value, input_time, batch_id, m AS month, {SEASON_SQL} AS season
FROM (SELECT *, CAST(month(epoch_ms({_EVENT_MS})) AS INTEGER) AS m FROM sensors)
"""

_RANGES_SQL = """(VALUES
  ('temperature', 'winter', 17.0, 24.0, true, 2), ('temperature', 'spring', 20.0, 25.0, true, 2),
  ('temperature', 'summer', 22.0, 27.0, true, 2), ('temperature', 'autumn', 18.0, 25.0, true, 2),
  ('humidity', 'winter', 30.0, 45.0, false, 0), ('humidity', 'spring', 50.0, 65.0, false, 0),
  ('humidity', 'summer', 55.0, 70.0, false, 0), ('humidity', 'autumn', 45.0, 60.0, false, 0),
  ('emission', 'winter', 0.0, 0.008, true, 3), ('emission', 'spring', 0.0, 0.008, true, 3),
  ('emission', 'summer', 0.0, 0.008, true, 3), ('emission', 'autumn', 0.0, 0.008, true, 3)
) AS r(kind, season, lo, hi, hi_inclusive, decimals)"""

CHECK_RANGES_SQL = f"""
WITH t AS (SELECT id, value, batch_id, {KIND_SQL} AS kind, {SEASON_SQL} AS season, ms
           FROM (SELECT *, {_EVENT_MS} AS ms, month(epoch_ms({_EVENT_MS})) AS m FROM sensors))
SELECT t.id, t.value, t.batch_id, t.kind, t.season,
       CASE WHEN t.season IS NOT NULL THEN CAST(r.lo AS DOUBLE) END AS lo,
       CASE WHEN t.season IS NOT NULL THEN CAST(r.hi AS DOUBLE) END AS hi,
       CASE WHEN r.kind IS NULL OR t.season IS NULL THEN NULL
            WHEN {{nan_t}} THEN false
            ELSE t.value >= r.lo AND (CASE WHEN r.hi_inclusive THEN t.value <= r.hi ELSE t.value < r.hi END) END AS in_range,
       CASE WHEN r.kind IS NULL OR t.season IS NULL THEN NULL
            WHEN {{nan_t}} THEN false
            ELSE round_even(t.value, r.decimals) = t.value END AS on_grid
FROM t LEFT JOIN {_RANGES_SQL} ON t.kind = r.kind AND t.season = r.season
""".replace("{nan_t}", NAN_SQL.format(v="t.value"))

VALUE_HISTOGRAM_SQL = f"""
SELECT kind, bucket, bucket * CAST(w AS DOUBLE) AS bucket_low, count(*) AS n FROM (
  SELECT kind, w, TRY_CAST(floor(value / w + 1e-9) AS BIGINT) AS bucket FROM (
    SELECT value, {KIND_SQL} AS kind,
           CASE {KIND_SQL} WHEN 'temperature' THEN 0.5::DOUBLE WHEN 'humidity' THEN 1.0::DOUBLE ELSE 0.001::DOUBLE END AS w
    FROM sensors) WHERE kind IS NOT NULL AND NOT {{nan_v}})
GROUP BY kind, bucket, w
""".replace("{nan_v}", NAN_SQL.format(v="value"))

SENSOR_TYPE_MISMATCH_SQL = f"""
SELECT id, type, expected FROM (SELECT id, type, {KIND_SQL} AS expected FROM sensor_data)
WHERE (expected IS NOT NULL AND (type IS NULL OR type <> expected))
   OR (expected IS NULL AND (type IS NULL OR type NOT IN ('temperature', 'emission', 'humidity')))
"""

RANGE_VIOLATION_REPORT_SQL = f"""
WITH t AS (SELECT id, value, ms, {KIND_SQL} AS kind, {SEASON_SQL} AS season
           FROM (SELECT *, {_EVENT_MS} AS ms, month(epoch_ms({_EVENT_MS})) AS m FROM sensors)),
     c AS (SELECT t.*, r.lo, r.hi, r.hi_inclusive, r.decimals, {{nan}} AS is_nan
           FROM t JOIN {_RANGES_SQL} ON t.kind = r.kind AND t.season = r.season),
     f AS (SELECT *, CASE WHEN is_nan THEN false
                          ELSE value >= lo AND (CASE WHEN hi_inclusive THEN value <= hi ELSE value < hi END) END AS in_range,
                     CASE WHEN is_nan THEN false ELSE round_even(value, decimals) = value END AS on_grid FROM c)
SELECT CAST(epoch_ms(ms) AS DATE) AS day, id, any_value(kind) AS kind, count(*) AS n,
       count(*) FILTER (WHERE NOT in_range) AS out_of_range,
       count(*) FILTER (WHERE NOT in_range AND NOT is_nan AND value < lo) AS below,
       count(*) FILTER (WHERE NOT in_range AND NOT is_nan AND (CASE WHEN hi_inclusive THEN value > hi ELSE value >= hi END)) AS above,
       count(*) FILTER (WHERE NOT on_grid) AS off_grid
FROM f GROUP BY 1, 2
HAVING count(*) FILTER (WHERE NOT in_range) > 0 OR count(*) FILTER (WHERE NOT on_grid) > 0
""".replace("{nan}", NAN_SQL.format(v="t.value"))

# Bucket widths of the value histogram per kind.
HISTOGRAM_WIDTHS = {"temperature": 0.5, "humidity": 1.0, "emission": 0.001}
# Relative rank accuracy of the approximate percentiles (1 / accuracy).
PERCENTILE_ACCURACY = 20000


def classify_sensors(readings: DataFrame) -> DataFrame:
    """One row per distinct id with its kind and ordinal (null for malformed ids)."""
    ids = readings.select("id").distinct()
    return ids.select("id", SN.sensor_kind(F.col("id")).alias("kind"), SN.sensor_ordinal(F.col("id")).alias("ordinal"))


def tag_season(readings: DataFrame, time_ms: str | None = None) -> DataFrame:
    """Every reading with the UTC month and season of its own event time.

    The event time is recovered from ``input_time`` unless ``time_ms`` names
    an epoch-millisecond column to use instead.
    """
    tagged = with_season(readings.withColumn("event_ms", F.col(time_ms)) if time_ms else with_event_ms(readings))
    return tagged.select("id", "value", "input_time", "batch_id", "month", "season")


def check_ranges(readings: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Every reading with kind, season, its comfort range and in-range / on-grid flags.

    By default the built-in comfort ranges are used (as expressions).  A
    ``ranges`` table (kind, season, lo, hi, hi_inclusive, decimals) replaces
    them; Spark chooses the join from the table's real size.
    """
    if ranges is None:
        return checked_readings(readings).select(
            "id", "value", "batch_id", "kind", "season", "lo", "hi", "in_range", "on_grid"
        )
    tagged = with_season(with_kind(with_event_ms(readings)))
    table = ranges.select("kind", "season", "lo", "hi", "hi_inclusive", "decimals")
    joined = tagged.join(table, ["kind", "season"], "left")
    v = F.col("value")
    known = F.col("lo").isNotNull()
    upper = F.when(F.col("hi_inclusive"), v <= F.col("hi")).otherwise(v < F.col("hi"))
    in_range = F.when(known, ~F.isnan(v) & (v >= F.col("lo")) & upper)
    # bround needs a constant scale; a double carries at most 15 significant decimals.
    rounded = None
    for d in range(16):
        cond = F.col("decimals") == d
        rounded = F.when(cond, F.bround(v, d)) if rounded is None else rounded.when(cond, F.bround(v, d))
    on_grid = F.when(known, ~F.isnan(v) & F.coalesce(rounded == v, F.lit(False)))
    return joined.select("id", "value", "batch_id", "kind", "season", "lo", "hi",
                         in_range.alias("in_range"), on_grid.alias("on_grid"))


def comfort_ranges_table(spark) -> DataFrame:
    """The built-in comfort ranges as a table (kind, season, lo, hi, hi_inclusive, decimals)."""
    rows = [(k, s, lo, hi, SN.HI_INCLUSIVE[k], SN.DECIMALS[k])
            for k, seasons in SN.COMFORT_RANGES.items() for s, (lo, hi) in seasons.items()]
    return spark.createDataFrame(rows, "kind string, season string, lo double, hi double, hi_inclusive boolean, decimals int")


def range_violation_report(readings: DataFrame) -> DataFrame:
    """Per UTC day and sensor with a violation: rows, out-of-range (below / above) and off-grid counts."""
    c = checked_readings(readings).where(F.col("kind").isNotNull() & F.col("season").isNotNull())
    v = F.col("value")
    out = ~F.col("in_range")
    hi_reached = F.when(F.col("kind") == "humidity", v >= F.col("hi")).otherwise(v > F.col("hi"))
    # kind is a function of id, so grouping by it too keeps one row per (day, id).
    report = c.groupBy(TF.utc_date(F.col("event_ms")).alias("day"), "id", "kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(out, 1)).alias("out_of_range"),
        F.count(F.when(out & ~F.isnan(v) & (v < F.col("lo")), 1)).alias("below"),
        F.count(F.when(out & ~F.isnan(v) & hi_reached, 1)).alias("above"),
        F.count(F.when(~F.col("on_grid"), 1)).alias("off_grid"),
    )
    return report.where((F.col("out_of_range") > 0) | (F.col("off_grid") > 0))


def _width(kind):
    expr = None
    for k, w in HISTOGRAM_WIDTHS.items():
        expr = F.when(kind == k, F.lit(w)) if expr is None else expr.when(kind == k, F.lit(w))
    return expr


def value_histogram(readings: DataFrame) -> DataFrame:
    """Exact count of readings per kind and fixed-width value bucket."""
    k = with_kind(readings).where(F.col("kind").isNotNull() & ~F.isnan("value"))
    w = _width(F.col("kind"))
    bucketed = k.select("kind", F.floor(F.col("value") / w + F.lit(1e-9)).cast("bigint").alias("bucket"))
    counts = bucketed.groupBy("kind", "bucket").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("kind", "bucket", (F.col("bucket") * _width(F.col("kind"))).alias("bucket_low"), "n")


def _kind_season_values(readings: DataFrame) -> DataFrame:
    tagged = checked_readings(readings)
    return tagged.where(F.col("kind").isNotNull() & F.col("season").isNotNull() & ~F.isnan("value"))


def approx_value_quantiles(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per (kind, season), from mergeable sketches."""
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return _kind_season_values(readings).groupBy("kind", "season").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("kind", "season", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def learned_normal_ranges(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """The central 98% of observed values per (kind, season) next to the fixed comfort range."""
    q = F.percentile_approx("value", [0.01, 0.99], accuracy)
    grouped = _kind_season_values(readings).groupBy("kind", "season").agg(
        F.count(F.lit(1)).alias("n"),
        q.alias("q"),
        F.avg(F.col("in_range").cast("double")).alias("in_fixed_share"),
    )
    return grouped.select(
        "kind", "season", "n",
        F.col("q")[0].alias("learned_lo"), F.col("q")[1].alias("learned_hi"),
        SN.range_lo(F.col("kind"), F.col("season")).alias("fixed_lo"),
        SN.range_hi(F.col("kind"), F.col("season")).alias("fixed_hi"),
        "in_fixed_share",
    )


def sensor_type_mismatch(sensor_data: DataFrame) -> DataFrame:
    """Dictionary rows whose type disagrees with the id's kind, or is not a known type."""
    expected = SN.sensor_kind(F.col("id"))
    t = F.col("type")
    differs = F.when(expected.isNotNull(), t.isNull() | (t != expected)).otherwise(
        t.isNull() | ~t.isin(*SN.KINDS)
    )
    return sensor_data.select("id", "type", expected.alias("expected")).where(
        F.coalesce(differs, F.lit(True))
    )


# Jobs over a folder of tables ------------------------------------------------

def _sensors(spark, tables_dir):
    return read_table(spark, tables_dir, "sensors")


def run_classify_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_sensors(_sensors(spark, tables_dir))


def run_tag_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_season(_sensors(spark, tables_dir))


def run_check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_ranges(_sensors(spark, tables_dir))


def run_range_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return range_violation_report(_sensors(spark, tables_dir))


def run_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_histogram(_sensors(spark, tables_dir))


def run_approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_value_quantiles(_sensors(spark, tables_dir))


def run_learned_normal_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learned_normal_ranges(_sensors(spark, tables_dir))


def run_sensor_type_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_type_mismatch(read_table(spark, tables_dir, "sensor_data"))
