"""Daily series of sensors: values without gaps, lasting shifts of level, and sensors that fail together.

A sensor's readings are first reduced day by day, so that even the busiest
sensor's history is spread over many tasks.  Only its days come together in one.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetron.functions.readings import checked_readings, with_event_ms
from telemetron.functions.timefmt import MS_PER_DAY, MS_PER_HOUR, floor_ms, utc_date
from telemetron.plans.checks import _EVENT_MS, _RANGES_SQL, KIND_SQL, NAN_SQL, SEASON_SQL
from telemetron.sources.tables import read_table

SHIFT_LEVEL = 0.01
#: Sensors fail together if they do so in this many hours, and in this share of all hours with a failure.
LEAST_HOURS, LEAST_SHARE = 3, 1 / 500


def _area(t0: Column, v0: Column, t1: Column, v1: Column, start: Column, end: Column) -> Column:
    """The area from ``start`` to ``end`` under the straight line between two readings."""
    slope = (v1 - v0) / (t1 - t0)
    return (end - start) * (v0 + slope * ((start - t0) + (end - t0)) / 2)


def gap_filled_days(readings: DataFrame) -> DataFrame:
    """(id, day, mean, readings, interpolated) for every UTC day from a sensor's first to its last reading.

    Between readings the value follows a straight line, and ``mean`` is its
    average over the day, weighted by time.  Exact copies of a row count once,
    and different readings of one moment as their mean.
    """
    timed = with_event_ms(readings, "t").where("t is not null and not isnan(value) and abs(value) < double('infinity')")
    # All steps up to a day's summary need a sensor's day in one task, so its rows move once, before anything is held for grouping.
    timed = timed.withColumn("day", F.floor(F.col("t") / MS_PER_DAY)).repartition("id", "day").dropDuplicates()
    points = timed.groupBy("id", "day", "t").agg(F.avg("value").alias("v"))
    following = Window.partitionBy("id", "day").orderBy("t")
    t, v, t1, v1 = F.col("t"), F.col("v"), F.lead("t").over(following), F.lead("v").over(following)
    days = points.withColumn("area", (t1 - t) * (v + v1) / 2).groupBy("id", "day").agg(
        F.sum("area").alias("area"), F.count("*").alias("readings"), F.min(F.struct("t", "v")).alias("first"), F.max(F.struct("t", "v")).alias("last"))

    # A day's line begins at the last reading before it and ends at the next one after it, which may be many days away.
    by_day = Window.partitionBy("id").orderBy("day")
    linked = days.withColumns({"before": F.lag("last").over(by_day), "after": F.lead("first").over(by_day), "next_day": F.lead("day").over(by_day)})
    filled = linked.withColumn("at", F.explode(F.sequence("day", F.coalesce(F.col("next_day") - 1, "day"))))
    midnight, next_midnight = F.col("at") * MS_PER_DAY, (F.col("at") + 1) * MS_PER_DAY
    before, first, last, after = ([F.col(f"{c}.t"), F.col(f"{c}.v")] for c in ("before", "first", "last", "after"))
    area = sum((F.coalesce(part, F.lit(0.0)) for part in (
        _area(*before, *first, midnight, first[0]), _area(*last, *after, last[0], next_midnight))), F.coalesce("area", F.lit(0.0)))
    start = F.when(F.col("before").isNull(), first[0]).otherwise(midnight)
    length = F.when(F.col("after").isNull(), last[0]).otherwise(next_midnight) - start
    interpolated = F.col("at") > F.col("day")
    return filled.select(
        "id", F.date_from_unix_date(F.col("at").cast("int")).alias("day"),
        F.when(interpolated, _area(*last, *after, midnight, next_midnight) / MS_PER_DAY).when(length > 0, area / length).otherwise(first[1]).alias("mean"),
        F.when(interpolated, 0).otherwise(F.col("readings")).alias("readings"), interpolated.alias("interpolated"))


def level_shifts(readings: DataFrame) -> DataFrame:
    """The most likely day on which each sensor's readings moved to another level, and whether they did.

    A reading counts by its distance from the middle of its season's comfort
    range, and a day by the median of these.  The day splits the sensor's days
    where their ranks differ most (Pettitt's test); ``p_value`` is how likely a
    steady sensor shows such a split.
    """
    lo, hi = F.col("lo"), F.col("hi")
    away = checked_readings(readings).where("lo is not null and not isnan(value)").select(
        "id", utc_date(F.col("event_ms")).alias("day"), F.round(F.col("value") - (lo + hi) / 2, 6).alias("away"))
    middle = "percentile_disc(0.5) WITHIN GROUP (ORDER BY {})"
    levels = away.groupBy("id", "day").agg(F.expr(middle.format("away")).alias("level"))

    sensor = Window.partitionBy("id")
    equal = F.count("*").over(Window.partitionBy("id", "level"))
    ranked = levels.withColumns({"days": F.count("*").over(sensor), "rank": F.rank().over(sensor.orderBy("level")) + (equal - 1) / 2})
    by_day = sensor.orderBy("day")
    split = ranked.withColumns({"t": F.row_number().over(by_day), "ranks": F.sum("rank").over(by_day)}).where("days > 1").withColumn(
        "u", F.when(F.col("t") < F.col("days"), F.abs(2 * F.col("ranks") - F.col("t") * (F.col("days") + 1))))
    best = F.max(F.when(F.col("u").isNotNull(), F.struct("u", -F.col("t")))).over(sensor)
    n = F.col("days").cast("double")
    return split.withColumn("best", best).withColumns({"u": F.col("best.u"), "at": -F.col("best.col2")}).groupBy("id", "days", "u").agg(
        F.min(F.when(F.col("t") > F.col("at"), F.col("day"))).alias("shift_day"),
        F.expr(middle.format("level") + " FILTER (WHERE t <= at)").alias("level_before"),
        F.expr(middle.format("level") + " FILTER (WHERE t > at)").alias("level_after")).withColumn(
        "p_value", F.least(F.lit(1.0), 2 * F.exp(-6 * F.col("u") ** 2 / (n**3 + n**2)))).select(
        "id", "days", "shift_day", "level_before", "level_after", "p_value", (F.col("p_value") < SHIFT_LEVEL).alias("shifted"))


def co_failing_sensors(readings: DataFrame) -> DataFrame:
    """(ids, hours, lift) of all groups of sensors that left their comfort range in the same hours often enough.

    ``lift`` compares the hours with those that independent failures would share.
    """
    hours = checked_readings(readings).groupBy(floor_ms(F.col("event_ms"), MS_PER_HOUR).alias("hour"), "id")
    failed = hours.agg(F.bool_and("in_range").alias("fine")).where("not fine").select("hour", "id")
    baskets = failed.groupBy("hour").agg(F.collect_list("id").alias("items"))
    total = failed.select("hour").distinct().count()
    if not total:
        return readings.sparkSession.createDataFrame([], "ids array<string>, hours bigint, lift double")
    least = max(LEAST_HOURS, -(-total // round(1 / LEAST_SHARE)))
    groups = FPGrowth(minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
    alone = failed.groupBy("id").agg((F.count("*") / total).alias("share"))
    members = groups.where(F.size("items") > 1).select(F.sort_array("items").alias("ids"), F.col("freq").alias("hours")).withColumn("id", F.explode("ids"))
    return members.join(alone, "id").groupBy("ids", "hours").agg((F.col("hours") / total / F.product("share")).alias("lift"))


def run_gap_filled_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gap_filled_days(read_table(spark, tables_dir, "sensors"))


def run_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_shifts(read_table(spark, tables_dir, "sensors"))


def run_co_failing_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_failing_sensors(read_table(spark, tables_dir, "sensors"))


_TIMED = f"""SELECT *, {KIND_SQL} AS kind, {SEASON_SQL} AS season FROM (
  SELECT *, {_EVENT_MS} AS ms, month(epoch_ms({_EVENT_MS})) AS m FROM sensors) WHERE ms IS NOT NULL AND NOT {NAN_SQL.format(v="value")}"""

LEVEL_SHIFTS_SQL = f"""
WITH l AS (SELECT id, CAST(epoch_ms(ms) AS DATE) AS day, quantile_disc(round(value - (r.lo + r.hi)::DOUBLE / 2, 6), 0.5) AS level
           FROM ({_TIMED}) t JOIN {_RANGES_SQL} ON t.kind = r.kind AND t.season = r.season GROUP BY 1, 2),
 k AS (SELECT *, count(*) OVER (PARTITION BY id) AS n, row_number() OVER (PARTITION BY id ORDER BY day) AS t,
              rank() OVER (PARTITION BY id ORDER BY level) + (count(*) OVER (PARTITION BY id, level) - 1) / 2 AS r FROM l),
 u AS (SELECT *, abs(2 * sum(r) OVER (PARTITION BY id ORDER BY day) - t * (n + 1)) AS u FROM k WHERE n > 1),
 b AS (SELECT id, n, t AS best, u FROM u WHERE t < n QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC, t) = 1),
 s AS (SELECT b.id, b.n AS days, min(k.day) FILTER (WHERE k.t > best) AS shift_day,
              quantile_disc(k.level, 0.5) FILTER (WHERE k.t <= best) AS level_before,
              quantile_disc(k.level, 0.5) FILTER (WHERE k.t > best) AS level_after,
              least(1.0, 2 * exp(-6 * any_value(b.u) ** 2 / (b.n::DOUBLE ** 3 + b.n::DOUBLE ** 2))) AS p_value
       FROM b JOIN k ON b.id = k.id GROUP BY b.id, b.n)
SELECT *, p_value < 0.01 AS shifted FROM s
"""

GAP_FILLED_DAYS_SQL = f"""
WITH p AS (SELECT id, ms AS t, avg(value) AS v FROM (SELECT DISTINCT id, value, input_time, ip, batch_id, ms FROM ({_TIMED}))
           WHERE NOT isinf(value) GROUP BY 1, 2),
 s AS (SELECT *, lead(t) OVER w AS t1, lead(v) OVER w AS v1 FROM p WINDOW w AS (PARTITION BY id ORDER BY t)),
 d AS (SELECT *, unnest(range(t // 86400000, coalesce(t1, t) // 86400000 + 1)) AS day FROM s),
 c AS (SELECT *, greatest(t, day * 86400000) AS a, least(coalesce(t1, t), (day + 1) * 86400000) AS b FROM d),
 g AS (SELECT id, day, sum(b - a) AS length, sum(CASE WHEN b > a THEN (b - a) * (v + (v1 - v) * ((a - t) + (b - t)) / 2 / (t1 - t)) END) AS area,
              count(*) FILTER (WHERE t // 86400000 = day) AS readings, min(v) FILTER (WHERE t // 86400000 = day) AS value FROM c GROUP BY 1, 2)
SELECT id, CAST(epoch_ms(day * 86400000) AS DATE) AS day, CASE WHEN length > 0 THEN area / length ELSE value END AS mean, readings, readings = 0 AS interpolated
FROM g
"""
