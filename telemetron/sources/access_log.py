"""The gateway's access log, parsed back into request rows.

Line shape (the gateway's log format)::

    addr - user [dd/Mon/yyyy:HH:mm:ss +hhmm] "request" status bytes "referer" "agent" "forwarded"

Local times carry their offset; ``start_time`` is the UTC instant as epoch
seconds with three (zero) decimals, the gateway's request-time format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_PATTERN = (
    r'^(\S+) - (.*?) \[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] '
    r'"(.*?)" ([0-9]+) ([0-9]+) "(.*?)" "(.*?)" "(.*)"\z'
)
# English month abbreviations, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

REQUEST_COLUMNS = (
    "remote_addr", "start_time", "method", "uri", "protocol", "status",
    "body_bytes", "referer", "user_agent", "forwarded_for",
)


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


# Separator for the matched groups packed into one string.  A NUL of the line itself is marked, so it can't be taken for one.
_SEP = "\u0000\u0001"
_NUL, _MARKED_NUL = "\u0000", "\u0000\u0002"
_GROUPS = 17


def parse_access_log(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """One request row per parseable log line; other lines are skipped.

    The log pattern is matched once per line: ``regexp_replace`` rewrites a
    matching line into its groups joined by a separator, which is then split.
    Rows are emitted through ``explode`` of a zero-or-one element array so the
    match is not repeated inside a pushed-down filter.
    """
    line = F.replace(F.col(line_col), F.lit(_NUL), F.lit(_MARKED_NUL))
    template = "\u0001" + _SEP.join(f"${i}" for i in range(1, _GROUPS + 1))
    packed = F.regexp_replace(line, LOG_PATTERN, template)
    matched = lines.select(packed.alias("_packed"))
    parts = F.split(F.substring(F.col("_packed"), 2, 1 << 30), _SEP, -1)
    ok = F.coalesce(F.col("_packed").startswith("\u0001") & (F.size(parts) == _GROUPS), F.lit(False))
    fields = matched.select(F.explode(F.when(ok, F.array(parts))).alias("g"))

    def g(i: int) -> Column:
        return F.get(F.col("g"), i - 1)

    def text(i: int) -> Column:
        return F.replace(g(i), F.lit(_MARKED_NUL), F.lit(_NUL))

    month_pos = F.instr(F.lit("".join(MONTHS)), g(4))
    month = F.when((month_pos > 0) & (month_pos % 3 == 1), ((month_pos + 2) / 3).cast("int"))
    local = F.try_make_timestamp_ntz(
        g(5).try_cast("int"), month, g(3).try_cast("int"), g(6).try_cast("int"), g(7).try_cast("int"), g(8).try_cast("int")
    )
    epoch_local = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), local)
    sign = F.when(g(9) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (g(10).try_cast("int") * 3600 + g(11).try_cast("int") * 60)
    start_time = (epoch_local - offset).cast("decimal(16,3)")
    request_parts = F.split(text(12), " ", -1)
    three = F.size(request_parts) == 3
    parsed = fields.select(
        text(1).alias("remote_addr"),
        start_time.alias("start_time"),
        F.when(three, F.get(request_parts, 0)).alias("method"),
        F.when(three, F.get(request_parts, 1)).alias("uri"),
        F.when(three, F.get(request_parts, 2)).alias("protocol"),
        g(13).try_cast("int").alias("status"),
        g(14).try_cast("bigint").alias("body_bytes"),
        _dash_null(text(15)).alias("referer"),
        text(16).alias("user_agent"),
        _dash_null(text(17)).alias("forwarded_for"),
    )
    return parsed.where(F.col("start_time").isNotNull())


def access_log_to_requests(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Request rows recovered from access-log lines (see :func:`parse_access_log`)."""
    return parse_access_log(lines, line_col)
