"""Headerless five-field CSV readers with full-row validation.

Spark's own CSV reader only validates the columns a query uses, so a
malformed field in an unused column would slip through.  These readers split
each line themselves with built-in functions and validate all five fields,
whatever the query later selects.

* :func:`parse_strict` — the stamped CSV; any bad line fails the whole read.
* :func:`parse_lenient` — the replay CSV; bad lines are skipped.

There is no quoting: double quotes are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A CSV double: optional sign, digits with optional fraction or a bare
# fraction, optional exponent; or NaN.  No surrounding white space.
CSV_DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
# A CSV integer: optional sign and digits.
CSV_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

STRICT_COLUMNS = ("id", "value", "input_time", "ip", "time_bucket")
LENIENT_COLUMNS = ("id", "value", "input_time", "ip", "batch_id")


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _double_ok(text: Column, allow_empty: bool) -> Column:
    ok = text.rlike(CSV_DOUBLE_PATTERN)
    return (ok | (text == "")) if allow_empty else ok


def _long_ok(text: Column, allow_empty: bool) -> Column:
    ok = text.rlike(CSV_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
    return (ok | (text == "")) if allow_empty else ok


def _typed(fields: Column, names: tuple[str, ...], long_cols: tuple[str, ...]) -> list[Column]:
    out = []
    for i, name in enumerate(names):
        f = F.get(fields, i)
        if name == "value":
            f = F.nullif(f, F.lit("")).try_cast("double")
        elif name in long_cols:
            f = F.nullif(f, F.lit("")).try_cast("bigint")
        out.append(f.alias(name))
    return out


def strict_line_ok(line: Column) -> Column:
    """True when a stamped-CSV line has five fields, a numeric value and an integer stamp."""
    fields = _fields(line)
    return F.coalesce(
        (F.size(fields) == 5) & _double_ok(F.get(fields, 1), False) & _long_ok(F.get(fields, 4), False),
        F.lit(False),
    )


def parse_strict(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``id,value,input_time,ip,time_bucket`` lines; a malformed line fails the job.

    The check sits in a filter, which column pruning never removes, so the read
    fails whatever columns the caller uses.
    """
    line = F.col(line_col)
    guard = F.when(strict_line_ok(line), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed CSV line: "), F.coalesce(F.substring(line, 1, 200), F.lit("<null>"))))
    )
    fields = _fields(line)
    return lines.where(guard).select(*_typed(fields, STRICT_COLUMNS, ("time_bucket",)))


def lenient_line_ok(line: Column) -> Column:
    """True when a replay-CSV line has five fields and every numeric field parses (or is empty)."""
    fields = _fields(line)
    return F.coalesce(
        (F.size(fields) == 5)
        & _double_ok(F.get(fields, 1), True)
        & _long_ok(F.get(fields, 2), True)
        & _long_ok(F.get(fields, 4), True),
        F.lit(False),
    )


def parse_lenient(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``id,value,input_time,ip,batch_id`` lines, skipping any that fail in any field."""
    line = F.col(line_col)
    fields = _fields(line)
    return lines.where(lenient_line_ok(line)).select(*_typed(fields, LENIENT_COLUMNS, ("input_time", "batch_id")))


def _text_lines(spark, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_csv_strict(spark, path: str) -> DataFrame:
    """Stamped-CSV files under ``path``; any malformed line fails the read."""
    return parse_strict(_text_lines(spark, path))


def read_csv_lenient(spark, path: str) -> DataFrame:
    """Replay-CSV files under ``path``; lines that fail in any field are skipped."""
    return parse_lenient(_text_lines(spark, path))
