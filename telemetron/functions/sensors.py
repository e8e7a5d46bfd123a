"""Sensor kinds, seasonal comfort ranges and value grids.

A sensor id is a kind letter followed by a decimal ordinal: ``T`` temperature,
``E`` emission, ``H`` humidity.  The simulator that feeds the gateway draws
values from seasonal comfort ranges with a fixed number of decimals; the same
rules serve here to check readings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kind letter of a sensor id and the measured quantity it names.
KIND_LETTERS = {"T": "temperature", "E": "emission", "H": "humidity"}
KINDS = tuple(KIND_LETTERS.values())

# Comfort ranges per kind and season: (lo, hi).  Temperature and emission upper
# bounds are inclusive, humidity's is exclusive.  Emission is 0-0.008 all year.
COMFORT_RANGES = {
    "temperature": {"winter": (17.0, 24.0), "spring": (20.0, 25.0), "summer": (22.0, 27.0), "autumn": (18.0, 25.0)},
    "humidity": {"winter": (30.0, 45.0), "spring": (50.0, 65.0), "summer": (55.0, 70.0), "autumn": (45.0, 60.0)},
    "emission": {"winter": (0.0, 0.008), "spring": (0.0, 0.008), "summer": (0.0, 0.008), "autumn": (0.0, 0.008)},
}
# Whether the upper bound of a kind's range is itself in range.
HI_INCLUSIVE = {"temperature": True, "humidity": False, "emission": True}
# Decimals a reading of each kind is generated with.
DECIMALS = {"temperature": 2, "humidity": 0, "emission": 3}

ID_PATTERN = r"^[TEH][0-9]+\z"


def sensor_kind(sensor_id: Column) -> Column:
    """Kind of a well-formed id (letter then ASCII digits, nothing else), else null.

    Ids whose ordinal does not fit a bigint are treated as malformed.
    """
    well_formed = F.coalesce(sensor_id.rlike(ID_PATTERN), F.lit(False))
    ordinal = F.substring(sensor_id, 2, 1 << 30).try_cast("bigint")
    letter = F.substring(sensor_id, 1, 1)
    kind = None
    for ch, name in KIND_LETTERS.items():
        kind = F.when(letter == ch, F.lit(name)) if kind is None else kind.when(letter == ch, F.lit(name))
    return F.when(well_formed & ordinal.isNotNull(), kind)


def sensor_ordinal(sensor_id: Column) -> Column:
    """The ordinal of a well-formed id as a bigint (leading zeros ignored), else null."""
    return F.when(sensor_kind(sensor_id).isNotNull(), F.substring(sensor_id, 2, 1 << 30).try_cast("bigint"))


def _by_kind_season(kind: Column, season: Column, pick) -> Column:
    expr = None
    for k, seasons in COMFORT_RANGES.items():
        for s, bounds in seasons.items():
            cond = (kind == k) & (season == s)
            val = F.lit(pick(k, bounds))
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def range_lo(kind: Column, season: Column) -> Column:
    return _by_kind_season(kind, season, lambda k, b: b[0])


def range_hi(kind: Column, season: Column) -> Column:
    return _by_kind_season(kind, season, lambda k, b: b[1])


def kind_decimals(kind: Column) -> Column:
    expr = None
    for k, d in DECIMALS.items():
        expr = F.when(kind == k, F.lit(d)) if expr is None else expr.when(kind == k, F.lit(d))
    return expr


def in_range(value: Column, kind: Column, season: Column) -> Column:
    """lo <= value <= hi (value < hi for exclusive kinds); NaN is never in range."""
    lo, hi = range_lo(kind, season), range_hi(kind, season)
    inclusive = F.coalesce(kind.isin(*[k for k, inc in HI_INCLUSIVE.items() if inc]), F.lit(False))
    upper = F.when(inclusive, value <= hi).otherwise(value < hi)
    return F.when(lo.isNotNull(), ~F.isnan(value) & (value >= lo) & upper)


def on_grid(value: Column, kind: Column, season: Column | None = None) -> Column:
    """value equals itself rounded half-to-even to the kind's decimals; NaN never is."""
    known = kind_decimals(kind).isNotNull()
    if season is not None:
        known = known & season.isNotNull()
    grid = F.lit(False)
    for k, d in DECIMALS.items():
        grid = F.when(kind == k, F.bround(value, d) == value).otherwise(grid)
    return F.when(known, ~F.isnan(value) & grid)


def ranges_columns(value: Column, kind: Column, season: Column) -> dict[str, Column]:
    """lo, hi, in_range and on_grid of a reading; all null without kind or season."""
    known = kind.isNotNull() & season.isNotNull()
    return {
        "lo": F.when(known, range_lo(kind, season)),
        "hi": F.when(known, range_hi(kind, season)),
        "in_range": F.when(known, in_range(value, kind, season)),
        "on_grid": F.when(known, on_grid(value, kind, season)),
    }
