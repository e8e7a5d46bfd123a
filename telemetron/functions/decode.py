"""Decoding of topic message payloads into typed readings.

The gateway publishes three payload forms:

* positional ``id,value,time,ip`` (what the table ingest expects),
* labelled ``id=…,value=…,time=…,ip=…`` (what the gateway actually sends),
* a JSON object with members ``id``, ``value`` (string or number), ``ip`` and
  ``time`` (a number).

``time`` is epoch seconds with up to three decimals.  ``input_time`` keeps the
historical convention of the time text with every dot removed (which only
gives milliseconds when exactly three decimals were printed), and
``event_ms`` is the exact epoch millisecond derived by decimal arithmetic.

All decoding is expressed with built-in column functions: ``split`` for the
text forms and the VARIANT type (``try_parse_json``) for JSON, so that member
types can be checked strictly without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIONAL = "positional"
LABELLED = "labelled"
JSON = "json"

# Failure reasons, in the order they are tested.
REASON_NULL = "null"
REASON_ENCODING = "encoding"
REASON_FIELDS = "fields"
REASON_NUMBER = "number"

# A measurement: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, or NaN; surrounding white space is allowed.
NUMBER_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*\z"
# A plain decimal number of seconds, the only shape event_ms is derived from.
PLAIN_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# Variant types that count as a JSON number.
_JSON_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def payload_text(value: Column) -> Column:
    """The payload bytes reinterpreted as text (validity is checked separately)."""
    return value.cast("string")


def is_number_text(text: Column) -> Column:
    """True when ``text`` is a decimal number, exponent form or NaN (spaces allowed)."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def _to_double(text: Column) -> Column:
    # Strip the white space the number pattern allows before casting.
    return F.regexp_replace(text, r"^\s+|\s+\z", "").try_cast("double")


def number_value(text: Column) -> Column:
    """The double value of a text accepted by :func:`is_number_text`, else null."""
    return F.when(is_number_text(text), _to_double(text))


def input_time_text(time_text: Column) -> Column:
    """The legacy ``input_time``: the time text with every '.' removed, unchecked."""
    return F.replace(time_text, F.lit("."), F.lit(""))


def event_ms_from_seconds_text(time_text: Column) -> Column:
    """Epoch milliseconds (rounded down) of a plain decimal number of seconds.

    Computed from the integer and fraction digits separately so that it is
    exact for any number of decimals; null when the text is not a plain
    decimal or does not fit a bigint.
    """
    whole = F.regexp_extract(time_text, r"^([0-9]+)", 1)
    frac = F.regexp_extract(time_text, r"\.([0-9]+)\z", 1)
    millis = F.rpad(F.substring(frac, 1, 3), 3, "0").cast("bigint")
    ms = F.try_add(F.try_multiply(whole.try_cast("bigint"), F.lit(1000)), millis)
    return F.when(time_text.rlike(PLAIN_DECIMAL_PATTERN), ms)


def _text_fields(text: Column) -> Column:
    """Comma-separated fields after dropping trailing empty fields."""
    return F.split(F.regexp_replace(text, r",+\z", ""), ",", -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _variant_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _variant_text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _is_json_number(type_name: Column) -> Column:
    return type_name.isin(*_JSON_NUMBER_TYPES) | type_name.startswith("DECIMAL")


DECODED_FIELDS = ("format", "id", "value", "input_time", "ip", "event_ms", "reason")


def add_decoded(df: DataFrame, value: str = "value", forms: tuple[str, ...] = (POSITIONAL, LABELLED, JSON),
                prefix: str = "_d_") -> DataFrame:
    """Adds the decode result of the binary payload column ``value``.

    New columns (named ``prefix`` + field): ``format``, ``id``, ``value``,
    ``input_time``, ``ip``, ``event_ms`` (null unless the payload decodes) and
    ``reason`` (null when it decodes, else the first failure reason).
    ``forms`` restricts the payload forms recognised; text that is not
    recognised as JSON or labelled is read positionally.

    The work is split into consecutive projections so that each intermediate
    (the text, its fields, the parsed JSON) is computed once per row and
    reused, and JSON is parsed only for payloads that start with ``{``.
    """
    p = prefix
    text = payload_text(F.col(value))
    json_on, labelled_on = JSON in forms, LABELLED in forms

    # Stage 1: text, validity, fields and form.
    stage1 = df.withColumns({
        f"{p}valid": F.coalesce(F.is_valid_utf8(text), F.lit(False)),
        f"{p}fields": _text_fields(text),
        f"{p}json": (F.coalesce(text.startswith("{"), F.lit(False)) if json_on else F.lit(False)),
    })
    fields = F.col(f"{p}fields")
    is_json = F.col(f"{p}json")
    first = F.get(F.split(text, ",", 2), 0)
    labelled = (~is_json & F.coalesce(first.startswith("id="), F.lit(False))) if labelled_on else F.lit(False)
    stage2 = stage1.withColumns({
        f"{p}labelled": labelled,
        f"{p}variant": F.when(is_json, F.try_parse_json(text)),
    })

    # Stage 2: the four field texts and whether the shape is right.
    is_lab = F.col(f"{p}labelled")
    v = F.col(f"{p}variant")
    prefixes = ("id=", "value=", "time=", "ip=")
    enough = F.size(fields) >= 4
    lab_ok = enough
    for i, pre in enumerate(prefixes):
        lab_ok = lab_ok & F.coalesce(F.get(fields, i).startswith(pre), F.lit(False))
    value_type = _variant_type(v, "$.value")
    json_ok = (
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
        & F.coalesce(_variant_type(v, "$.id") == "STRING", F.lit(False))
        & F.coalesce(_variant_type(v, "$.ip") == "STRING", F.lit(False))
        & F.coalesce((value_type == "STRING") | _is_json_number(value_type), F.lit(False))
        & F.coalesce(_is_json_number(_variant_type(v, "$.time")), F.lit(False))
    )

    # A parsed number loses its trailing zeros, so the time is taken as written if it is the number that was parsed.
    parsed_time = _variant_text(v, "$.time")
    written_time = F.regexp_extract(text, r'"time"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?)\s*[,}]', 1)
    json_time = F.when(written_time.try_cast("double") == parsed_time.try_cast("double"), written_time).otherwise(parsed_time)

    def pick(i: int, member: str) -> Column:
        lab = F.substring(F.get(fields, i), len(prefixes[i]) + 1, 1 << 30)
        return F.when(is_json, json_time if member == "time" else _variant_text(v, f"$.{member}")).when(is_lab, lab).otherwise(F.get(fields, i))

    stage3 = stage2.withColumns({
        f"{p}shape": F.when(is_json, json_ok).when(is_lab, lab_ok).otherwise(enough),
        f"{p}id_t": pick(0, "id"),
        f"{p}value_t": pick(1, "value"),
        f"{p}time_t": pick(2, "time"),
        f"{p}ip_t": pick(3, "ip"),
        f"{p}format_t": F.when(is_json, F.lit(JSON)).when(is_lab, F.lit(LABELLED)).otherwise(F.lit(POSITIONAL)),
    })

    # Stage 3: failure reason, then typed values for rows that decode.
    value_t = F.col(f"{p}value_t")
    reason = (
        F.when(F.col(value).isNull(), F.lit(REASON_NULL))
        .when(~F.col(f"{p}valid"), F.lit(REASON_ENCODING))
        .when(~F.col(f"{p}shape"), F.lit(REASON_FIELDS))
        .when(~is_number_text(value_t), F.lit(REASON_NUMBER))
    )
    stage4 = stage3.withColumn(f"{p}reason", reason)
    ok = F.col(f"{p}reason").isNull()
    time_t = F.col(f"{p}time_t")
    stage5 = stage4.withColumns({
        f"{p}format": F.when(ok, F.col(f"{p}format_t")),
        f"{p}id": F.when(ok, F.col(f"{p}id_t")),
        f"{p}value": F.when(ok, _to_double(value_t)),
        f"{p}input_time": F.when(ok, input_time_text(time_t)),
        f"{p}ip": F.when(ok, F.col(f"{p}ip_t")),
        f"{p}event_ms": F.when(ok, event_ms_from_seconds_text(time_t)),
    })
    scratch = ("valid", "fields", "json", "labelled", "variant", "shape", "id_t", "value_t", "time_t", "ip_t", "format_t")
    return stage5.drop(*[f"{p}{c}" for c in scratch])
