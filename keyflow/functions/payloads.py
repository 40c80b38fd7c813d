"""Strict decoding of JSON reading payloads.

A payload is UTF-8 bytes holding one JSON object whose names are only
``station``, ``temperature`` and ``humidity``. Decoding tells three outcomes
apart:

* ``null``: no payload, zero bytes, or the JSON literal ``null``;
* ``ok``: a well-formed object with only known names. ``station`` is the
  string (null when missing or null); each measure is a JSON number, or a
  string holding a decimal number, ``NaN``, ``Infinity`` or ``-Infinity``,
  and defaults to 0.0 when missing or null;
* ``error``: bytes that are not UTF-8, malformed text (also single quotes, and line
  breaks or tabs inside a string), trailing commas, text after the object, arrays,
  unknown names, a station that is not a string or a measure that is not a number.

Everything runs as built-in JSON expressions: ``json_object_keys`` checks that
the text is a single well-formed object and yields its names, and
``from_json`` with string-typed measures extracts them as raw text so that
numbers and numeric strings can be validated the same way. The station is read
as a variant, which still knows whether it was a string. Both functions ignore
what follows the first JSON value, so the text is also read as the only item of
an array and as the only value of an object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_FIELDS = ("station", "temperature", "humidity")

STATUS_NULL = "null"
STATUS_OK = "ok"
STATUS_ERROR = "error"

# Why a payload could not be decoded.
ERROR_MALFORMED = "malformed"
ERROR_UNKNOWN_FIELD = "unknown_field"
ERROR_NOT_NUMERIC = "not_numeric"
ERROR_NOT_TEXT = "not_text"

# ``damaged`` gets the text that the reader could not parse to its end.
_RAW_SCHEMA = "station VARIANT, temperature STRING, humidity STRING, damaged STRING"
_STRICT = {"columnNameOfCorruptRecord": "damaged", "allowSingleQuotes": "false"}
# A measure's text: a decimal number with optional exponent, or a special value.
_MEASURE = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"
# Stands for bytes that are not UTF-8; no JSON text begins like this.
_NOT_TEXT = "\ufffd"
_JSON_BLANK = "\t\n\r "


def payload_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text; bytes that are not UTF-8 become malformed text."""
    text = F.try_validate_utf8(value.cast("string"))
    return F.when(value.isNotNull(), F.coalesce(text, F.lit(_NOT_TEXT)))


def _measure(raw: Column) -> Column:
    return F.when(raw.isNull(), F.lit(0.0)).otherwise(raw.try_cast("double"))


def json_names(text: Column) -> Column:
    """Top-level names of a single well-formed JSON object, else null."""
    one_item = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    one_value = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}")))) == 1
    return F.when(one_item & one_value, F.json_object_keys(text))


def json_raw_fields(text: Column) -> Column:
    """The known fields and what is ``damaged``.

    Measures are raw text, so numbers keep their spelling; the station is a variant.
    """
    return F.from_json(text, _RAW_SCHEMA, _STRICT)


def decoded_fields(text: Column, names: Column, raw: Column) -> dict[str, Column]:
    """``status, error, station, temperature, humidity`` from a payload's parts.

    ``names`` and ``raw`` are ``json_names(text)`` and ``json_raw_fields(text)``,
    passed in so that a caller can compute each once per row. ``error`` says
    why a payload has status ``error``: not a single well-formed JSON object,
    a name other than the three known ones, a measure that is not a number, or
    a station that is not a string.
    """
    trimmed = F.btrim(text, F.lit(_JSON_BLANK))
    is_null = text.isNull() | (text == F.lit("")) | (trimmed == F.lit("null"))
    known = F.forall(names, lambda n: n.isin(*READING_FIELDS))
    numeric = (raw["temperature"].isNull() | raw["temperature"].rlike(_MEASURE)) & (
        raw["humidity"].isNull() | raw["humidity"].rlike(_MEASURE)
    )
    kind = F.schema_of_variant(raw["station"])
    textual = kind.isNull() | kind.isin("STRING", "VOID")
    well_formed = names.isNotNull() & raw["damaged"].isNull()
    ok = well_formed & known & numeric & textual
    status = (
        F.when(is_null, F.lit(STATUS_NULL))
        .when(F.coalesce(ok, F.lit(False)), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_ERROR))
    )
    is_ok = status == F.lit(STATUS_OK)
    error = (
        F.when(status != F.lit(STATUS_ERROR), F.lit(None).cast("string"))
        .when(~well_formed, F.lit(ERROR_MALFORMED))
        .when(~known, F.lit(ERROR_UNKNOWN_FIELD))
        .when(~F.coalesce(numeric, F.lit(False)), F.lit(ERROR_NOT_NUMERIC))
        .otherwise(F.lit(ERROR_NOT_TEXT))
    )
    return {
        "status": status,
        "error": error,
        "station": F.when(is_ok, F.try_variant_get(raw["station"], "$", "string")),
        "temperature": F.when(is_ok, _measure(raw["temperature"])),
        "humidity": F.when(is_ok, _measure(raw["humidity"])),
    }


def decode_reading(text: Column) -> Column:
    """Decode payload text into ``struct<status, error, station, temperature, humidity>``.

    A single-column form for small projections; the ``decode`` operator
    computes the JSON parse once per row instead.
    """
    fields = decoded_fields(text, json_names(text), json_raw_fields(text))
    return F.struct(*[c.alias(n) for n, c in fields.items()])
