"""Strict parsing of device JSON payloads with ``from_json``.

The collector has to work around two limitations of ``from_json``:

* It ignores content after the first value. The payload is therefore wrapped in an array between
  two sentinels derived from its hash, which are at the expected indices only if the payload is
  exactly one value.
* With a string schema, ``true`` and ``"true"`` are indistinguishable. Where that matters, a marker
  is inserted after the opening quote of every string. The resulting *marked field* is the marker
  plus the unescaped content for a string, null for ``null``, and the JSON text for anything else.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline.functions.numbers import is_finite, shortest_text

# Keys required in every payload.
LABEL_KEYS = ("sensor_id", "type")
NUMBER_KEYS = ("value", "latitude", "longitude")
REQUIRED_KEYS = LABEL_KEYS + NUMBER_KEYS

_STRING_MARKER = "_"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# A decimal number in ASCII, with optional whitespace, sign, exponent and '_' between digits.
_DIGITS = r"\d++(?:_\d++)*+"
_MANTISSA = rf"{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS}"
_DECIMAL = rf"\A\s*+[+-]?(?:{_MANTISSA})(?:[eE][+-]?{_DIGITS})?\s*+\z"

# The layout that most firmware sends: just the required keys, in order, with plain ASCII values.
_PLAIN_LABEL = r'"[ !#-\[\]-~]*+"'
_PLAIN_NUMBER = r'(?:(?:0|-0(?=\.)|-?[1-9]\d*+)(?:\.\d++)?+|"[-.\d]++")'
_FAST_PATH_PATTERN = r"\A\{%s\}\z" % ", ?".join(
    f'"{key}": ?{_PLAIN_LABEL if key in LABEL_KEYS else _PLAIN_NUMBER}'
    for key in REQUIRED_KEYS
)


def parse_payload(payload: Column) -> Column:
    """Parse the required fields into a struct of strings; null unless given one strict JSON object.

    Keys are case-sensitive, and duplicate keys use the last value. Booleans become 1 and 0, and an
    id or type that is an array or object becomes null. Payloads in the common layout take a fast
    path that splits on delimiters instead of parsing JSON.
    """
    text = payload.cast("string")
    return F.when(text.rlike(_FAST_PATH_PATTERN), _extract_fields_fast(text)).otherwise(
        _parse_json_fields(payload)
    )


def coerce_number(text: Column) -> Column:
    """Cast a `parse_payload` field to double; null unless it is a finite decimal number."""
    number = F.replace(text, F.lit("_")).try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(number), number)


def payload_json_types(payload: Column) -> Column:
    """Return a struct of each required field's `json_type`; null as in `parse_payload`."""

    def get_field_types(fields: Column) -> Column:
        type_cols = (
            json_type(fields[_STRING_MARKER + key]).alias(key) for key in REQUIRED_KEYS
        )
        return F.when(fields.isNotNull(), F.struct(*type_cols))

    return _let(_parse_marked_fields(payload), get_field_types)


def payload_entries(payload: Column) -> Column:
    """Return all top-level keys and values as marked fields, preserving order and duplicates."""
    return F.map_entries(
        _parse_strict_object(payload, "map<string,string>", marked=True)
    )


def string_content(marked: Column) -> Column:
    """Strip the marker from a marked JSON string field."""
    return F.substr(marked, F.lit(len(_STRING_MARKER) + 1))


def json_type(marked: Column) -> Column:
    """Return the JSON type of a marked field.

    One of ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    """
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith(_STRING_MARKER), "string")
        .when(marked.isin("true", "false"), "boolean")
        .when(marked.startswith("["), "array")
        .when(marked.startswith("{"), "object")
        .otherwise("number")
    )


def _extract_fields_fast(text: Column) -> Column:
    def extract_label(closing_quote_index: int) -> Column:
        return F.substring_index(
            F.substring_index(text, '"', closing_quote_index), '"', -1
        )

    def extract_number(colon_index: int) -> Column:
        return F.btrim(
            F.substring_index(F.substring_index(text, ":", colon_index), ",", 1),
            F.lit(' "}'),
        )

    fields = (
        extract_label(4),
        extract_label(8),
        extract_number(-3),
        extract_number(-2),
        extract_number(-1),
    )
    return F.struct(
        *(field.alias(key) for field, key in zip(fields, REQUIRED_KEYS, strict=True))
    )


def _parse_json_fields(payload: Column) -> Column:
    """Parse the payload, reparsing with string markers only if a field's JSON type is ambiguous."""

    def resolve_fields(fields: Column) -> Column:
        ambiguity_checks = [fields[key].isin("true", "false") for key in REQUIRED_KEYS]
        for label in (fields[key] for key in LABEL_KEYS):
            # The original value may be an array, an object, or a number that Spark reformatted.
            ambiguity_checks.append(F.substring(label, 1, 1).isin("[", "{", '"'))
            ambiguity_checks.append(label.contains(".") & label.contains("E"))
        required_fields = F.struct(*(fields[key].alias(key) for key in REQUIRED_KEYS))
        reparsed_fields = _let(_parse_marked_fields(payload), _strip_markers)
        return F.when(reduce(or_, ambiguity_checks), reparsed_fields).when(
            fields.isNotNull(), required_fields
        )

    return _let(
        _parse_strict_object(payload, _build_struct_schema(""), marked=False),
        resolve_fields,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _build_struct_schema(prefix: str) -> str:
    return f"struct<{''.join(f'{prefix}{key}:string,' for key in REQUIRED_KEYS)}seal:string>"


def _parse_strict_object(payload: Column, object_type: str, marked: bool) -> Column:
    text = F.try_validate_utf8(payload.cast("string"))
    if marked:
        text = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    sentinel = F.xxhash64(payload).cast("string")
    parts = (
        '{"items":[{"seal":"',
        sentinel,
        '"},',
        text,
        ',{"seal":"',
        sentinel,
        '"}]}',
    )
    wrapped_json = F.concat(*map(F.lit, parts))

    def extract_single_object(parsed: Column) -> Column:
        before, obj, after = (F.get(parsed["items"], index) for index in range(3))
        is_valid = (
            parsed["error"].isNull()
            & (before["seal"] == sentinel)
            & (after["seal"] == sentinel)
        )
        return F.when(is_valid, obj)

    schema = f"items array<{object_type}>, error string"
    return _let(
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_single_object
    )


def _parse_marked_fields(payload: Column) -> Column:
    return _parse_strict_object(
        payload, _build_struct_schema(_STRING_MARKER), marked=True
    )


def _strip_markers(fields: Column) -> Column:
    def normalize_field(key: str) -> Column:
        marked = fields[_STRING_MARKER + key]
        scalar = (
            F.when(marked.startswith(_STRING_MARKER), string_content(marked))
            .when(marked == "true", "1")
            .when(marked == "false", "0")
        )
        if key in NUMBER_KEYS:
            return scalar.otherwise(marked)
        # Spark serializes a number that overflows a double as a quoted "Infinity".
        float_text = shortest_text(F.btrim(marked, F.lit('"')).try_cast("double"))
        return scalar.when(marked.rlike(r"\A-?\d+\z"), marked).otherwise(float_text)

    return F.struct(*(normalize_field(key).alias(key) for key in REQUIRED_KEYS))
