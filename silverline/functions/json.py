"""JSON decoding and encoding of event messages.

Decoding is permissive: a message that is not one JSON object gives a row whose
fields are all null, and inside an object a missing, null, mistyped or out-of-range
field is null while the other fields survive. Nothing is dropped and nothing raises.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed event schema of the topic: field name and Spark type, in message order.
EVENT_FIELDS = (
    ("event_id", "string"),
    ("user_id", "int"),
    ("product_id", "int"),
    ("action", "string"),
    ("timestamp", "timestamp"),
)
EVENT_SCHEMA_DDL = ", ".join(f"`{name}` {kind}" for name, kind in EVENT_FIELDS)

# The timestamp is read as text first and parsed by the rule below, so that the
# accepted forms do not depend on Spark's lenient cast (which also takes bare dates).
_RAW_EVENT_DDL = "event_id string, user_id int, product_id int, action string, timestamp string"

# ISO-8601 date-time: 'T' or space separator, up to six fraction digits, optional
# 'Z' or +hh:mm / -hh:mm offset.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

# Encoding options: instants as ISO-8601 UTC with microseconds, whatever the session zone.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to an instant; text without an offset is UTC; other text is null."""
    zoned = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def message_text(value: Column) -> Column:
    """A message payload (binary) as UTF-8 text."""
    return value.cast("string")


# Explicit permissive decoding. Catalyst rewrites an option-less ``from_json(x).field``
# into a separate single-field parse per field read; with options set, the one parse
# is kept and subexpression elimination evaluates it once per row for all fields.
# The other options refuse what Spark accepts beyond JSON.
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                   "allowNonNumericNumbers": "false"}


def parse_once(text: Column, schema: str) -> Column:
    """``from_json`` whose result is shared by every field read from it."""
    return F.from_json(text, schema, _DECODE_OPTIONS)


def is_json_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value; null for null.

    The parser stops after the first value, so the text is read as one of two elements of
    an array: text after the value, or a second value, then breaks or lengthens it.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _DECODE_OPTIONS)
    return F.when(text.isNotNull(), F.coalesce(F.size(pair) == 2, F.lit(False)))


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object; null for null."""
    return text.rlike(r"^\s*\{") & is_json_value(text)


# Everything up to the next number outside of strings, and that number. Each match starts where
# the last one ended, so a string is never entered.
_NEXT_NUMBER = r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


# A number right after a field's name that the parser may write in another form, such as 1.50 or -0.
_NUMBER_TO_KEEP = r'"\s*:\s*(?:-?[0-9]++[.eE]|-0)'


def fields_as_text(text: Column, without: Collection[str] = ()) -> Column:
    """The top-level fields of a JSON object by name, their values as text; null for other texts.

    Texts lose their quotes and escapes, numbers are as written, and objects and arrays are JSON.
    Of fields with the same name the last one counts. ``without`` names fields to leave out.
    """
    # Through an array of one, so that the text is checked once.
    return F.transform(F.array(F.when(is_json_object(text), text)), lambda one: _object_fields(one, without))[0]


def _object_fields(text: Column, without: Collection[str]) -> Column:
    """``fields_as_text`` of a text that is known to be one JSON object or null."""
    def entries(some: Column) -> Column:
        return F.map_entries(F.from_json(some, "map<string,string>", _DECODE_OPTIONS))

    # The parser writes 1.50 as 1.5, so where there are such numbers they are also read as texts. That
    # changes those inside of objects and arrays too, which are therefore taken from the first reading.
    quoted = entries(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'))
    as_written = F.zip_with(entries(text), quoted, lambda plain, exact: F.struct(
        plain["key"].alias("key"),
        F.when(plain["value"].rlike(r"^[\[{]"), plain["value"]).otherwise(exact["value"]).alias("value")))
    fields = F.when(text.rlike(_NUMBER_TO_KEEP), as_written).otherwise(entries(text))
    wanted = F.filter(fields, lambda field: ~field["key"].isin(*without)) if without else fields

    def last_of_name(every: Column) -> Column:
        names = F.transform(every, lambda field: field["key"])
        return F.filter(every, lambda field, at: ~F.array_contains(F.slice(names, at + 2, F.size(names)), field["key"]))

    # Through an array of one, so that the fields are read once.
    return F.map_from_entries(F.transform(F.array(wanted), last_of_name)[0])


def parse_event(text: Column, further: dict[str, str] | None = None) -> Column:
    """An event message's declared fields, its time still as text; null unless it is one JSON object."""
    schema = ", ".join([_RAW_EVENT_DDL, *(f"`{name}` {kind}" for name, kind in (further or {}).items())])
    return parse_once(F.when(is_json_object(text), text), schema)


def event_fields(raw: Column, text: Column, further: dict[str, str] | None = None,
                 others: str | None = None) -> list[Column]:
    """The columns of an event from its message's text and what ``parse_event`` made of it."""
    declared = [*(name for name, _ in EVENT_FIELDS), *(further or {})]
    return [
        *((parse_event_time(raw[name]) if name == "timestamp" else raw[name]).alias(name) for name in declared),
        # Only one JSON object has been parsed, so the text needn't be checked again.
        *([_object_fields(F.when(raw.isNotNull(), text), declared).alias(others)] if others else []),
    ]


def decode_event(value: Column, further: dict[str, str] | None = None, others: str | None = None) -> Column:
    """Decode a binary or string payload into the event struct (see module docstring).

    ``further`` declares fields beyond the fixed schema, by name with their Spark type.
    ``others`` names a map that takes all fields that aren't declared (``fields_as_text``).
    """
    text = message_text(value)
    return F.struct(*event_fields(parse_event(text, further), text, further, others))


def json_shape(text: Column) -> Column:
    """Classify a payload: 'object', 'null_value', 'empty', 'not_object' or 'not_json'."""
    return (
        F.when(text.isNull(), F.lit("null_value"))
        .when(F.regexp_replace(text, r"\s", "") == "", F.lit("empty"))
        .when(is_json_object(text), F.lit("object"))
        .when(is_json_value(text), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def encode_json(*cols: Column | str) -> Column:
    """Encode columns as one UTF-8 JSON object per row (binary), nulls omitted."""
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS).cast("binary")
