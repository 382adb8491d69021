"""Column expressions. Everything here is built from Spark's own functions, so it
runs inside whole-stage code generation with no Python on the data path."""

from silverline.functions.calendar import hour_start_utc, month_start, utc_date
from silverline.functions.json import (
    EVENT_SCHEMA_DDL,
    decode_event,
    encode_json,
    json_shape,
    parse_event_time,
)
from silverline.functions.numbers import lenient_double

__all__ = [
    "EVENT_SCHEMA_DDL",
    "decode_event",
    "encode_json",
    "hour_start_utc",
    "json_shape",
    "lenient_double",
    "month_start",
    "parse_event_time",
    "utc_date",
]
