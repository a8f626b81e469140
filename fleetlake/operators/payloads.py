"""Decode JSON messages into typed events, and encode events as JSON."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import jsontext, let
from fleetlake.functions.clock import (
    format_iso_timestamp,
    parse_iso_timestamp,
    pad_missing_seconds,
)
from fleetlake.functions.numeric import finite_or_null
from fleetlake.functions.rules import LAKE_VALIDATED_COLUMNS, lake_reject_reason
from fleetlake.operators.rows import with_columns_computed_once
from fleetlake.schemas import EVENT_COLUMNS, MEASUREMENT_COLUMNS, PAYLOAD_FIELDS

# Maps each timestamp column to the payload field that holds it as a string.
_TIME_FIELDS = {"event_ts": "timestamp", "ingestion_ts": "ingestion_ts"}

# Fields for which the live jobs coerce values of the wrong JSON type.
_COERCIBLE_FIELDS = ("bus_id", "driver_id", "speed_kmh", "acceleration_ms2")


def decode(records: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Parse ``msg_value`` into the event ``columns`` and ``is_object``, keeping every record.

    A missing or mistyped field becomes null without affecting the others. All fields are null
    unless the payload is one complete object. Supports batch and streaming, binary or string input.

    Nearly every payload matches the schema and is parsed once. The rest fall back to a second,
    per-field parse. The result is wrapped in a generator because Catalyst would otherwise inline
    the projection into every pushed-down filter, repeating the parse.
    """
    text = jsontext.decode_utf8_or_hex("msg_value")
    fields = [_TIME_FIELDS.get(name, name) for name in columns]

    def build_event(payload: Column) -> Column:
        values = [_extract_field(name, payload).alias(name) for name in columns]
        is_object = payload.isNotNull().alias("is_object")
        raw_timestamp = (
            [payload["timestamp"].alias("_timestamp")] if "timestamp" in fields else []
        )
        return F.struct(
            is_object, *values, *raw_timestamp, payload["coerced"].alias("_coerced")
        )

    parsed = F.coalesce(_parse_strict(text, fields), _parse_per_field(text, fields))
    return records.select("*", F.inline(F.transform(F.array(parsed), build_event)))


def with_coercions(decoded: DataFrame) -> DataFrame:
    """Apply the type coercions that only the live jobs allow.

    Accepts quoted speeds and accelerations, quoted or fractional bus and driver ids, and event
    timestamps without seconds.
    """
    coerced = {name: F.coalesce(name, f"_coerced.{name}") for name in _COERCIBLE_FIELDS}
    event_ts = F.coalesce(
        "event_ts", parse_iso_timestamp(pad_missing_seconds("_timestamp"))
    )
    return decoded.withColumns({**coerced, "event_ts": event_ts})


def decode_leniently(records: DataFrame) -> DataFrame:
    """Return one row per message in ``msg_value``, with its ``element_no`` and event columns.

    Unlike ``decode``, this also accepts arrays of messages, field names in any ASCII case, quoted
    numbers, fractional ids, and timestamps without seconds.
    """
    tokens = jsontext.tokenize_scalars(jsontext.decode_utf8_or_hex("msg_value"))
    elements = let(
        tokens,
        lambda text: F.coalesce(
            jsontext.parse_json_strict(text, "array<string>"), F.array(text)
        ),
    )
    members = F.map_entries(jsontext.parse_json_strict("element", "map<string,string>"))

    def extract_value(name: str) -> Column:
        field = _TIME_FIELDS.get(name, name)
        matches = F.filter(
            "members", lambda member: member["key"].rlike(rf"(?i)^'{field}\z")
        )
        token = F.try_element_at(matches, F.lit(-1))["value"]
        return let(token, lambda token: _coerce_field(name, token))

    messages = records.select(
        "*", F.posexplode(elements).alias("element_no", "element")
    )
    objects = with_columns_computed_once(messages, members=members).filter(
        F.col("members").isNotNull()
    )
    events = with_columns_computed_once(
        objects, **{name: extract_value(name) for name in EVENT_COLUMNS}
    )
    return events.drop("element", "members")


def decode_valid_events(
    records: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Return records that pass lake validation, with at least ``columns``. Keeps duplicates."""
    required_cols = [
        name for name in EVENT_COLUMNS if name in (*columns, *LAKE_VALIDATED_COLUMNS)
    ]
    return decode(records, required_cols).filter(lake_reject_reason().isNull())


def encode_message() -> Column:
    """Serialise the row's event as single-line JSON in the vehicle message format."""
    timestamps = {
        field: format_iso_timestamp(name) for name, field in _TIME_FIELDS.items()
    }
    message = F.struct(
        *(timestamps.get(field, F.col(field)).alias(field) for field in PAYLOAD_FIELDS)
    )
    return F.to_json(message, {"ignoreNullFields": "false"})


def _parse_strict(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` from a JSON object; null unless each is absent or has its declared type."""

    def validate_payload(payload: Column) -> Column:
        is_valid, typed = payload.isNotNull(), payload
        for name in MEASUREMENT_COLUMNS:
            if name in fields:
                # Spark's JSON reader also accepts Infinity, quoted or unquoted, as a number.
                is_valid &= ~F.abs(payload[name]).eqNullSafe(math.inf)
        if "event_id" in fields:
            event_id = jsontext.variant_to_string(payload["event_id"])
            is_valid &= event_id.isNotNull() | payload["event_id"].isNull()
            typed = typed.withField("event_id", event_id)
        return F.when(is_valid, typed.withField("coerced", F.lit(None)))

    # A string field would accept any JSON value as raw text, so the id is parsed as a variant.
    types = {**PAYLOAD_FIELDS, "event_id": "variant"}
    schema = ", ".join(f"`{field}`: {types[field]}" for field in fields)
    return let(jsontext.parse_json_strict(text, f"struct<{schema}>"), validate_payload)


def _parse_per_field(text: Column, fields: Sequence[str]) -> Column:
    """Like ``_parse_strict`` for any object, with fallbacks for mistyped fields in ``coerced``."""

    def build_payload(field_casts: Column) -> Column:
        strict, coerced = [], []
        for index, field in enumerate(fields):
            casts = field_casts[index]
            declared_type = PAYLOAD_FIELDS[field]
            strict.append(
                casts["id" if field == "event_id" else declared_type].alias(field)
            )
            if field in _COERCIBLE_FIELDS:
                coerced.append(casts[f"coerced_{declared_type}"].alias(field))
        return F.when(
            field_casts.isNotNull(),
            F.struct(*strict, F.struct(*coerced).alias("coerced")),
        )

    def decode_token(token: Column) -> Column:
        return F.array(
            jsontext.decode_string_token(token), jsontext.decode_number_token(token)
        )

    values = F.transform(jsontext.extract_scalar_tokens(text, fields), decode_token)
    return let(
        F.transform(values, lambda value: _cast_to_field_types(value[0], value[1])),
        build_payload,
    )


def _cast_to_field_types(string: Column, number_text: Column) -> Column:
    """Return a struct of one JSON value cast to each supported field type."""
    number = number_text.try_cast("double")
    digits = F.when(number_text.rlike(r"^-?\d+\z"), number_text)
    return F.struct(
        F.coalesce(string, digits).alias("id"),
        string.alias("string"),
        digits.try_cast("int").alias("int"),
        F.coalesce(number, F.when(string == "NaN", math.nan)).alias("double"),
        F.coalesce(number.try_cast("int"), jsontext.parse_int32(string)).alias(
            "coerced_int"
        ),
        jsontext.parse_number(string).alias("coerced_double"),
    )


def _extract_field(name: str, payload: Column) -> Column:
    if name in _TIME_FIELDS:
        return parse_iso_timestamp(payload[_TIME_FIELDS[name]])
    return (
        payload[name].cast("bigint") if PAYLOAD_FIELDS[name] == "int" else payload[name]
    )


def _coerce_field(name: str, token: Column) -> Column:
    casts = _cast_to_field_types(
        jsontext.decode_string_token(token), jsontext.decode_number_token(token)
    )
    if name == "event_id":
        return casts["id"]
    if name in _TIME_FIELDS:
        return parse_iso_timestamp(pad_missing_seconds(casts["string"]))
    number = F.coalesce(casts["double"], finite_or_null(casts["coerced_double"]))
    return (
        number if name in MEASUREMENT_COLUMNS else number.try_cast("int").cast("bigint")
    )
