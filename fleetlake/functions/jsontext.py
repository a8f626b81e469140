"""Strict JSON parsing built on ``from_json`` and the variant type."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, to_column, let

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_NUMBER_PATTERN = r"^[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# Matches a string, a number that is not an object key, or everything after an unterminated quote.
_SCALAR_TOKEN_PATTERN = (
    r'"((?:[^"\\]++|\\.)*+)"'
    r"|((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN))(?!\s*+:)"
    r'|"[\s\S]*'
)

# Marks the end of the JSON wrapper. The value is random so that the input cannot forge it.
_END_SENTINEL = secrets.randbits(59)


def decode_utf8_or_hex(value: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, falling back to hex so that invalid input is preserved losslessly."""
    text = to_column(value).cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.concat(F.lit("0x"), F.hex(value))
    )


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON, returning null unless the text is exactly one value that matches ``schema``.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    Parsing the text as the first of two array items detects both cases, and the sentinel after
    the array verifies that the input did not close the wrapper itself.
    """
    wrapped = F.concat(
        F.lit('{"items":['), to_column(text), F.lit(f',null],"end":{_END_SENTINEL}}}')
    )
    parsed = F.from_json(
        wrapped, f"items array<{schema}>, end bigint, error string", _JSON_OPTIONS
    )

    def unwrap(result: Column) -> Column:
        is_valid = result["error"].isNull() & (F.size(result["items"]) == 2)
        return F.when(
            is_valid & (result["end"] == _END_SENTINEL), F.get(result["items"], 0)
        )

    return let(parsed, unwrap)


def parse_array_items(text: ColumnOrName) -> Column:
    """Return each item, of any type, as JSON text; null unless the input is one valid array."""
    via_variant = F.transform(
        parse_json_strict(text, "array<variant>"), lambda item: F.to_json(item)
    )
    # Variant parsing rejects objects with duplicate keys, even though they are valid JSON.
    return F.coalesce(via_variant, parse_json_strict(text, "array<string>"))


def parse_object_members(text: ColumnOrName) -> Column:
    """Return each top-level member's ``name`` and ``json_type``, keeping the last duplicate key.

    Returns null unless the input is one valid object. ``"7"`` and ``7`` are indistinguishable
    when parsed as strings, so every string is first prefixed with an apostrophe.
    """
    tagged = F.regexp_replace(text, _STRING_TOKEN_PATTERN, "\"'$1")
    members = parse_json_strict(tagged, "map<string,string>")

    def describe_member(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "'", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = F.substr(entry["key"], F.lit(2))
        return F.struct(name.alias("name"), json_type.alias("json_type"))

    def describe_unique_members(member_map: Column) -> Column:
        entries = F.map_entries(member_map)
        names = F.map_keys(member_map)
        deduplicated = F.filter(
            F.reverse(entries),
            lambda entry, index: F.array_position(F.reverse(names), entry["key"])
            == index + 1,
        )
        has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
        return F.transform(
            F.when(has_duplicates, deduplicated).otherwise(entries), describe_member
        )

    return let(members, describe_unique_members)


def variant_to_string(variant: Column) -> Column:
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def variant_to_double(variant: Column) -> Column:
    is_number = F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, variant.try_cast("double"))


def tokenize_scalars(text: ColumnOrName) -> Column:
    """Rewrite each JSON string and number as a token: a string tagged with its original type.

    ``"7"`` and ``7`` are indistinguishable when parsed as strings, and variant parsing rejects some
    valid JSON. Strings, including keys, therefore get a leading apostrophe and numbers a trailing
    one. ``decode_string_token`` and ``decode_number_token`` reverse the encoding.
    """
    return F.regexp_replace(text, _SCALAR_TOKEN_PATTERN, '"$2\'$1"')


def extract_scalar_tokens(text: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the named members' tokens in order; null unless the input is one valid object."""
    schema = ", ".join(f"`'{name}`: string" for name in names)

    def to_token_array(members: Column) -> Column:
        return F.when(
            members.isNotNull(), F.array(*(members[f"'{name}"] for name in names))
        )

    return let(
        parse_json_strict(tokenize_scalars(text), f"struct<{schema}>"), to_token_array
    )


def decode_string_token(token: Column) -> Column:
    return F.when(token.startswith("'"), F.substr(token, F.lit(2)))


def decode_number_token(token: Column) -> Column:
    """Return the original text of a number or unquoted NaN, normalizing the integer -0 to 0."""
    literal = F.when(token.rlike("^[-0-9N][^']*'"), F.replace(token, F.lit("'")))
    return F.regexp_replace(literal, r"^-0\z", "0")


def parse_int32(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string, such as "7", "-1e2", "5." or ".5", as a double."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
