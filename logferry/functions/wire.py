"""Strict parsing and serialization of the JSON bodies exchanged by senders and the receiver.

Spark's JSON parser is permissive: it ignores trailing text and turns a value of the wrong type into
null. Either must cause a delivery to be rejected, so values are parsed as strings and cast here.
"""

from collections.abc import Callable, Sequence
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from logferry.functions.ids import GUID_PATTERN
from logferry.schema import ACK_FIELDS, RECORD_FIELDS, Field

INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Group 1 is the timestamp truncated to microseconds. Any UTC offset is dropped, not applied.
_TIME_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?!\d)(?:\.\d{1,6})?)\d*(?:Z|[+-]\d\d:\d\d)?\z"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Matches a string (even unterminated) or number, plus its colon if it is a key; or any other text.
_TOKEN_PATTERN = rf'(?s)(?:{_STRING_PATTERN}?|{_NUMBER_PATTERN})(?:\s*+:)?|[^"\d-]++|.'
# Fast path for protocol keys, GUIDs and timestamps, which make up most of a body. Java matches
# literals and enumerated characters much faster than the general forms below, which also match them.
_KNOWN_KEYS = "|".join(
    dict.fromkeys(key for f in RECORD_FIELDS + ACK_FIELDS for key in f.keys)
)
_COMMON_FRAGMENT_PATTERN = (
    rf':"(?>[{ascii_letters}{digits}:.-]*)"[,}}]|"(?:{_KNOWN_KEYS})"'
)
# Matches a body that needs no escaping: short keys, small integers and no nested values.
_PLAIN_BODY_PATTERN = (
    rf"(?s)\A\s*+\[?+(?:{_COMMON_FRAGMENT_PATTERN}"
    rf'|[^"\d:\[-]++|:(?!\s*+\{{)|"[^"\\]{{0,1000}}+"|{_STRING_PATTERN}(?!\s*+:)'
    r"|(?:0|-?[1-9]\d{0,17}+)(?![\d.eE]))*+\z"
)
_KEY_CHUNK_PATTERN = r'(?s)(?:\A"|\G(?!\A))(?:\\u....|\\.|[^"\\]){1000}+'
# Matches a string, a bracket, or any other run of non-whitespace characters.
_BRACKET_TOKEN_PATTERN = rf'(?s){_STRING_PATTERN}?|[\[\]{{}}]|[^"\[\]{{}}\s]++'
_MAX_WRITE_DEPTH = (
    1000  # Maximum nesting depth the parser can serialize as text. Not configurable.
)

# Maps each field kind to a cast from its raw string, which returns null for invalid input.
_CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    "text": lambda text: text,
    "guid": lambda text: F.when(text.rlike(rf"\A{GUID_PATTERN}\z"), F.lower(text)),
    "number": lambda text: F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint")),
    "boolean": lambda text: F.when(text.isin("true", "1"), True).when(
        text.isin("false", "0"), False
    ),
    "time": lambda text: F.regexp_extract(text, _TIME_PATTERN, 1).try_cast(
        "timestamp_ntz"
    ),
}


def to_wire_object(fields: Sequence[Field]) -> Column:
    """Serialize the columns in `fields` as one JSON object, including keys with null values."""
    aliased_cols = (F.col(field.name).alias(field.keys[0]) for field in fields)
    return F.to_json(F.struct(*aliased_cols), _WRITE_OPTIONS)


def first_non_whitespace_char(body: Column) -> Column:
    """Return the first character of a body that isn't JSON whitespace."""
    return F.substring(F.ltrim(body, F.lit(" \t\r\n")), 1, 1)


def parse_raw_elements(body: Column, fields: Sequence[Field]) -> Column:
    """Parse a body into an array of structs holding the raw string value of each field.

    Non-object elements are null. The whole result is null unless the body is exactly one strict
    JSON array or object. A null body yields an empty array. Non-string values of any length or
    depth are returned as compact JSON, with their numbers preserved exactly as sent.
    """
    marker = F.hex(F.xxhash64(body))
    # Matches what `_escape_for_parser` inserts. Quotes are optional because parsing strips them
    # from a number that is a field's entire value.
    escape_pattern = F.format_string('":0,"%1$s|"?<%1$s|%1$s>"?', marker)
    plain_input = F.struct(
        body.alias("body"), F.lit(None).cast("string").alias("traces")
    )
    escaped_body = F.transform(
        F.array(_escape_for_parser(body, marker)), _quote_deep_values
    )[0]
    escaped_input = F.struct(escaped_body.alias("body"), escape_pattern.alias("traces"))
    parser_input = F.array(
        F.when(body.rlike(_PLAIN_BODY_PATTERN), plain_input).otherwise(escaped_input)
    )
    raw_elements = F.transform(
        parser_input, lambda x: _parse_raw_fields(x["body"], x["traces"], fields)
    )[0]
    return F.when(body.isNull(), F.array()).otherwise(raw_elements)


def _escape_for_parser(body: Column, marker: Column) -> Column:
    """Escape tokens that the parser would corrupt or reject, without making an invalid body valid.

    The parser converts numbers to doubles, so they are wrapped in marker-delimited strings. It
    rejects very long keys, so those are split into several object members.
    """

    def escape_token(token: Column, marker: Column) -> Column:
        quoted_number = F.concat(F.lit('"<'), marker, token, marker, F.lit('>"'))
        split_key = F.regexp_replace(
            token, F.lit(_KEY_CHUNK_PATTERN), F.concat(F.lit('$0":0,"'), marker)
        )
        is_key = token.endswith(":")
        is_number = token.rlike(r"\A-?\d")
        return F.when(is_key, split_key).when(is_number, quoted_number).otherwise(token)

    tokens = F.regexp_extract_all(body, F.lit(_TOKEN_PATTERN), 0)
    # Bind the marker via a single-element array so that it is evaluated once, not once per token.
    escaped = F.transform(
        F.array(marker), lambda m: F.transform(tokens, lambda t: escape_token(t, m))
    )
    return F.array_join(escaped[0], "")


def _quote_deep_values(body: Column) -> Column:
    """Quote the elements' nested values as strings if a valid body is too deep to serialize."""
    # Under an unknown key, the parser validates a value of any depth without serializing it.
    wrapped_body = F.concat(F.lit('{"unknown":'), body, F.lit("}"))
    is_valid = _parse_array_strict(wrapped_body, "struct<seal: string>").isNotNull()

    def quote_odd_segment(segment: Column, i: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.regexp_replace(segment, r'["\\]', r"\\$0"), F.lit('"')
        )
        return F.when(i % 2 == 1, quoted).otherwise(segment)

    def rewrite_body(tokens: Column) -> Column:
        bounds = _find_deep_token_spans(
            tokens, F.when(first_non_whitespace_char(body) == "[", 2).otherwise(1)
        )
        starts = F.array_prepend(bounds, 0)
        ends = F.array_append(bounds, F.size(tokens))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        texts = F.transform(
            segments, lambda segment, i: quote_odd_segment(F.array_join(segment, ""), i)
        )
        is_too_deep = (
            F.size(_find_deep_token_spans(tokens, F.lit(_MAX_WRITE_DEPTH))) > 0
        )
        return F.when(is_too_deep & is_valid, F.array_join(texts, "")).otherwise(body)

    return F.transform(
        F.array(F.regexp_extract_all(body, F.lit(_BRACKET_TOKEN_PATTERN), 0)),
        rewrite_body,
    )[0]


def _find_deep_token_spans(tokens: Column, max_depth: Column) -> Column:
    """Return alternating start and end offsets of token spans nested deeper than `max_depth`."""

    def scan_token(state: Column, token: Column) -> Column:
        pos = state["n"]
        depth = state["depth"]
        bounds = state["edges"]
        delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        was_inside = depth > max_depth
        extended_bounds = F.array_append(bounds, pos + was_inside.cast("int"))
        new_bounds = F.when(
            was_inside != (depth + delta > max_depth), extended_bounds
        ).otherwise(bounds)
        return F.struct(
            (pos + 1).alias("n"),
            (depth + delta).alias("depth"),
            new_bounds.alias("edges"),
        )

    initial_state = F.expr(
        "struct(0 AS n, 0 AS depth, cast(array() AS array<int>) AS edges)"
    )
    return F.aggregate(tokens, initial_state, scan_token)["edges"]


def _parse_raw_fields(
    body: Column, escape_pattern: Column, fields: Sequence[Field]
) -> Column:
    """Parse each element's fields as strings, removing `escape_pattern` matches unless it is null."""
    keys = [key for field in fields for key in field.keys]
    keyed_schema = "struct<{}>".format(", ".join(f"{key}: string" for key in keys))
    objects_only = _parse_array_strict(body, keyed_schema, seal_key=keys[0])
    elements = F.coalesce(objects_only, _parse_mixed_array(body, keyed_schema))

    # Keys may differ only in case, but struct lookups ignore case, so access them by position.
    positional_schema = "struct<{}>".format(
        ", ".join(f"_{i}: string" for i in range(len(keys)))
    )

    def to_named_struct(element: Column) -> Column:
        def extract_field(field: Field) -> Column:
            text = F.coalesce(*(element[f"_{keys.index(key)}"] for key in field.keys))
            unescaped = F.regexp_replace(text, escape_pattern, F.lit(""))
            return (
                F.when(escape_pattern.isNull(), text)
                .otherwise(unescaped)
                .alias(field.name)
            )

        return F.when(element.isNotNull(), F.struct(*map(extract_field, fields)))

    return F.transform(elements.cast(f"array<{positional_schema}>"), to_named_struct)


def cast_fields(raw_values: Column, fields: Sequence[Field]) -> Column:
    """Cast a struct of raw strings to a struct of typed values, with null where a cast fails."""
    return F.struct(
        *(_CONVERSIONS[f.kind](raw_values[f.name]).alias(f.name) for f in fields)
    )


def build_validation_error(pos: Column, reason: str, field: str = "") -> Column:
    return F.struct(
        pos.alias("pos"), F.lit(field).alias("field"), F.lit(reason).alias("reason")
    )


def validate_element(
    raw_values: Column, typed_values: Column, pos: Column, fields: Sequence[Field]
) -> Column:
    """Return all validation errors for one element, given its raw and typed values."""
    field_errors = (
        F.when(
            raw_values[field.name].isNotNull() & typed_values[field.name].isNull(),
            build_validation_error(pos, f"bad_{field.kind}", field.name),
        )
        for field in fields
    )
    return F.when(
        raw_values.isNull(), F.array(build_validation_error(pos, NOT_OBJECT))
    ).otherwise(F.array_compact(F.array(*field_errors)))


def format_validation_error(error: Column) -> Column:
    """Format a validation error as a human-readable message for the sender's operator."""
    location = F.concat_ws(
        ", field ", error["pos"], F.nullif(error["field"], F.lit(""))
    )
    return F.when(error["reason"] == INVALID_JSON, "Invalid JSON").otherwise(
        F.concat(F.lit("Element "), location, F.lit(": "), error["reason"])
    )


def _parse_array_strict(
    body: Column, element_type: str, seal_key: str = "seal"
) -> Column:
    """Parse a body as an array of `element_type`, returning null on failure.

    The body is wrapped in a list between two sentinels, which contain its hash and so can't occur
    in it. The list parses as [sentinel, value, sentinel] only if the body is exactly one JSON value.
    """
    marker = F.xxhash64(body).cast("string")
    sentinel = F.concat(F.lit(f'[{{"{seal_key}":"'), marker, F.lit('"}]'))
    is_object = first_non_whitespace_char(body) == "{"
    as_array = F.when(is_object, F.concat(F.lit("["), body, F.lit("]"))).otherwise(body)
    wrapped_body = F.concat(
        F.lit('{"list":['),
        sentinel,
        F.lit(","),
        as_array,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"list array<array<{element_type}>>, unreadable string"

    def unwrap(parsed: Column) -> Column:
        head, elements, tail = (F.get(parsed["list"], i) for i in range(3))
        is_valid = (
            parsed["unreadable"].isNull()
            & (F.size(parsed["list"]) == 3)
            & (head == tail)
            & tail.cast("string").contains(marker)
        )
        return F.when(is_valid & ((F.size(elements) == 1) | ~is_object), elements)

    # Bind the result via a single-element array so that `unwrap` can reuse it without reparsing.
    return F.transform(
        F.array(F.from_json(wrapped_body, schema, _READ_OPTIONS)), unwrap
    )[0]


def _parse_mixed_array(body: Column, object_type: str) -> Column:
    """Parse an array element by element, as a slower fallback when it contains non-objects."""
    raw_elements = _parse_array_strict(body, "string")
    # Parsed as a string, an object is indistinguishable from a string containing JSON. With a space
    # inserted after every quote, only the objects still begin with a brace.
    padded_elements = F.from_json(
        F.replace(body, F.lit('"'), F.lit('" ')), "array<string>", _READ_OPTIONS
    )
    return F.zip_with(
        raw_elements,
        padded_elements,
        lambda raw, padded: F.when(
            padded.startswith("{"), F.from_json(raw, object_type, _READ_OPTIONS)
        ),
    )
