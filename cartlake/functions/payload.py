"""Strict parsing of JSON message payloads with `from_json`.

On its own, `from_json` accepts invalid payloads and discards information that ingestion needs:

* It stops after the first value and ignores trailing content. To detect this, the payload is wrapped in an array
  followed by a sentinel derived from its hash, and is valid only if exactly those two elements are parsed.
* Parsed as strings, `5` and `"5"` are indistinguishable; parsed as a number, a mistyped value leaves the earlier
  value of a duplicate key in place. When types are ambiguous, all members are therefore parsed as strings, with a
  space inserted after every quote that follows a colon. Such a quote either opens a string value, which the space
  then marks as a string, or closes a string, where the space is insignificant whitespace.
* A fractional number parsed as a string is converted via a double and loses precision. When this may have happened,
  numbers are quoted and wrapped in tags derived from the payload hash before the second parse.

In this module, a "member" is an object member's value in this marked string form.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

_STRING_MARK = " "
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    "maxNestingDepth": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

# Captures everything up to the next number outside a string, then the number itself if it is a well-formed value.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)
# Matches parser output whose original value may have contained a fraction, an exponent or a negative zero.
_MAYBE_REWRITTEN = r'\A(?:[\[{"]|0\z|-?[0-9]++\.)'


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def parse_json_object(payload: Column, field_types: Mapping[str, str]) -> Column:
    """Parse bytes into a struct with the given field names and SQL types; null unless they are one JSON object.

    Numeric fields are null if the value is quoted or does not fit the type. String fields hold non-string values as
    JSON text with the original digits. The first field must be a string. A message is parsed a second time only if
    it is invalid or has a string field that looks like a fractional number or a nested value.
    """
    first_field = next(iter(field_types))
    text = utf8_text(payload)
    tag = concat(lit("#"), xxhash64(payload).cast("string"), lit("#"))

    def cast_members(members: Column) -> Column:
        return struct(
            *(
                _cast_member(members[name], dtype, tag).alias(name)
                for name, dtype in field_types.items()
            )
        )

    def null_if_ambiguous(fields: Column) -> Column:
        checks = (
            fields[name].rlike(_MAYBE_REWRITTEN)
            for name, dtype in field_types.items()
            if dtype == "string"
        )
        finite = struct(
            *(
                _null_if_infinite(fields[name], dtype).alias(name)
                for name, dtype in field_types.items()
            )
        )
        return when(reduce(or_, checks), None).otherwise(finite)

    def parse(
        source: Column,
        types: Mapping[str, str],
        postprocess: Callable[[Column], Column],
    ) -> Column:
        schema = (
            f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in types.items())}>"
        )
        return _parse_strict_json(
            payload,
            source,
            schema,
            first_field,
            lambda item: item[first_field],
            postprocess,
        )

    replacement = concat(lit('$1"'), tag, lit("$2"), tag, lit('"'))
    tagged_text = regexp_replace(_marked(payload), lit(_NEXT_NUMBER), replacement)
    return coalesce(
        parse(text, field_types, null_if_ambiguous),
        parse(tagged_text, dict.fromkeys(field_types, "string"), cast_members),
    )


def parse_json_members(payload: Column) -> Column:
    """Parse a single JSON object into an array of (key, value) entries, keeping the last value of a duplicate key."""

    def deduplicate_keys(members: Column) -> Column:
        keys = map_keys(members)
        entries = map_entries(members)
        deduped = F.filter(
            entries,
            lambda entry, i: ~array_contains(
                F.slice(keys, i + 2, size(keys)), entry.key
            ),
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduped
        )

    return _parse_strict_json(
        payload,
        _marked(payload),
        "map<string, string>",
        "seal",
        lambda item: item["seal"],
        deduplicate_keys,
    )


def document_type(payload: Column) -> Column:
    """Return 'object' or 'other' if the payload is a single well-formed JSON value, otherwise null."""
    json_type = when(payload.cast("string").rlike(r"\A\s*\{"), "object").otherwise(
        "other"
    )
    text = utf8_text(payload)
    return _parse_strict_json(
        payload,
        text,
        "string",
        "seal",
        lambda item: get_json_object(item, "$.seal"),
        lambda _: json_type,
    )


def member_type(member: Column) -> Column:
    """Return the JSON type of a member: string, number, boolean, object, array or null."""
    return (
        when(member.isNull(), "null")
        .when(member.startswith(_STRING_MARK), "string")
        .when(member.startswith("{"), "object")
        .when(member.startswith("["), "array")
        .when(member.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _marked(payload: Column) -> Column:
    return regexp_replace(utf8_text(payload), r':\s*+"', f"$0{_STRING_MARK}")


def _null_if_infinite(value: Column, dtype: str) -> Column:
    """Return null for numbers that overflow a double, which the parser reads as infinity."""
    return when(F.abs(value) < float("inf"), value) if dtype == "double" else value


def _cast_member(member: Column, dtype: str, tag: Column) -> Column:
    """Cast a member to `dtype`, removing string markers and the `tag` on both sides of each number."""
    is_string = member.startswith(_STRING_MARK)
    quote = lit('"')
    if dtype != "string":
        return when(
            ~is_string, _null_if_infinite(replace(member, tag).try_cast(dtype), dtype)
        )
    unmarked = replace(member, lit(f':"{_STRING_MARK}'), lit(':"'))
    json_text = reduce(replace, (concat(quote, tag), concat(tag, quote), tag), unmarked)
    return when(is_string, substr(member, lit(2))).otherwise(json_text)


def _parse_strict_json(
    payload: Column,
    text: Column,
    dtype: str,
    sentinel_field: str,
    get_sentinel: Callable[[Column], Column],
    postprocess: Callable[[Column], Column],
) -> Column:
    """Parse the payload's `text` as `dtype` and apply `postprocess`; null unless it is a single value of that type."""
    sentinel = xxhash64(payload).cast("string")
    envelope = concat(
        lit('{"items":['), text, lit(f',{{"{sentinel_field}":"'), sentinel, lit('"}]}')
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["broken"].isNull()
            & (size(items) == 2)
            & (get_sentinel(get(items, 1)) == sentinel)
        )
        return when(is_valid, postprocess(get(items, 0)))

    # Bind the result to a lambda variable so that Catalyst does not re-parse the JSON for every reference.
    parsed = from_json(
        envelope, f"items array<{dtype}>, broken string", _STRICT_JSON_OPTIONS
    )
    return get(transform(array(parsed), unwrap), 0)
