"""Strict parsing of JSON objects, CSV lines and numbers in string columns."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Use a random key so that input text cannot spoof the JSON wrapper.
_JSON_WRAPPER_KEY = f"frame_{secrets.token_hex(16)}"

# Matches a comma and the following field. Possessive quantifiers prevent backtracking on very long fields.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'
_PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct; return null unless it is a single well-formed object matching ``fields_ddl``.

    On its own, ``from_json`` ignores trailing content after the first value and returns partial results.
    To detect this, the text is wrapped as the first element of a two-element array. The second element is a
    sentinel, which is parsed at that index only if the text's brackets and quotes are balanced.
    """
    wrapped_json = concat(
        lit(f'{{"{_JSON_WRAPPER_KEY}":['),
        text,
        lit(f',{{"{_JSON_WRAPPER_KEY}":true}}]}}'),
    )
    schema = f"{_JSON_WRAPPER_KEY} array<struct<{fields_ddl}, {_JSON_WRAPPER_KEY} boolean>>, broken string"
    parsed_wrapper = from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)

    def unwrap_object(parsed: Column) -> Column:
        objects = parsed[_JSON_WRAPPER_KEY]
        is_valid = (
            parsed["broken"].isNull()
            & (size(objects) == 2)
            & get(objects, 1)[_JSON_WRAPPER_KEY]
        )
        return when(is_valid, get(objects, 0).dropFields(_JSON_WRAPPER_KEY))

    # Bind the result to a lambda argument so the JSON is parsed only once, however often it is referenced.
    return transform(array(parsed_wrapper), unwrap_object)[0]


def quote_csv_field(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting and escaping it if it would not otherwise round-trip."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]|\A(\s|\z)|\s\z'), quoted).otherwise(text)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, with empty fields as null.

    Unlike ``from_csv``, this needs no schema and preserves the actual field count.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return (
            when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN)), unquote
    )


def is_plain_number(text: Column) -> Column:
    """Check whether ``text`` is an optionally signed decimal number with no exponent or whitespace."""
    return text.rlike(_PLAIN_NUMBER_PATTERN)
