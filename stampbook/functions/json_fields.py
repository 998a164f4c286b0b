"""Strict parsing of JSON objects whose keys are not known in advance.

`from_json` can parse any object as a map of strings, but then the string `"7"` is indistinguishable
from the number 7. To preserve types, every string in the line, including keys, is first prefixed
with a one-letter tag; after parsing, the first character of a value identifies its type. Unlike the
variant type, this accepts duplicate keys.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_TAG = "s"
_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_json_object(line: str) -> Column:
    """Parse a line into tagged fields; return null unless it is exactly one valid JSON object."""
    tagged = F.regexp_replace(line, _STRING_PATTERN, f'"{_STRING_TAG}$1"')
    # The parser ignores trailing content, so append a sentinel field and accept the line only if
    # parsing reaches it. The line's own keys are tagged, so they cannot collide with the sentinel.
    wrapped = F.concat(F.lit('{"values":['), tagged, F.lit(',{"end":""}]}'))
    parsed = F.from_json(
        wrapped, "values array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    complete = F.filter(
        F.array(parsed["values"]),
        lambda values: F.map_contains_key(F.get(values, 1), "end"),
    )
    return F.get(F.get(complete, 0), 0)


def get_field(fields: Column, key: str) -> Column:
    """Return the tagged value for a key, or null if the key is missing or holds a JSON null."""
    return F.try_element_at(fields, F.lit(_STRING_TAG + key))


def parse_nested_object(value: Column) -> Column:
    """Parse a tagged value into tagged fields; return null unless it is an object."""
    return F.when(value.startswith("{"), F.from_json(value, "map<string,string>"))


def strip_tag(value: Column) -> Column:
    """Remove the tag from a key or string; return any other value as its JSON text."""
    return F.when(value.startswith(_STRING_TAG), F.substr(value, F.lit(2))).otherwise(
        value
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a tagged value."""
    type_expr = F.when(value.isNull(), "null")
    for character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(value.startswith(character), type_name)
    return type_expr.otherwise("number")
