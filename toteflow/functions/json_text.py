"""Strict JSON parsing.

Spark's parsers accept single quotes, ``NaN``, trailing text and partially parsed documents. A truncated
feed response must not be mistaken for a short one, so the text is wrapped in an envelope that only
parses to its end if the text is exactly one valid JSON value. The envelope uses a random sentinel key
and its keys are validated, so the input can neither close it early nor inject extra fields.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    size,
    substr,
    substring_index,
    transform,
    when,
)

from toteflow.functions import ColumnOrName

STRING_TAG = "_"

_SENTINEL = f"seal_{secrets.token_hex(16)}"
# Match a string (possibly unterminated), or a number that isn't used as a key.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
_NUMBER_PATTERN = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*+:)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    # By default, strings longer than 20 million characters are rejected as malformed JSON.
    "maxStringLen": str(2**31 - 1),
}


def parse_strict_json(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` as the SQL type ``schema``. Return null unless it is valid JSON that fully matches it."""
    return _parse_json_or_null(text, schema, lambda items: items[0])


def is_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one valid JSON value of any type."""
    return _parse_json_or_null(text, "string", size).isNotNull()


def tag_json_types(text: ColumnOrName) -> Column:
    """Tag the values of a JSON object so that their JSON types can be recovered when read as strings.

    Keys and strings are prefixed with ``STRING_TAG``, and numbers become strings suffixed with it.
    As a result, only actual objects start with a brace. Tagging does not affect validity. Unlike
    VARIANT, this allows duplicate keys regardless of the session configuration.
    """
    return regexp_replace(
        text, f"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}", f'"$2{STRING_TAG}$1"'
    )


def extract_json_string(value: Column) -> Column:
    """Return the text of a value tagged by ``tag_json_types``, or null if it was not a JSON string."""
    return when(value.startswith(STRING_TAG), substr(value, lit(2)))


def extract_json_number(value: Column) -> Column:
    """Return the original literal of a value tagged by ``tag_json_types``, or null if it was not a JSON number."""
    return when(
        ~value.startswith(STRING_TAG) & value.endswith(STRING_TAG),
        substring_index(value, STRING_TAG, 1),
    )


def _parse_json_or_null(
    text: ColumnOrName, schema: str, extract_result: Callable[[Column], Column]
) -> Column:
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"items":['), text, lit(f',null],"{_SENTINEL}":null}}}}')
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} map<string, array<{schema}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(envelope: Column) -> Column:
        has_expected_keys = map_keys(envelope[_SENTINEL]) == lit(["items", _SENTINEL])
        items = envelope[_SENTINEL]["items"]
        return when(
            has_expected_keys & envelope["corrupt"].isNull() & (size(items) == 2),
            extract_result(items),
        )

    # The one-element array binds the parsed envelope to a lambda variable, so the text is parsed only once.
    return transform(array(parsed), unwrap)[0]
