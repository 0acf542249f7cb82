"""Strict parsing of strings into typed values. Malformed input becomes null.

Spark's casts are lenient: they accept ``2025`` as a date and ``1d`` as a number. Each value is
therefore validated against a regex for its type before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
FILE_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}_\d{{2}}-\d{{2}}-\d{{2}}"

_PATTERNS_BY_TYPE = {
    "double": r"\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*",
    "boolean": "True|False",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} {_TIME_PATTERN}",
    "timestamp": rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})",
}
_INTEGER_PATTERN = r"\A\s*([+-]?\d+)(\.0*)?\s*\z"
_NUMBER_TYPES = ("int", "bigint", "double")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column, data_type: str) -> Column:
    """Parse a string as the given SQL type; null if it does not match the expected format."""
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(data_type)
    return when(
        text.rlike(rf"\A({_PATTERNS_BY_TYPE[data_type]})\z"), text.try_cast(data_type)
    )


def has_value(text: Column, data_type: str) -> Column:
    """Check that a raw field is populated: not null and, for numeric types, not NaN."""
    return lower(text) != "nan" if data_type in _NUMBER_TYPES else text.isNotNull()


def parse_stamp(stamp: Column) -> Column:
    """Parse a ``yyyy-MM-dd_HH-mm-ss`` file name timestamp as a ``timestamp_ntz``."""
    return parse(regexp_replace(stamp, r"_(\d+)-(\d+)-", " $1:$2:"), "timestamp_ntz")


def is_json(text: Column) -> Column:
    """Check whether the string is exactly one valid JSON value.

    Spark's parsers stop after the first value and ignore trailing content. Wrapping the string in
    an array, followed by a sentinel that it cannot contain, forces them to parse the whole input.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    trailing_elements = F.slice(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_elements.eqNullSafe(array(sentinel))
