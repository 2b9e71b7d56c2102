"""Strict parsers for the feed's string fields. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    sha2,
    size,
    split,
    substring,
    when,
)

# Spark's casts are too lenient on their own: they accept tabs around a number and dates such as 2024-1-5.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Lift the number length limit: a very long number is valid JSON even if it is not a valid measurement.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
}


def tenths_to_units(text: Column) -> Column:
    """Convert a 64-bit integer string from tenths to units: ``' 320'`` is 32.0, while ``'T'`` and ``'3.5'`` are null.

    Divides by ten because floating-point error would make ``378 * 0.1`` exceed a threshold of 37.8.
    """
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint") / 10)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse the date prefix of an ISO timestamp, ignoring the time and time zone."""
    return parse_iso_date(substring(text, 1, 10))


def location_code(location_ref: Column) -> Column:
    """Extract the second segment of ``FIPS:07`` or ``FIPS:07:113``, or the whole string if it has no colon."""
    return coalesce(get(split(location_ref, ":"), 1), location_ref)


def json_object(text: Column) -> Column:
    """Parse text containing exactly one JSON object into a string map."""
    return _parse_single_json_value(text, in_array=False)


def parse_json_objects(text: Column) -> Column:
    """Parse text containing exactly one JSON array of objects or nulls into an array of string maps."""
    return _parse_single_json_value(text, in_array=True)


def _parse_single_json_value(text: Column, in_array: bool) -> Column:
    """Parse exactly one JSON value, rejecting the trailing content that ``from_json`` would ignore.

    The text is wrapped in an array that must parse to two items: the value and a sentinel. The sentinel holds the
    text's hash, so input cannot close the array early and forge one. The lambda lets all checks share one parse.
    """
    digest = sha2(text, 256)
    prefix, suffix, item_type = (
        ("[", "]", "array<map<string,string>>")
        if in_array
        else ("", "", "map<string,string>")
    )
    wrapped = concat(
        lit("["), text, lit(f',{prefix}{{"seal":"'), digest, lit(f'"}}{suffix}]')
    )

    def is_valid(items: Column) -> Column:
        sentinel = get(get(items, 1), 0) if in_array else get(items, 1)
        return (size(items) == 2) & (sentinel["seal"] == digest)

    return get(
        get(
            F.filter(
                array(from_json(wrapped, f"array<{item_type}>", _STRICT_JSON_OPTIONS)),
                is_valid,
            ),
            0,
        ),
        0,
    )
