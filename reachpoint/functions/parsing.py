"""Strict string parsers that return null for malformed input.

Spark casts are more lenient than the input formats: they trim whitespace and accept `NaN`, `1d`
or a date without a time. Each value is therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    btrim,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

from reachpoint.functions.vectors import ColumnOrName, as_column, is_finite

# Regex patterns for the numeric and timestamp formats in the input files.
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
VECTOR = rf" *+{DECIMAL} *+(?:, *+{DECIMAL} *+)*+"


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null if the value overflows `data_type`."""
    return _null_unless_matches(text, INTEGER).try_cast(data_type)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a double with optional sign, decimal point and exponent. Return null if not finite."""
    number = _null_unless_matches(text, DECIMAL).try_cast("double")
    return when(is_finite(number), number)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` string as `timestamp_ntz`."""
    return _null_unless_matches(text, TIMESTAMP).try_cast("timestamp_ntz")


def count_fields(text: ColumnOrName) -> Column:
    """Count comma-separated fields, ignoring trailing commas."""
    return size(split(regexp_replace(text, r"(?<!,),++\z", ""), ","))


def parse_numbers(text: ColumnOrName) -> Column:
    """Parse comma-separated decimals as `array<double>`. Values that overflow become infinite.

    Spaces around each number and trailing commas are ignored.
    """
    text = _null_unless_matches(text, f"{VECTOR},*+")
    return split(btrim(text, lit(",")), ",").try_cast("array<double>")


def parse_vector(text: ColumnOrName) -> Column:
    """Parse a vector with `parse_numbers`. Return null if any element is not finite."""
    numbers = parse_numbers(text)
    return when(is_finite(array_min(numbers)) & is_finite(array_max(numbers)), numbers)


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text)
