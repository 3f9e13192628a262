"""Column expressions for splitting individual CSV lines and parsing their fields.

Spark's CSV reader tolerates unescaped quotes. Quarantining malformed lines requires strict RFC 4180
parsing, which these expressions provide. The quantifiers are possessive so that matching takes linear
time and constant stack space, regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def split_record(line: Column) -> Column:
    """Split a line into raw fields for :func:`field_value`. Return null if it is null, empty or incorrectly quoted."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_RECORD_PATTERN), fields)
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_strict_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint. Return null on invalid input or overflow."""
    return F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("bigint"))


def fits_integer(value: Column, data_type: str) -> Column:
    """Check whether a bigint is in range for ``data_type``. ``try_cast`` would incur an exception per overflow."""
    bound = 1 << (_INTEGER_BITS[data_type] - 1)
    return value.between(-bound, bound - 1)


def is_decimal_text(text: Column) -> Column:
    """Check whether ``text`` is an ASCII number of any length, with an optional minus sign and fractional part."""
    return text.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z")
