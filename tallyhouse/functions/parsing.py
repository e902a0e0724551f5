"""Strict string parsers that return null for invalid input.

Each parser validates the format before casting because a cast alone is too permissive: it ignores
tabs around numbers and accepts ``2020-1`` as a date. All parsers are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column

INTEGER_PATTERN = r"[+-]?[0-9]++"
UNSIGNED_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
NUMBER_PATTERN = rf"[+-]?{UNSIGNED_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)?"
YEAR_PATTERN = r"(?!0000)[0-9]{4}"
ISO_DATE_PATTERN = rf"{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
HOUR_MINUTE_PATTERN = r"[0-9]{2}:[0-9]{2}"


def is_full_match(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def whole_number(text: ColumnLike, data_type: str = "int") -> Column:
    """Parse an integer that fits ``data_type``, allowing a sign and surrounding spaces."""
    text = column(text)
    return F.when(
        is_full_match(text, f" *+{INTEGER_PATTERN} *+"), text.try_cast(data_type)
    )


def scientific_whole_number(text: ColumnLike) -> Column:
    """Parse an integer in plain or scientific notation, such as ``1.23457e+06``, as a bigint.

    The integer check uses the digit string so that floating-point rounding cannot hide a fraction.
    """
    text = F.trim(column(text))
    mantissa = F.regexp_extract(text, r"[0-9.]++", 0)
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE](.*)", 1).try_cast("double"), F.lit(0)
    )
    trimmed_digit_count = F.length(F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0")))
    integer_digit_count = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    return (
        F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))
        .when(text.isNull() | ~is_full_match(text, NUMBER_PATTERN), None)
        .when(trimmed_digit_count == 0, 0)
        .when(
            trimmed_digit_count <= integer_digit_count,
            text.try_cast("decimal(38, 0)").try_cast("bigint"),
        )
    )


def parse_leading_number(text: ColumnLike, width: int) -> Column:
    """Parse an unsigned decimal from the first ``width`` characters of the string."""
    field = F.trim(F.substring(column(text), 1, width))
    return F.when(
        is_full_match(field, UNSIGNED_DECIMAL_PATTERN), field.try_cast("double")
    )


def leading_year(text: ColumnLike) -> Column:
    """Parse the leading four-digit year from a value such as ``1961 (p)`` or ``2018/19``."""
    text = column(text)
    return F.when(text.rlike(r"\A[0-9]{4}"), F.substring(text, 1, 4).try_cast("int"))


def leading_date(text: ColumnLike) -> Column:
    """Parse a valid leading ``yyyy-MM-dd`` date, ignoring any time or other suffix."""
    text = column(text)
    return F.when(
        text.rlike(rf"\A{ISO_DATE_PATTERN}"), F.substring(text, 1, 10).try_cast("date")
    )


def day_first_date(text: ColumnLike) -> Column:
    """Parse a valid ``dd/MM/yyyy`` date with a four-digit year."""
    text = column(text)
    iso = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(
        is_full_match(text, rf"[0-9]{{2}}/[0-9]{{2}}/{YEAR_PATTERN}"),
        iso.try_cast("date"),
    )


def minute_timestamp(text: ColumnLike) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd`` (midnight) as ``timestamp_ntz``."""
    text = column(text)
    is_well_formed = is_full_match(
        text, f"{ISO_DATE_PATTERN}(?: {HOUR_MINUTE_PATTERN})?"
    )
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))


def require_converted(converted: Column, name: str) -> Column:
    """Return ``converted``, failing the job if a non-null value in column ``name`` became null."""
    original = column(name)
    message = F.concat(F.lit(f"Cannot convert {name}: "), original.cast("string"))
    return F.coalesce(converted, F.when(original.isNotNull(), F.raise_error(message)))


def is_finite(number: ColumnLike) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(column(number).cast("double")) < float("inf")


def finite(number: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), column(number))


def null_if_empty(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column(text), F.lit(""))
