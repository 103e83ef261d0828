"""Binary and text serialization of doubles."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    java_method,
    length,
    lit,
    lpad,
    nullif,
    regexp_substr,
    unhex,
    when,
)

DOUBLE_BYTES = 8

# A plain decimal number with optional sign and exponent. A cast alone would also accept padding,
# NaN, Infinity, hexadecimal notation and type suffixes.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def double_to_bytes(number: Column) -> Column:
    """Encode ``number`` as 8 big-endian IEEE 754 bytes."""
    bits = _java("java.lang.Double", "doubleToLongBits", number).cast("bigint")
    return when(number.isNotNull(), unhex(lpad(F.hex(bits), 2 * DOUBLE_BYTES, "0")))


def double_from_bytes(data: Column) -> Column:
    """Decode 8 big-endian IEEE 754 bytes as a double. Return null for any other length."""
    bits = conv(F.hex(data), 16, -10).cast("bigint")
    number = _java("java.lang.Double", "longBitsToDouble", bits).cast("double")
    return when(length(data) == DOUBLE_BYTES, number)


def double_to_text(number: Column) -> Column:
    """Format as the shortest round-trip decimal: ``1.0``, ``2.5E-4``, ``1.0E7``, ``NaN``.

    A cast uses the same format, but before Java 19 it can emit extra digits, such as
    ``1.9999999999999998E23`` for ``2.0E23``. Jackson, which ships with Spark, does not. Short
    results skip Jackson, since no two decimals of up to 15 digits parse to the same normal double.
    """
    cast_text = number.cast("string")
    is_shortest = (length(cast_text) <= 16) & (F.abs(number) >= sys.float_info.min)
    text = _java(
        "com.fasterxml.jackson.core.io.NumberOutput", "toString", number, lit(True)
    )
    return when(is_shortest, cast_text).when(number.isNotNull(), text)


def double_from_text(text: Column) -> Column:
    """Parse ``text`` as a double. Return null unless it is a finite decimal number."""
    return finite_or_null(regexp_substr(text, lit(_DECIMAL_PATTERN)).cast("double"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    for non_finite in ("nan", "inf", "-inf"):
        number = nullif(number, lit(float(non_finite)))
    return number


def _java(class_name: str, method: str, *arguments: Column) -> Column:
    return java_method(lit(class_name), lit(method), *arguments)
