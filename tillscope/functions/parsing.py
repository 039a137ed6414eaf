"""Strict parsing of raw input strings. Invalid values become null.

Spark's casts alone are too lenient: they accept `2026-01` as a date and `1e3` as an amount.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(data_type, IntegralType):
        return r"[+-]?[0-9]++"
    if isinstance(data_type, DecimalType):
        return r"[+-]?[0-9]++(?:\.[0-9]++)?"
    raise TypeError(f"no written form is defined for {data_type.simpleString()}")


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse a YYYY-MM-DD date, an integer or a decimal, ignoring leading and trailing spaces.

    A decimal is rounded once to its scale, half away from zero, and must then fit its precision.
    """
    well_formed = text.rlike(rf"\A *+{_pattern_for_type(data_type)} *+\z")
    return when(well_formed, text.try_cast(data_type))
