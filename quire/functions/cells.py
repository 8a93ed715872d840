"""Cell values as text, and text read back as a typed value.

Comparisons report and patches carry cell values as text: null stays null,
dates as 'YYYY-MM-DD', integers in decimal, doubles in their shortest
round-trip decimal form written without an exponent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DoubleType, FloatType, TimestampType,
)


def _plain_double(c: Column) -> Column:
    """Spark writes very small and very large doubles with an exponent; place their
    digits around the decimal point instead, so that none is lost."""
    s = c.cast("string")
    part = lambda i: F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    sign, power = part(1), part(4).cast("int")
    digits = F.concat(part(2), F.when(part(3) == "0", F.lit("")).otherwise(part(3)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(s.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(s)


def cell_text(c: Column, dtype: DataType) -> Column:
    """The value of a cell of type ``dtype`` as comparison text."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return _plain_double(c.cast("double"))
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")


def parse_cell(text: Column, dtype: DataType) -> Column:
    """Comparison text read back as ``dtype``; null when it does not parse."""
    return text.try_cast(dtype)
