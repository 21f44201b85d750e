"""Scalar Column expressions.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.  They work with ANSI mode on
or off: divisions go through ``try_divide`` and remainders are only compared
with zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Unit factors of the conversion exercises: feet to metres, US dollars to
# Mexican pesos, miles to kilometres.
FEET_TO_METRES = 0.3048
DOLLARS_TO_PESOS = 18.35
MILES_TO_KM = 1.60934

# The rounded value of pi used by the radius exercise.
PI_ROUNDED = 3.1416

# White space removed around keys before matching: Unicode's White_Space characters.
WHITESPACE = (
    " \t\n\u000b\f\r\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    """Accept a Column or a column name (names may hold spaces or symbols)."""
    return c if isinstance(c, Column) else F.col(f"`{c}`")


def convert_units(c: Column | str, factor: float) -> Column:
    """Multiply a measure by a conversion factor, as a double."""
    return col_of(c).cast("double") * F.lit(float(factor))


def radius(circumference: Column | str, pi: float = PI_ROUNDED) -> Column:
    """Radius of a circle from its circumference: c / (2 pi)."""
    return F.try_divide(col_of(circumference).cast("double"), F.lit(2.0 * float(pi)))


def fill_template(template: str, *cols: Column | str) -> Column:
    """``printf``-style template filled from columns; a null prints as ``null``."""
    return F.format_string(template, *[col_of(c) for c in cols])


def _half_open(start: int, stop: int) -> tuple[int, int]:
    """One-based start and length for the zero-based range [start, stop)."""
    lo = max(int(start), 0)
    hi = max(int(stop), 0)
    return lo + 1, max(hi - lo, 0)


def text_slice(c: Column | str, start: int, stop: int) -> Column:
    """Characters (code points) at zero-based positions [start, stop).

    Negative bounds count as zero, a stop past the end is cut to the end and
    ``stop <= start`` gives the empty string.  Null stays null.
    """
    pos, length = _half_open(start, stop)
    return F.substring(col_of(c), pos, length)


def list_slice(c: Column | str, start: int, stop: int) -> Column:
    """Array elements at zero-based positions [start, stop), with the same
    clamping as :func:`text_slice`; an out-of-range start gives ``[]``."""
    pos, length = _half_open(start, stop)
    return F.slice(col_of(c), F.lit(pos), F.lit(length))


def struct_field(df: DataFrame, struct_col: str, position: int) -> Column:
    """Field ``position`` (counting from one) of a struct column."""
    dtype = df.schema[struct_col].dataType
    if not isinstance(dtype, StructType):
        raise TypeError(f"{struct_col} is not a struct column")
    if not 1 <= position <= len(dtype.fields):
        raise ValueError(f"position {position} outside 1..{len(dtype.fields)}")
    return col_of(struct_col).getField(dtype.fields[position - 1].name)


def parity(c: Column | str) -> Column:
    """'even' when divisible by two, 'odd' otherwise (also for negatives), null for null."""
    x = col_of(c)
    return F.when(x % 2 == 0, F.lit("even")).when(x.isNotNull(), F.lit("odd"))


def is_palindrome(c: Column | str) -> Column:
    """True when the text equals its reverse by code points; no case or space folding."""
    x = col_of(c)
    return x == F.reverse(x)


def year_of(c: Column | str) -> Column:
    """Calendar year of a date or timestamp."""
    return F.year(col_of(c))


def month_of(c: Column | str) -> Column:
    """Calendar month 1-12 of a date or timestamp."""
    return F.month(col_of(c))


def hour_of(c: Column | str) -> Column:
    """Hour 0-23 of a timestamp; wall clock for ``timestamp_ntz``."""
    return F.hour(col_of(c))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, non-breaking spaces included."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def folded_key(c: Column | str) -> Column:
    """Key matched regardless of case and surrounding white space (lower case)."""
    return F.lower(strip_ws(c))


def upper_key(c: Column | str) -> Column:
    """Key matched regardless of case and surrounding white space (upper case)."""
    return F.upper(strip_ws(c))


def plain_decimal(text: Column) -> Column:
    """Rewrite a number printed in scientific form (``1.5E7``, ``2.5E-4``) as plain
    decimal digits (``15000000.0``, ``0.00025``); other text is returned as is.

    Spark prints doubles of 1e7 and above, or below 1e-3, with one digit before
    the point and an exponent; shifting the point reproduces the same digits.
    """
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(text, pattern, 1)
    lead = F.regexp_extract(text, pattern, 2)
    frac = F.regexp_extract(text, pattern, 3)
    exp = F.regexp_extract(text, pattern, 4).cast("int")
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac)
    point = exp + 1
    grown = F.concat(digits, F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    tail = grown.substr(point + 1, F.greatest(F.length(grown) - point, F.lit(0)))
    large = F.concat(sign, grown.substr(F.lit(1), point), F.lit("."), F.when(tail == "", F.lit("0")).otherwise(tail))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    shifted = F.when(exp >= 0, large).otherwise(small)
    return F.when(text.rlike(pattern), shifted).otherwise(text)


def value_text(c: Column | str, floating: bool = False) -> Column:
    """Display text of a value: integers in decimal; doubles (``floating``) as the
    shortest decimal that reads back to the same value, with ``.0`` when
    whole (``33.0``, ``61250.75``), never in scientific form; timestamps as
    ``YYYY-MM-DD HH:MM:SS`` with a fraction only when non-zero; strings
    unchanged; null kept null."""
    text = col_of(c).cast("string")
    return plain_decimal(text) if floating else text
