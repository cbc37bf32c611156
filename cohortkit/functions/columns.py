"""Column expressions shared by the operators.

Codes are strings whose leading zeros matter; they are compared after removing
trailing blanks and never parsed to numbers. Free text is compared on a key that
ignores letter case (accented and macron letters included) and trailing blanks.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The open end of a spell that has not finished.
OPEN_END = dt.date(9999, 12, 31)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """A stored code with trailing blanks removed."""
    return F.rtrim(col(c))


def text_key(c: str | Column) -> Column:
    """Matching key for free text: upper case, trailing blanks removed."""
    return F.upper(F.rtrim(col(c)))


def in_codes(c: str | Column, codes: Iterable[str]) -> Column:
    """True when the cleaned code is in ``codes``; NULL for a NULL code."""
    return code(c).isin(list(codes))


def begins_with(c: str | Column, codes: Iterable[str]) -> Column:
    """True when the stored code starts with one of ``codes``.

    Wider than :func:`in_codes`, but a scan can apply it: trimmed codes can't be pushed down.
    """
    return reduce(or_, [col(c).startswith(x) for x in codes])


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (NULL conditions give 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flag_or_null(cond: Column) -> Column:
    """1 when ``cond`` is true, else NULL."""
    return F.when(cond, F.lit(1))


def recode(c: Column, mapping: Mapping[str, int]) -> Column:
    """Map cleaned answer codes to values; unlisted or NULL answers give NULL."""
    expr = None
    for answer, value in mapping.items():
        cond = c == F.lit(answer)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.cast("int")


def band_recode(c: Column, bands: Sequence[tuple[int, int, int]]) -> Column:
    """Map a numeric item through ``(low, high, value)`` bands, tried in order;
    values outside every band, or NULL, give NULL."""
    expr = None
    for low, high, value in bands:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.cast("int")


def first_of_month(year: Column, month: Column) -> Column:
    """First day of a year-month; NULL when either part is NULL or out of range."""
    valid = year.between(1, 9999) & month.between(1, 12)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def last_of_month(year: Column, month: Column) -> Column:
    return F.last_day(first_of_month(year, month))


def first_of_december(year: Column) -> Column:
    """1 December of a year, used to date awards that carry only a year."""
    return F.when(year.between(1, 9999), F.make_date(year, F.lit(12), F.lit(1)))


def quarter_end(quarter_start: Column) -> Column:
    return F.date_sub(F.add_months(quarter_start, 3), 1)


_SIMPLE_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(),
                 "string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(),
                 "double": T.DoubleType(), "boolean": T.BooleanType()}


def schema_of(columns: str) -> T.StructType:
    """A flat schema from ``"name type, ..."`` text; types are the simple SQL names above
    or ``decimal(p,s)``. Works without a running session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, kind = part.split(None, 1)
        kind = kind.strip().lower()
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", kind)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)
