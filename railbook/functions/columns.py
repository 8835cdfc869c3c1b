"""Column expressions shared by the operators: normalisation, seat labels, times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbook.functions import rules


def code(col: Column | str) -> Column:
    """Station codes, class codes and PNRs compare trimmed and upper-cased."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def category(col: Column | str) -> Column:
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def enum_spelling(col: Column | str, values) -> Column:
    """Canonical spelling of an enum value when it matches ignoring case; other values unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for v in values:
        cond = F.lower(c) == F.lit(v.lower())
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(c)


def seat_number(label: Column | str) -> Column:
    """Seat number of a label such as ``C17``: the text after its first character, as an integer."""
    c = F.col(label) if isinstance(label, str) else label
    return F.substr(F.trim(c), F.lit(2)).try_cast("int")


def seat_label(class_code: Column | str, seat_no: Column | str) -> Column:
    cc = F.col(class_code) if isinstance(class_code, str) else class_code
    sn = F.col(seat_no) if isinstance(seat_no, str) else seat_no
    return F.concat(rules.seat_prefix(cc), sn.cast("string"))


def departure(from_date: Column | str, start_time: Column | str) -> Column:
    """Journey date at the train's start time, as a wall-clock timestamp."""
    d = F.col(from_date) if isinstance(from_date, str) else from_date
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.concat(d.cast("string"), F.lit(" "), t).try_cast("timestamp_ntz")


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("HOUR", s, e)


def only(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given values; None leaves a column open."""
    for column, value in values.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df
