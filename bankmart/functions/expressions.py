"""Column expressions shared by the cleaning transforms.

All are built-in Spark expressions, so they stay inside whole-stage codegen;
none needs Python at run time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_DIGITS = r"^[0-9]{2}$"
SIX_DIGITS = r"^[0-9]{6}$"


def decode_codes(col: Column, mapping: Mapping[str, str], fallback: str | None) -> Column:
    """Exact-match decoding as one CASE expression; unmatched and null give ``fallback``."""
    expr = None
    for raw, label in mapping.items():
        expr = F.when(col == F.lit(raw), F.lit(label)) if expr is None else expr.when(
            col == F.lit(raw), F.lit(label)
        )
    fallback_col = F.lit(fallback).cast("string")
    return fallback_col if expr is None else expr.otherwise(fallback_col)


def parse_yymmdd(col: Column, century: str = "19") -> Column:
    """Date from text whose first six characters are ``yymmdd``, in a fixed century.

    Anything after the sixth character (such as a time of day) is ignored.
    Text that is not six digits or not a real date gives null.
    """
    head = F.substring(col, 1, 6)
    return F.when(
        head.rlike(SIX_DIGITS),
        F.try_to_date(F.concat(F.lit(century), head), "yyyyMMdd"),
    )


def month_start(date_col: Column) -> Column:
    """First day of the date's month (null stays null)."""
    return F.trunc(date_col, "month")


def birth_sex(birth_number: Column) -> Column:
    """'F' when the month part is two digits above 50, else 'M'."""
    mm = F.substring(birth_number, 3, 2)
    return F.when(
        mm.rlike(TWO_DIGITS) & (mm.try_cast("int") > 50), F.lit("F")
    ).otherwise(F.lit("M"))


def birth_date(birth_number: Column, century: str = "19") -> Column:
    """Date of birth from a ``YYMMDD`` birth number; women have 50 added to the month.

    Any part that is not two digits, or an impossible date, gives null.
    """
    yy = F.substring(birth_number, 1, 2)
    mm = F.substring(birth_number, 3, 2)
    dd = F.substring(birth_number, 5, 2)
    parts_ok = yy.rlike(TWO_DIGITS) & mm.rlike(TWO_DIGITS) & dd.rlike(TWO_DIGITS)
    month = mm.try_cast("int")
    month = F.when(month > 50, month - 50).otherwise(month)
    text = F.concat(F.lit(century), yy, F.lpad(month.cast("string"), 2, "0"), dd)
    return F.when(parts_ok, F.try_to_date(text, "yyyyMMdd"))


def decode_birth_number(birth_number: Column) -> Column:
    """Struct of ``sex`` and ``date_of_birth`` decoded from a birth number."""
    return F.struct(
        birth_sex(birth_number).alias("sex"), birth_date(birth_number).alias("date_of_birth")
    )


def money_sum(col: Column) -> Column:
    """Exact decimal sum with the result type used by every mart."""
    return F.sum(col).cast("decimal(38,2)")


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0).cast("decimal(38,2)"))
