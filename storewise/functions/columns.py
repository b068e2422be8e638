"""Built-in column expressions used across the warehouse.

All of them are plain Catalyst expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def full_name(first: str | Column, last: str | Column) -> Column:
    """Join the non-NULL parts with one space: two NULLs give '', an empty part still adds its space."""
    return F.concat_ws(" ", _col(first), _col(last))


def line_revenue(price: str | Column = "product_price", quantity: str | Column = "sale_quantity") -> Column:
    """Exact line revenue, decimal(10,2) x int -> decimal(21,2); NULL if either input is NULL."""
    return _col(price) * _col(quantity)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double when den > 0, else 0.0; a NULL numerator with den > 0 stays NULL.

    The numerator is cast to double before dividing, so a decimal sum is not
    rounded to nine places first.
    """
    return F.when(_col(den) > 0, _col(num).cast("double") / _col(den)).otherwise(F.lit(0.0))


def normalised_email(c: str | Column = "customer_email") -> Column:
    """E-mail with leading and trailing U+0020 removed and letters lower-cased (Unicode)."""
    return F.lower(F.trim(_col(c)))


def year_month(date_col: str | Column) -> list[Column]:
    """Calendar year and month of a date, as int columns named year and month."""
    d = _col(date_col)
    return [F.year(d).alias("year"), F.month(d).alias("month")]
