"""A row-by-row Python reading of landed CSV records, used to check the Spark parser.

It applies the load rules independently of the Spark expressions: Python's
csv module (strict mode, QUOTE_NOTNULL so an unquoted empty field is None)
splits the record, then each field is validated and converted in Python.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import types as T

from storewise.sources.staging import STAGING_COLUMNS

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")
_ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_US = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")


class Bad(Exception):
    pass


def _value(text, dtype):
    if text is None or isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        if not _INT.fullmatch(text):
            raise Bad
        v = int(text)
        bits = 31 if isinstance(dtype, T.IntegerType) else 63
        if not -(2**bits) <= v < 2**bits:
            raise Bad
        return v
    if isinstance(dtype, T.DecimalType):
        if not _DEC.fullmatch(text):
            raise Bad
        try:
            v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation as e:
            raise Bad from e
        if abs(v) >= 10 ** (dtype.precision - dtype.scale):
            raise Bad
        return v
    if isinstance(dtype, T.DateType):
        fmt = "%Y-%m-%d" if _ISO.fullmatch(text) else "%m/%d/%Y" if _US.fullmatch(text) else None
        if fmt is None:
            raise Bad
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError as e:
            raise Bad from e
    raise TypeError(dtype)


def parse(record: str):
    """The typed staging row of a good record, or None for a bad one."""
    try:
        fields = next(csv.reader([record], strict=True, quoting=csv.QUOTE_NOTNULL))
    except (csv.Error, StopIteration):
        return None
    if len(fields) != len(STAGING_COLUMNS):
        return None
    try:
        return tuple(_value(f, t) for f, (_, t) in zip(fields, STAGING_COLUMNS))
    except Bad:
        return None
