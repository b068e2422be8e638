"""Parse landed CSV records into typed staging rows, quarantining bad ones.

Each input row is one CSV record of a delivered file (``csv_lines``):
record 1 of every file is its header and is skipped.  The dialect is comma
separated with double-quote quoting and doubled quotes inside quotes; an
unquoted empty field is NULL and ``""`` is the empty string.

Parsing runs entirely in Spark SQL expressions, so it is split across
executors like any projection and stays in generated code:

* a possessive regular expression checks that the record is a well-formed
  sequence of fields (unbalanced quotes fail it) and extracts the raw fields;
* each raw field is unquoted, then validated and converted to its column's
  type: integers are optionally signed digits in range, decimals are rounded
  half away from zero to two places and must fit their precision, dates are
  ``yyyy-MM-dd`` or ``M/d/yyyy`` and must exist.

A record with the wrong number of fields or any bad value is quarantined
with its file name, line number and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewise.sources.staging import STAGING_COLUMNS, STAGING_NAMES

# One field: a quoted run with doubled quotes inside, or an unquoted run
# without commas or quotes.  Possessive quantifiers keep matching linear.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_WELL_FORMED = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_EACH_FIELD = rf",({_FIELD})"

# \z is the very end: $ would also match before a final newline.
_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

META_COLUMNS = ["line_id", "file_name", "line_no", "received_at"]


def _field_text(i: int) -> Column:
    """Text of field ``i``: quotes removed and doubled quotes undone; unquoted empty is NULL."""
    raw = F.col("__tokens")[i]
    inner = F.expr(f"substring(__tokens[{i}], 2, length(__tokens[{i}]) - 2)")
    return (
        F.when(raw.startswith('"'), F.regexp_replace(inner, '""', '"'))
        .when(raw == "", F.lit(None).cast("string"))
        .otherwise(raw)
    )


def convert_text(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, is_bad) for one field's text; NULL text is a valid NULL."""
    if isinstance(dtype, T.StringType):
        return text, F.lit(False)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        value = F.when(text.rlike(_INT), text.try_cast(dtype))
    elif isinstance(dtype, T.DecimalType):
        limit = 10 ** (dtype.precision - dtype.scale)
        # the first digit beyond the scale decides, so that a value is rounded once
        digits = F.regexp_extract(text, rf"^[+-]?[0-9]*(?:\.[0-9]{{0,{dtype.scale + 1}}})?", 0)
        exact = F.when(text.rlike(_DECIMAL), digits.try_cast(f"decimal(38,{dtype.scale + 1})"))
        rounded = F.round(exact, dtype.scale)
        value = F.when(F.abs(rounded) < limit, rounded.cast(dtype))
    elif isinstance(dtype, T.DateType):
        value = (
            F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
            .when(text.rlike(_US_DATE), F.try_to_date(text, "M/d/yyyy"))
        )
    else:
        raise TypeError(f"unsupported staging type {dtype}")
    return value, text.isNotNull() & value.isNull()


def parse_records(lines: DataFrame, include_headers: bool = False) -> DataFrame:
    """Typed staging columns plus ``reason`` (NULL for a good record) for every non-header record.

    The landing columns (line_id, file_name, line_no, received_at) and the raw
    record are kept so bad records can be quarantined with their origin.
    ``include_headers`` keeps header records too (judged like any record), for
    audits that classify every record in one pass.
    """
    width = len(STAGING_COLUMNS)
    record = F.col("record")
    tokens = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_EACH_FIELD), 1)
    body = lines if include_headers else lines.filter(F.col("line_no") != 1)
    staged = body.select(
        *META_COLUMNS, "record", record.rlike(_WELL_FORMED).alias("__ok"), tokens.alias("__tokens")
    )
    shaped = F.col("__ok") & (F.size("__tokens") == width)
    texts = staged.select(
        "*", *[F.when(shaped, _field_text(i)).alias(f"__t{i}") for i in range(width)]
    )
    converted = [
        (name, *convert_text(F.col(f"__t{i}"), dtype)) for i, (name, dtype) in enumerate(STAGING_COLUMNS)
    ]
    first_bad = F.get(
        F.array_compact(F.array(*[F.when(bad, F.lit(f"bad value in {name}")) for name, _, bad in converted])),
        0,
    )
    reason = (
        F.when(~F.col("__ok"), F.lit("malformed quoting"))
        .when(
            F.size("__tokens") != width,
            F.concat(F.lit(f"expected {width} fields, found "), F.size("__tokens").cast("string")),
        )
        .otherwise(first_bad)
    )
    return texts.select(
        *META_COLUMNS, "record", reason.alias("reason"), *[value.alias(name) for name, value, _ in converted]
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    """The staging rows of good records, in the fifty staging columns."""
    return parsed.filter(F.col("reason").isNull()).select(*STAGING_NAMES)


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Quarantined records with their origin and the reason they were rejected."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line_id", "received_at", "reason", "record"
    )
