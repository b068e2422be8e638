"""Staging rows as CSV files in the source dialect, and loading such files back.

Writing formats every line with Spark expressions, so the dialect is exact:
comma separator, double-quote quoting with doubled quotes, NULL as an
unquoted empty field, the empty string as ``""``, dates as ``yyyy-MM-dd``.
Values holding commas, quotes, line breaks or blanks at either edge are
quoted.  Each output file starts with a header naming the columns in order.

Loading uses Spark's CSV reader over all files at once with the declared
schema.  ``multiLine`` is needed because quoted values may hold newlines; it
reads each file as one split, so parallelism comes from the number of files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewise.sources import csv_records
from storewise.sources.staging import STAGING_COLUMNS, STAGING_NAMES, STAGING_SCHEMA

_NEEDS_QUOTES = "[,\"\\r\\n]|^[ \\t\\u00a0]|[ \\t\\u00a0]\\z"


def _field(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
        text = F.when((c == "") | c.rlike(_NEEDS_QUOTES), quoted).otherwise(c)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def write_csv_drop(df: DataFrame, path: str, files: int = 10) -> None:
    """Write staging rows as ``files`` CSV files with headers under ``path``.

    Rows are spread over the files by a hash of the whole row; each file's
    header is a row of its own sorted first in that file's task.
    """
    spark = df.sparkSession
    line = F.concat_ws(",", *[_field(n, t) for n, t in STAGING_COLUMNS])
    body = df.select(
        F.pmod(F.xxhash64(*[F.col(n) for n in STAGING_NAMES]), F.lit(files)).alias("file_no"),
        F.lit(1).alias("part"),
        line.alias("value"),
    )
    header = spark.range(files).select(
        F.col("id").cast("long").alias("file_no"), F.lit(0).alias("part"), F.lit(",".join(STAGING_NAMES)).alias("value")
    )
    (
        body.unionByName(header)
        .repartition(files, "file_no")
        .sortWithinPartitions("file_no", "part")
        .select("file_no", "value")
        .write.partitionBy("file_no")
        .mode("errorifexists")
        .text(path)
    )


def read_csv_drop(spark: SparkSession, path: str, schema: T.StructType = STAGING_SCHEMA) -> DataFrame:
    """Load every CSV file under ``path`` (headers skipped) into typed staging columns.

    Dates may be ``yyyy-MM-dd`` or ``M/d/yyyy``: they are read as text and
    converted like landed CSV records.  Decimals are rounded half away from
    zero to their scale.  A value that does not fit its column fails the
    load, including a date that does not exist.
    """
    as_text = T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DateType) else f.dataType, True)
         for f in schema.fields]
    )
    df = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        # Only an unquoted empty field is NULL, '' is kept.  The option also turns
        # this text into NULL, so it is drawn anew and cannot be in the files.
        .option("nullValue", uuid.uuid4().hex)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    columns = []
    for f in schema.fields:
        if isinstance(f.dataType, T.DateType):
            value, bad = csv_records.convert_text(F.col(f.name), f.dataType)
            message = F.concat(F.lit(f"bad date in {f.name}: "), F.col(f.name))
            columns.append(F.when(bad, F.raise_error(message)).otherwise(value).alias(f.name))
        else:
            columns.append(F.col(f.name))
    return df.select(*columns).select(*[f.name for f in schema.fields])
