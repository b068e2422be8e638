"""Batches of rows on their way to Python."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Most rows that go to Python in one batch. A row may hold two blocks of vectors, about a megabyte.
BATCH_ROWS = 128


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Send at most ``rows`` rows to Python at once in the jobs that run meanwhile.

    A task holds its batch several times, in the JVM and in Python; with Spark's own 10,000 pairs of texts that takes
    hundreds of megabytes. A smaller setting of the session stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if 0 < int(before) <= rows:
        yield
        return
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
