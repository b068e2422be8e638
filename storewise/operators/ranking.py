"""Ranking operators that never gather a whole group or table into one task.

* ``top_k_per_group`` keeps, per group, the rows whose rank (1 plus the rows
  of the group with a strictly better value) is at most k.  Spark applies
  such a limit to every partition before the shuffle, so a task gets at most
  k rows (plus ties) of a group from each of them.
* ``count_strictly_below`` gives every row the number of rows with a strictly
  smaller (or larger) value, without a global window: distinct values are
  counted, sorted by range partitioning, and a running total is built from
  per-partition sums, as for dense ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewise.operators.keys import sorted_checkpoint

_PID = "__pid"
_W = "__w"


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    k: int,
    rank_col: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Rows whose SQL ``rank()`` within their group is at most ``k``; NULL values are dropped."""
    value = F.col(order_col).desc() if descending else F.col(order_col).asc()
    present = df.filter(F.col(order_col).isNotNull())
    within = Window.partitionBy(*group_cols).orderBy(value)
    return present.withColumn(rank_col, F.rank().over(within)).filter(F.col(rank_col) <= k)


def count_strictly_below(
    df: DataFrame, value_col: str, out_col: str, descending: bool = False
) -> DataFrame:
    """Append ``out_col``: rows of ``df`` whose value is strictly smaller (larger if descending).

    NULL values get NULL.  Work is proportional to the distinct values, which
    are counted with a map-side combine before any shuffle.
    """
    spark = df.sparkSession
    key = F.col(value_col)
    counts = df.filter(key.isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias(_W))
    sort_col = "__sort"
    counts = counts.withColumn(sort_col, -key if descending else key)
    ordered = sorted_checkpoint(counts, [sort_col])
    positioned = ordered.withColumn(_PID, F.spark_partition_id())
    sizes = positioned.groupBy(_PID).agg(F.sum(_W).alias("n")).collect()
    running, offsets = 0, []
    for row in sorted(sizes, key=lambda r: r[_PID]):
        offsets.append((row[_PID], running))
        running += row["n"]
    offset_df = spark.createDataFrame(
        offsets, T.StructType([T.StructField(_PID, T.IntegerType()), T.StructField("__offset", T.LongType())])
    )
    within = Window.partitionBy(_PID).orderBy(sort_col).rowsBetween(Window.unboundedPreceding, -1)
    below = (
        positioned.withColumn("__before", F.coalesce(F.sum(_W).over(within), F.lit(0)))
        .join(F.broadcast(offset_df), _PID)
        .select(value_col, (F.col("__offset") + F.col("__before")).cast("bigint").alias(out_col))
    )
    return df.join(below, value_col, "left")


def score_1_to_5(below: Column, total: Column) -> Column:
    """Quintile score ``1 + floor(5 * below / total)``."""
    return (F.lit(1) + F.floor(F.lit(5) * below / total)).cast("int")
