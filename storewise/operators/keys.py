"""Dense, ordered surrogate ids without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned on the full ordering and sorted inside
each partition, then materialised with a reliable checkpoint so the sampled
range bounds cannot change between evaluations.  Each row's position inside
its partition comes from ``monotonically_increasing_id`` (partition index in
the upper bits, record number in the lower 33 bits), and each partition's
offset is the total size of the partitions before it.

Only the partition sizes (one small row per partition and group) are
collected; they give every group's row count as a by-product, which callers
use to decide whether a table is small enough to broadcast.

The ordering must be total over the rows (for distinct rows: all columns),
so the ids do not depend on how the input was split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewise.sources.workspace import checkpoint_root

_POS = "__pos"
_PART = "__part"
_OFFSET = "__offset"


@dataclass
class Numbered:
    """Rows with their new ids, and the number of rows in each group."""

    df: DataFrame
    counts: dict[tuple, int]

    @property
    def total(self) -> int:
        return sum(self.counts.values())


def _ordering(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def sorted_checkpoint(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` on ``order_by`` and materialise it reliably."""
    checkpoint_root(df.sparkSession)
    ordering = _ordering(order_by)
    return reliable_checkpoint(df.repartitionByRange(*ordering).sortWithinPartitions(*ordering))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    The lineage is cut, so a lost executor costs a re-read, not a
    recomputation.  The rows are not cached first: writing the checkpoint
    re-reads the finished shuffle output, which is cheaper than building an
    in-memory cache, and a cached plan would stop adaptive execution from
    coalescing small partitions.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    id_type: str = "int",
    group_by: Sequence[str] = (),
    start: int | dict[tuple, int] = 1,
) -> Numbered:
    """Number rows ``start, start+1, ...`` ascending by ``order_by`` within each ``group_by`` group.

    ``group_by`` is for a handful of groups numbered in one pass (for
    example several dimensions tagged in one union); it leads the ordering.
    ``start`` may map a group key tuple to its first id, so new members can
    continue an existing numbering; unlisted groups start at 1.
    """
    spark = df.sparkSession
    groups = list(group_by)
    ordered = sorted_checkpoint(df, [*groups, *order_by])
    positioned = ordered.withColumn(_POS, F.monotonically_increasing_id()).withColumn(
        _PART, F.shiftright(F.col(_POS), 33)
    )
    # Groups lead the ordering, so there is one row per partition plus one per group boundary.
    sizes = positioned.groupBy(_PART, *groups).agg(F.count(F.lit(1)).alias("n")).collect()
    # A partition may hold the tail of one group and the head of the next;
    # a row's position counts the earlier groups' rows of its partition too.
    running: dict[tuple, int] = defaultdict(int)
    earlier_in_part: dict[int, int] = defaultdict(int)
    offsets = []

    def order_key(row):
        return (row[_PART], *[(row[g] is not None, row[g]) for g in groups])

    for row in sorted(sizes, key=order_key):
        key = tuple(row[g] for g in groups)
        part = row[_PART]
        first = start.get(key, 1) if isinstance(start, dict) else start
        offsets.append((part, *key, first + running[key] - earlier_in_part[part]))
        running[key] += row["n"]
        earlier_in_part[part] += row["n"]
    group_fields = [f for f in positioned.schema.fields if f.name in groups]
    offset_schema = T.StructType(
        [T.StructField(_PART, T.LongType()), *group_fields, T.StructField(_OFFSET, T.LongType())]
    )
    offset_df = spark.createDataFrame(offsets, offset_schema)
    join_keys = [positioned[_PART].eqNullSafe(offset_df[_PART])] + [
        positioned[g].eqNullSafe(offset_df[g]) for g in groups
    ]
    cond = join_keys[0]
    for c in join_keys[1:]:
        cond = cond & c
    numbered = (
        positioned.join(F.broadcast(offset_df), cond)
        .select(
            *[positioned[c] for c in ordered.columns],
            (
                offset_df[_OFFSET]
                + (positioned[_POS] - F.shiftleft(positioned[_PART], 33))
            )
            .cast(id_type)
            .alias(id_col),
        )
    )
    return Numbered(numbered, dict(running))


def dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    id_type: str = "int",
    start: int = 1,
) -> DataFrame:
    """Append ``id_col`` numbering the rows ``start, start+1, ...`` ascending by ``order_by``.

    NULLs sort first and strings compare by code point, as in the default
    Spark ordering.
    """
    return number_rows(df, order_by, id_col, id_type, start=start).df
