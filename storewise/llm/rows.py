"""Helpers that keep an operator's own columns apart from those of its input, and its texts few in memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that a task holds as Python strings at once.
TEXTS_AT_ONCE = 256


def column(df: DataFrame, name: str) -> Column:
    """A column by its exact name, dots included."""
    return df["`" + name.replace("`", "``") + "`"]


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns cannot clash with them."""
    return F.struct(*[column(df, c) for c in df.columns])


def unpacked(row: str, columns: Sequence[str], **added: Column) -> list[Column]:
    """The columns of a packed row followed by ``added``, which replace columns of the same name."""
    taken = {name.lower() for name in added}
    kept = [F.col(row).getField(c).alias(c) for c in columns if c.lower() not in taken]
    return kept + [value.alias(name) for name, value in added.items()]


def strings(texts: pa.Array) -> Iterator[str | None]:
    """The texts of a batch, of which only a few are Python strings at a time."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        yield from texts.slice(start, TEXTS_AT_ONCE).to_pylist()
