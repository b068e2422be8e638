"""Interleaving of sources so that every stretch of the result has the target mix.

Each source's documents form blocks. Time runs in rounds; in a round, a source of weight ``w`` places
``w`` blocks, or what it has left. Its ``k``-th of ``m`` blocks in a round of ``M`` slots may start at
``floor(k M / m)`` and is due by ``ceil((k + 1) M / m)``; taking the earliest deadline among the blocks
released keeps every source within one block of its share at all times.

Rounds with the same block counts have the same order. That order depends on the weights alone, so it
is worked out once for each of the few kinds of rounds and joined to the blocks by number.

Sources too small for a weight share the rest. Within it, a source of share ``w`` has its ``k``-th row at the
time ``k / w``, from a start of its own; the rows of the rest come in the order of these times.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.llm.rows import column, packed, unpacked
from storewise.operators.keys import number_rows

BLOCK_ROWS = 16
#: Rows that share one numbering task, on average.
ROWS_PER_BUCKET = 5_000


def earliest_deadline_order(blocks: list[int]) -> list[tuple[int, int]]:
    """(source, number of its block) for each slot of a round in which source ``s`` has ``blocks[s]``."""
    slots, placed, order = sum(blocks), [0] * len(blocks), []
    for now in range(slots):
        due = [
            (-(-(placed[s] + 1) * slots // m), s)
            for s, m in enumerate(blocks)
            if placed[s] < m and placed[s] * slots // m <= now
        ]
        _, source = min(due)
        order.append((source, placed[source]))
        placed[source] += 1
    return order


def _rounds(blocks: list[int], weights: list[int]) -> list[dict]:
    """The order within each kind of round, with the first round of that kind and its first slot."""
    starts = sorted({0} | {n // w + more for n, w in zip(blocks, weights, strict=True) for more in (0, 1)})
    kinds = []
    for kind, start in enumerate(starts):
        here = [max(0, min(w, n - start * w)) for n, w in zip(blocks, weights, strict=True)]
        base = sum(min(n, start * w) for n, w in zip(blocks, weights, strict=True))
        for slot, (source, number) in enumerate(earliest_deadline_order(here)):
            kinds.append(
                {"kind": kind, "source": source, "number": number, "slot": slot, "start": start, "base": base, "size": sum(here)}
            )
    return kinds


def tempered_weights(docs: DataFrame, by: str = "source", power: float = 0.5, slots: int = 200) -> tuple[dict[str, int], int]:
    """Weights proportional to a power of each source's rows, in ``slots`` parts, and the weight of the rest.

    Sources too small for one part are left to the common rest, so there are at most ``2 * slots`` weights.
    A null source belongs to the rest, whose weight is the sum of its sources' shares, at least one part.
    """
    sizes = docs.groupBy(column(docs, by).alias("source")).agg(F.count("*").alias("n"))
    share = F.pow("n", F.lit(power)) / F.sum(F.pow("n", F.lit(power))).over(Window.partitionBy())
    parts = sizes.select("source", (share * slots).alias("part"))
    named = F.when(F.round("part") >= 1, F.col("source"))
    summed = parts.groupBy(named.alias("source")).agg(F.sum("part").alias("part")).collect()
    weights = {r.source: max(1, round(r.part)) for r in summed}
    return {s: w for s, w in weights.items() if s is not None}, weights.get(None, 1)


def mix_sources(
    docs: DataFrame,
    weights: dict[str, int],
    rest: int = 1,
    by: str = "source",
    block_rows: int = BLOCK_ROWS,
    power: float = 0.5,
) -> DataFrame:
    """Add ``mix_block`` and ``mix_row``; ordered by both, the documents follow the target mix.

    ``weights`` are whole numbers of blocks per round; all sources not named there, null included, share
    the weight ``rest`` in proportion to this ``power`` of their rows. Every row keeps its place in the result exactly once: when a source runs out,
    the others go on in their proportions. Within a source the order is random but repeatable. Blocks
    have ``block_rows`` rows, but for the last of each source. An empty table gives an empty one; columns
    of the added names are replaced.
    """
    if rest < 1 or min(weights.values(), default=1) < 1 or block_rows < 1:
        raise ValueError("weights and block_rows must be at least 1")
    names = sorted(weights)
    parts = [weights[n] for n in names] + [rest]
    of = F.coalesce(
        F.try_element_at(F.from_json(F.lit(json.dumps({n: i for i, n in enumerate(names)})), "map<string,int>"), column(docs, by).cast("string")),
        F.lit(len(names)),
    )
    name = column(docs, by).cast("string")
    own = F.xxhash64(F.coalesce(name, F.lit("")), name.isNull())
    rows = docs.select(packed(docs).alias("row"), of.alias("source"), own.alias("own"), _row_hash(docs).alias("hash"))
    sizes = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}  # one row for each weight
    buckets = max(1, sum(sizes.values()) // ROWS_PER_BUCKET)
    rows = rows.withColumn("bucket", F.pmod("hash", F.lit(buckets)))

    before = Window.partitionBy("own").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("own", "bucket")
        .count()
        .select(
            "own",
            "bucket",
            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"),
            F.sum("count").over(Window.partitionBy("own")).alias("n"),
        )
    )
    at = F.col("offset") + F.row_number().over(Window.partitionBy("own", "bucket").orderBy("hash")) - 1
    numbered = rows.join(offsets, ["own", "bucket"]).withColumn("at", at)
    if sizes.get(len(names)):
        start = F.pmod(F.xxhash64("own"), F.lit(2**20)) / 2**20
        time = (F.col("at") + start) / F.pow("n", F.lit(power))
        shared = numbered.where(F.col("source") == len(names)).select(time.alias("time"), "own", "at")
        places = number_rows(shared, ["time", "own", "at"], "place", "long", start=0).df.select("own", "at", "place")
        numbered = numbered.join(places, ["own", "at"], "left").withColumn("at", F.coalesce("place", "at"))

    blocks = [-(-sizes.get(s, 0) // block_rows) for s in range(len(parts))]
    kinds = _rounds(blocks, parts)
    starts = sorted({(k["kind"], k["start"]) for k in kinds})
    first = F.array(*[F.lit(start).cast("long") for _, start in starts] or [F.lit(0).cast("long")])
    orders = docs.sparkSession.range(1).select(
        F.inline(
            F.from_json(
                F.lit(json.dumps(kinds)),
                "array<struct<kind:int,source:int,number:long,slot:long,start:long,base:long,size:long>>",
            )
        )
    )
    weight = F.array(*[F.lit(w) for w in parts])[F.col("source")]
    block = F.floor(F.col("at") / block_rows)
    numbered = (
        numbered.withColumn("round", F.floor(block / weight))
        .withColumn("number", F.pmod(block, weight.cast("long")))
        .withColumn("kind", F.size(F.filter(first, lambda start: start <= F.col("round"))) - 1)
    )
    placed = numbered.join(F.broadcast(orders), ["kind", "source", "number"])  # a few rounds of blocks
    return placed.select(
        *unpacked(
            "row",
            docs.columns,
            mix_block=F.col("base") + (F.col("round") - F.col("start")) * F.col("size") + F.col("slot"),
            mix_row=F.pmod("at", F.lit(block_rows)).cast("int"),
        )
    )


def _row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(*[column(docs, c) for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"])
