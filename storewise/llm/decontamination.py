"""Removal of benchmark passages from training text.

The word windows of all benchmark items form a hash set that is sent to every task. Tasks slide the
same windows over the words of each document, look them up by hash and compare the words of each hit.
Benchmarks above a size are taken in blocks, one pass over the documents each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.llm.rows import column, packed, strings, unpacked
from storewise.sources.workspace import checkpoint_root

#: Bytes of benchmark text that one pass sends to the tasks.
BLOCK_BYTES = 8_000_000
WINDOW = 10

#: ASCII letters and digits and everything beyond ASCII belong to words; the rest separates them.
_FOLD = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))
_LETTERS = r"0-9A-Za-z\x{80}-\x{10ffff}"
_MIX = np.uint64(0x9E3779B97F4A7C15)

FOUND = "n_words long, runs array<struct<first:int,end:int>>, items array<string>"
_RUNS = pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()}))
_FOUND = pa.struct({"n_words": pa.int64(), "runs": _RUNS, "items": pa.list_(pa.string())})


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class WindowSet:
    """Word windows of benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.known: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.known.setdefault(w, len(self.known) + 1) for w in normalised_words(text)]
            for start in range(max(len(ids) - window, 0) + 1 if ids else 0):
                self.items[tuple(ids[start : start + window])] |= {item} - {None}
        by_length = defaultdict(list)
        for words in self.items:
            by_length[len(words)].append(words)
        self.hashes = {n: np.unique(self._hash(np.array(w, np.uint64).T)) for n, w in by_length.items()}

    @staticmethod
    def _hash(columns: list[np.ndarray] | np.ndarray) -> np.ndarray:
        total = np.zeros(len(columns[0]), np.uint64)
        for ids in columns:
            total = (total ^ ids) * _MIX
            total ^= total >> np.uint64(29)
        return total

    def find(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        """Number of words, runs of hit words, and the items hit."""
        words = normalised_words(text)
        ids = np.fromiter(map(self.known.get, words, repeat(0)), np.uint64, len(words))
        hit, items = np.zeros(len(words) + 2, np.int8), set()
        for n, hashes in self.hashes.items():
            if len(ids) < n:
                continue
            strange = np.concatenate([[0], np.cumsum(ids == 0)])
            starts = np.flatnonzero(strange[n:] == strange[:-n])
            if not len(starts):
                continue
            found = self._hash([ids[starts + k] for k in range(n)])
            near = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            for start in starts[hashes[near] == found].tolist():
                names = self.items.get(tuple(ids[start : start + n].tolist()))
                if names is not None:
                    hit[start + 1 : start + 1 + n] = 1
                    items |= names
        edges = np.flatnonzero(np.diff(hit)).tolist()
        runs = [{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return len(words), runs, sorted(items)


def _search(text: Column, items: list[tuple[str | None, str | None]], window: int) -> Column:
    @F.arrow_udf(FOUND)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = WindowSet(items, window)
        for batch in texts:
            found = [dict(zip(("n_words", "runs", "items"), windows.find(t), strict=True)) for t in strings(batch)]
            yield pa.array(found, _FOUND)

    return search.asNondeterministic()(text)  # or a filter on what was found would search every text again


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``n_words``, ``hit_runs`` (word ranges), ``n_hit``, ``items`` (ids as strings) and ``contaminated``.

    A window is ``window`` consecutive words of an item, or all words of a shorter one. Null and empty
    texts have no words, and items without words hit nothing. An item without an id marks words but is
    not listed; repeated items count once. All rows stay; columns of these names are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = docs.select(packed(docs).alias("row"), column(docs, "text").alias("text")).select(
        "row", "text", F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<first:int,end:int>>)").alias("runs"), F.expr("cast(array() as array<string>)").alias("items")
    )
    for block in range(blocks):
        of_block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        more = _search(F.col("text"), [tuple(x) for x in of_block.collect()], window)
        found = found.withColumn("more", more).select(
            "row",
            "text",
            F.col("more.n_words").alias("n_words"),
            F.concat("runs", "more.runs").alias("runs"),
            F.array_union("items", "more.items").alias("items"),
        )
        if blocks > 1:
            checkpoint_root(docs.sparkSession)
            found = found.checkpoint()
    hit = "size(array_distinct(flatten(transform(runs, r -> sequence(r.first, r.end - 1)))))"
    return found.select(
        *unpacked(
            "row",
            docs.columns,
            n_words=F.col("n_words"),
            hit_runs=F.col("runs"),
            n_hit=F.expr(hit).cast("long"),
            items=F.array_sort("items"),
            contaminated=F.size("runs") > 0,
        )
    )


def without_runs(text: Column, runs: Column) -> Column:
    """The text without its runs of hit words and what stands between them."""

    def cut(parts: Column) -> Column:
        first_word = F.when(F.get(parts, F.lit(0)).rlike(f"^[{_LETTERS}]"), 0).otherwise(1)
        hit = F.transform(runs, lambda r: F.sequence(2 * r["first"] + first_word, 2 * r["end"] - 2 + first_word))
        left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.flatten(hit))
        return F.array_join(F.transform(left, lambda i: F.get(parts, i)), "")

    # words and what separates them, in turn; as an argument they are split once, not for every part
    parts = F.regexp_extract_all(text, F.lit(f"[{_LETTERS}]+|[^{_LETTERS}]+"), F.lit(0))
    return F.when(F.size(runs) > 0, F.get(F.transform(F.array(parts), cut), F.lit(0))).otherwise(text)
