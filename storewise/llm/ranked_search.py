"""The best documents for each of many queries, by word impact.

A document is a vector with one impact per word, a query a vector of word weights, and the score their inner
product. Tasks order their documents by the length of these vectors and take them in buckets, the longest
first. By the Cauchy-Schwarz inequality, a bucket whose longest vector cannot reach the score of the current
last place is skipped with all that follow. Inside a bucket, the exact part of the score for the heaviest
words, plus the same inequality for the rest, bounds each document; only documents whose bound reaches the last
place are scored, in whole numbers.

The search runs over a hundredth of the documents first. The last place there is a lower bound for
that among all, so the tasks of the full search return few documents, however many tasks there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.llm.decontamination import normalised_words
from storewise.llm.rows import column
from storewise.sources.workspace import run_folder

TOP = 50
#: Bytes of query text that one pass sends to the tasks.
BLOCK_BYTES = 8_000_000
BUCKET = 4096
#: One document in so many is searched first for the lower bounds.
FIRST_PASS = 100
#: Share of a query's squared length that its exactly bounded words hold at least.
HEAVY = 0.6


@dataclass
class Queries:
    """Term numbers and whole-number weights of each query; ``last`` holds scores that reach the top for sure."""

    terms: list[np.ndarray]
    weights: list[np.ndarray]
    last: np.ndarray
    vocabulary: int


@dataclass
class Vectors:
    """Documents as sparse impact vectors; the terms of document ``i`` lie from ``edges[i]`` to ``edges[i + 1]``."""

    ids: np.ndarray
    edges: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray

    @property
    def squares(self) -> np.ndarray:
        size = np.diff(self.edges)
        return np.bincount(np.repeat(np.arange(len(size)), size), self.impacts.astype(float) ** 2, len(size))

    def take(self, rows: np.ndarray) -> Vectors:
        size = np.diff(self.edges)[rows]
        edges = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(edges[-1]) + np.repeat(self.edges[rows] - edges[:-1], size)
        return Vectors(self.ids[rows], edges, self.terms[at], self.impacts[at])


def impacts(count: np.ndarray, words: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Impact of a word that occurs ``count`` times in a document of ``words`` words, in millionths."""
    relative = 50 + 50 * words * documents // total
    return 1_000_000_000 * count // (1000 * count + 20 * relative)


def search(vectors: Vectors, queries: Queries, best: list[tuple[np.ndarray, np.ndarray]], top: int) -> None:
    """Bring ``best``, the scores and ids of every query's first ``top`` documents, up to date with ``vectors``."""
    longest = np.argsort(-vectors.squares, kind="stable")
    dense = np.zeros(queries.vocabulary, np.int64)
    open_queries = range(len(queries.terms))
    for start in range(0, len(longest), BUCKET):
        bucket = vectors.take(longest[start : start + BUCKET])
        squares = bucket.squares
        limit = math.sqrt(squares.max())
        # per term, the documents of the bucket that hold it
        order = np.argsort(bucket.terms, kind="stable")
        owner = np.repeat(np.arange(len(squares)), np.diff(bucket.edges))[order]
        impact = bucket.impacts[order].astype(float)
        held = np.searchsorted(bucket.terms[order], np.arange(queries.vocabulary + 1))
        still = []
        for q in open_queries:
            terms, weights = queries.terms[q], queries.weights[q]
            lengths = np.sqrt(np.cumsum((weights[::-1].astype(float)) ** 2))[::-1]  # of the query from each term on
            if not len(terms) or lengths[0] * limit < queries.last[q]:
                continue  # shorter vectors are out as well
            still.append(q)
            heavy = int(np.searchsorted(-lengths, -lengths[0] * math.sqrt(1 - HEAVY)))
            exact, used = np.zeros(len(squares)), np.zeros(len(squares))
            for term, weight in zip(terms[:heavy].tolist(), weights[:heavy].tolist(), strict=True):
                here = slice(held[term], held[term + 1])
                exact[owner[here]] += weight * impact[here]
                used[owner[here]] += impact[here] ** 2
            rest = lengths[heavy] if heavy < len(terms) else 0.0
            bound = exact + rest * np.sqrt(np.maximum(squares - used, 0))
            survivors = np.flatnonzero(bound * (1 + 1e-9) + 1 >= queries.last[q])
            if not len(survivors):
                continue
            chosen = bucket.take(survivors)
            dense[terms] = weights
            gains = np.concatenate([[0], np.cumsum(dense[chosen.terms] * chosen.impacts)])
            dense[terms] = 0
            scores = np.diff(gains[chosen.edges])
            good = (scores > 0) & (scores >= queries.last[q])
            scores = np.concatenate([best[q][0], scores[good]])
            ids = np.concatenate([best[q][1], chosen.ids[good]])
            first = np.lexsort((ids, -scores))[:top]
            best[q] = scores[first], ids[first]
            if len(first) == top:
                queries.last[q] = max(queries.last[q], scores[first[-1]])
        open_queries = still


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` best documents of every query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Words consist of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z. The score
    adds up, for every different word of the query, its weight ``floor(1000 ln((2N + 2) / (2 df + 1)))`` times
    its impact in the document. Only scores above 0 count, and of equal scores the smaller ``doc_id`` comes
    first. Null texts have no words. Queries with the same ``item_id`` are one query with all their words.
    ``doc_id`` is a whole number; documents without one count in the statistics but are not ranked. Repeated
    documents are ranked one by one. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ranked-search")
    items = queries.select(column(queries, "item_id").alias("item_id"), column(queries, "text").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    texts = docs.select(column(docs, "doc_id").cast("long").alias("doc_id"), column(docs, "text").alias("text"))
    found = []
    for block in range(blocks):
        of_block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found.append(_rank_block(texts, of_block, top, f"{folder}/{block}"))
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def _rank_block(texts: DataFrame, items: DataFrame, top: int, folder: str) -> DataFrame:
    spark = texts.sparkSession
    words: dict[object, set[bytes]] = {}
    for item, text in items.collect():  # at most a block of query text
        words.setdefault(item, set()).update(normalised_words(text))
    known = {w: i for i, w in enumerate(sorted(set().union(*words.values())))}

    _count_terms(texts, known).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    documents, total = stored.where("words > 0").agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(1))).first()
    holding = np.zeros(len(known), np.int64)
    for term, n in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # words of the block
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    by_weight = []
    for of_item in words.values():
        terms = np.array(sorted(known[w] for w in of_item), np.int64)
        terms = terms[np.argsort(-weight[terms], kind="stable")]
        by_weight.append(terms[weight[terms] > 0])
    last = np.zeros(len(words), np.int64)

    def run(vectors: DataFrame) -> DataFrame:
        at_least = last.copy()

        def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = Queries(by_weight, [weight[t] for t in by_weight], at_least.copy(), len(known))
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in by_weight]
            for batch in batches:
                ids, length, terms, counts = batch.columns
                edges = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
                count = counts.flatten().to_numpy().astype(np.int64)
                own = np.repeat(length.to_numpy(), np.diff(edges))
                vectors = Vectors(ids.to_numpy(), edges, terms.flatten().to_numpy(), impacts(count, own, documents, total))
                search(vectors, queries, best, top)
            sizes = [len(s) for s, _ in best]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.arange(len(best), dtype=np.int64), sizes)),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *[i for _, i in best]])),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *[s for s, _ in best]])),
                ],
                names=["query", "doc_id", "score"],
            )

        first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = vectors.select("doc_id", "words", "terms", "counts").mapInArrow(ranked, "query long, doc_id long, score long")
        return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)

    named = stored.where("doc_id is not null and size(terms) > 0")
    sample = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PASS)) == 0)
    for query, score in run(sample).where(F.col("rank") == top).select("query", "score").collect():  # one row a query
        last[query] = score
    kind = items.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame(list(enumerate(words)), f"query long, item_id {kind}")
    return run(named).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def _count_terms(texts: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of ``words``, and the ``known`` words of every text with their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, found = [], [np.zeros(0, np.int64)]
            for row, text in enumerate(batch.column(1)):
                words = normalised_words(text.as_py())
                length.append(len(words))
                terms = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
                found.append(terms[terms >= 0] + row * len(known))
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            rows = np.searchsorted(keys, np.arange(len(length) + 1) * len(known)).astype(np.int32)
            terms = (keys % max(len(known), 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(length, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(rows), pa.array(terms)),
                    pa.ListArray.from_arrays(pa.array(rows), pa.array(counts.astype(np.int32))),
                ],
                names=["doc_id", "words", "terms", "counts"],
            )

    return texts.mapInArrow(count, "doc_id long, words long, terms array<int>, counts array<int>")
