"""How far the word use of the sources of each language lies apart.

Every source has the numbers and counts of its language's common words as arrays sorted by number. The arrays
of two sources meet in one row for each unordered pair and slice of the vocabulary. There the shorter is looked
up in the longer by binary search, which prices the words of both; words of one source and words of neither are priced from
sums and numbers of words alone. Each pair is priced once and reported from both sides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.llm.rows import column
from storewise.operators.keys import dense_ids
from storewise.sources.workspace import run_folder

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
#: Words of a language that one array holds at most.
SLICE = 250_000
#: Different words of a source that a task counts before it passes them on.
COUNTED = 200_000

#: ASCII letters, A-Z as a-z, and everything beyond ASCII belong to words; the rest separates them.
_FOLD = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def letters(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def share(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed share of a word in billionths, plus one; in steps, so that large counts cannot overflow."""
    of = total + 5 * terms
    left, result = np.asarray(count, np.int64) + 5, np.int64(0)
    result, left = left // of, left % of
    for _ in range(3):
        left = left * 1000
        result, left = result * 1000 + left // of, left % of
    return 1 + result


def distance(
    a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], in_slice: int, terms: int
) -> int:
    """Summed difference of the shares of ``in_slice`` words; each side has term numbers, counts and its total."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (few, few_counts, few_total), (many, many_counts, many_total) = a, b
    own, other = share(few_counts, few_total, terms), share(many_counts, many_total, terms)
    own_absent, other_absent = int(share(0, few_total, terms)), int(share(0, many_total, terms))
    at = np.searchsorted(many, few)
    both = np.flatnonzero(many[np.minimum(at, len(many) - 1)] == few) if len(many) else np.zeros(0, np.int64)
    matched = at[both]
    one_sided = np.abs(own - other_absent).sum() - np.abs(own[both] - other_absent).sum()
    one_sided += np.abs(other - own_absent).sum() - np.abs(other[matched] - own_absent).sum()
    neither = in_slice - len(few) - len(many) + len(both)
    return int(np.abs(own[both] - other[matched]).sum() + one_sided + neither * abs(own_absent - other_absent))


def _count(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every word in part of a source; each source also has a row without a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: dict[tuple[str, str], Counter] = {}
        documents: dict[tuple[str, str], Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in occurrences.items():
                terms = [None, *counts]
                holding = documents[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(terms)),
                        pa.array([source] * len(terms)),
                        pa.array(terms, pa.binary()).cast(pa.string()),
                        pa.array([0, *counts.values()], pa.int64()),
                        pa.array([0, *map(holding.__getitem__, counts)], pa.int64()),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )
            occurrences.clear()
            documents.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = letters(text)
                occurrences.setdefault((lang, source), Counter()).update(words)
                documents.setdefault((lang, source), Counter()).update(set(words))
                if len(occurrences[lang, source]) > COUNTED:
                    yield from flush()
            if sum(map(len, occurrences.values())) > COUNTED:
                yield from flush()
        yield from flush()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language with each other and with the whole language.

    Words consist of ASCII letters, A-Z as a-z, and all characters beyond ASCII. A language keeps the words found in at
    least ``least_documents`` of its documents. Returns ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank`` (from 1, the largest value first, equal ones by item):

    * part ``pair``: every other source of the language, with the summed difference of all word shares;
    * part ``term``: the ``top_terms`` words that the source uses more than its language does, with the difference.

    Shares are smoothed, in billionths. A null text, language or source counts as an empty string. A source
    without words still has its pairs. Repeated rows count each time; other columns are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "source-divergence")
    rows = docs.select(*[F.coalesce(column(docs, c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_word = Window.partitionBy("lang", "term")
    counts = (
        _count(rows)
        .repartition("lang", "term")  # serves both groupings: rare words, most of all, travel once
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"in_lang": F.sum("n").over(of_word), "docs": F.sum("docs").over(of_word)})
    )
    counts.where(F.col("term").isNull() | (F.col("docs") >= least_documents)).drop("docs").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    common = counts.where("term is not null").select("lang", "term", "in_lang").distinct()
    dense_ids(common, ["lang", "term"], "number", "long").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms").withColumn("slice", F.floor(F.col("number") / SLICE))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    kept = counts.join(terms.drop("in_lang"), ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        counts.where("term is null")
        .select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
    )
    sources.write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    return _pairs(kept, terms, sources).unionAll(_terms(kept, sources, top_terms))


def _ranked(found: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _terms(kept: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    def billionths(count: str, total: str) -> str:
        return f"(cast(1000000000 as decimal(10,0)) * cast({count} + 5 as decimal(19,0))) div cast({total} + 5 * terms as decimal(19,0))"

    priced = kept.select("lang", "source", F.col("term").alias("item"), "n", "in_lang").join(sources, ["lang", "source"])
    value = F.expr(f"{billionths('n', 'total')} - {billionths('in_lang', 'lang_total')}")
    more = priced.select("lang", "source", "item", value.alias("value")).where("value > 0")
    return _ranked(more, "term").where(F.col("rank") <= top)


def _pairs(kept: DataFrame, terms: DataFrame, sources: DataFrame) -> DataFrame:
    arrays = (
        kept.groupBy("lang", "slice", "source")
        .agg(F.array_sort(F.collect_list(F.struct("number", "n"))).alias("words"))  # at most SLICE of them
        .select("lang", "slice", "source", F.col("words.number").alias("numbers"), F.col("words.n").alias("counts"))
    )
    slices = terms.groupBy("lang", "slice").agg(F.count("*").alias("in_slice"))
    first, second = (sources.select("lang", F.col("source").alias(s), F.col("total").alias(f"{s}_total"), "terms") for s in "ab")
    pairs = first.join(second.drop("terms"), "lang").where("a < b").join(slices, "lang", "left")
    for side in "ab":
        of_side = arrays.select("lang", "slice", F.col("source").alias(side), F.col("numbers").alias(f"{side}_numbers"), F.col("counts").alias(f"{side}_counts"))
        pairs = pairs.join(of_side, ["lang", "slice", side], "left")

    @F.pandas_udf("long")
    def priced(
        a: pd.Series, a_counts: pd.Series, a_total: pd.Series, b: pd.Series, b_counts: pd.Series, b_total: pd.Series,
        in_slice: pd.Series, terms: pd.Series,
    ) -> pd.Series:
        def side(numbers: np.ndarray | None, counts: np.ndarray | None, total: int) -> tuple[np.ndarray, np.ndarray, int]:
            none = np.zeros(0, np.int64)
            return (none, none, total) if numbers is None else (numbers, counts, total)

        columns = zip(a, a_counts, a_total, b, b_counts, b_total, in_slice, terms, strict=True)
        return pd.Series([distance(side(*row[:3]), side(*row[3:6]), *row[6:]) if row[7] else 0 for row in columns], dtype="int64")

    given = ["a_numbers", "a_counts", "a_total", "b_numbers", "b_counts", "b_total", F.coalesce("in_slice", F.lit(0)), "terms"]
    summed = pairs.withColumn("value", priced(*given)).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return _ranked(summed.select("lang", sides.alias("pair"), "value").select("lang", "pair.*", "value"), "pair")
