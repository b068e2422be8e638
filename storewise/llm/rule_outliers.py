"""Quality rules: fixed limits on text statistics, then an isolation forest for odd combinations.

The statistics of a text that random splits separate from the others after few steps are unusual.
The forest is grown on a bounded sample; the path length above which a text is kept is calibrated on
rated documents, so that nearly all good ones pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.llm.rows import column, packed, unpacked

_SYMBOLS = b"#*$%&|<>"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated 3-word windows."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    joined = b"".join(words)
    continuation = len(joined.translate(None, bytes(range(0x80, 0xC0))))
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeat = 0
    if len(words) > 3:
        seen: dict[bytes, int] = {}
        ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
        _, pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)
        _, window, count = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
        start = np.flatnonzero(count[window] > 1)
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[start + shift] = True
        repeat = int(covered.sum())
    return len(words), continuation, symbols, len(lines) - len(set(lines)), repeat


def measured(text: Column) -> Column:
    """Struct of the statistics of a text; a null or empty text has zeros."""

    @F.pandas_udf(STATISTICS)
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in STATISTICS.split(", ")]
        for batch in texts:
            yield pd.DataFrame([text_statistics(t) for t in batch], columns=names, dtype=np.int64)

    return measure(text)


def proportions(stats: pd.DataFrame) -> np.ndarray:
    """What the forest looks at: length, mean word length and the shares of symbols and repeats."""
    words = np.maximum(stats["n_words"].to_numpy(float), 1)
    return np.column_stack(
        [
            np.log1p(stats["n_words"]),
            stats["word_chars"] / words,
            stats["n_symbols"] / words,
            stats["n_dup_lines"] / words,
            stats["n_repeat_words"] / words,
        ]
    )


@dataclass
class IsolationForest:
    """Trees as arrays of (tree, node): the feature split on, the cut, and the depth of a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray
    least: float = 0.0

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean number of splits until a row is alone, over all trees."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth, strict=True):
            node = np.zeros(len(x), np.int64)
            while (inner := feature[node] >= 0).any():
                right = x[rows, np.maximum(feature[node], 0)] >= cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return total / max(len(self.feature), 1)


def _further(n: int) -> float:
    """Mean path length among ``n`` rows that a leaf leaves together."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(x: np.ndarray, trees: int = 100, rows_per_tree: int = 256, seed: int = 7) -> IsolationForest:
    """Split random subsets of ``x`` at random values of random features."""
    pick = np.random.default_rng(seed)
    levels = int(np.ceil(np.log2(max(min(rows_per_tree, len(x)), 2))))
    nodes = 2 ** (levels + 1) - 1
    feature = np.full((trees, nodes), -1)
    cut, depth = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for tree in range(trees):
        open_nodes = [(0, 0, pick.permutation(len(x))[:rows_per_tree])]
        while open_nodes:
            node, level, rows = open_nodes.pop()
            low, high = (x[rows].min(0), x[rows].max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            if level == levels or not len(varied):
                depth[tree, node] = level + _further(len(rows))
                continue
            feature[tree, node] = f = pick.choice(varied)
            cut[tree, node] = at = pick.uniform(low[f], high[f])
            right = x[rows, f] >= at
            open_nodes += [(2 * node + 1, level + 1, rows[~right]), (2 * node + 2, level + 1, rows[right])]
    return IsolationForest(feature, cut, depth)


def rated_statistics(docs: DataFrame, labels: DataFrame, max_rated: int) -> DataFrame:
    """Quality and statistics of at most ``max_rated`` rated documents; no other text is measured."""
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rated)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most max_rated rows of two numbers
        .select("doc_id", "quality", measured(F.col("text")).alias("s"))
        .select("doc_id", "quality", "s.*")
        .orderBy("doc_id", "quality", "n_words", "word_chars")
        .limit(max_rated)
    )


def fit_outlier_rule(
    docs: DataFrame, labels: DataFrame, good_kept: float = 0.99, max_rated: int = 20_000
) -> IsolationForest:
    """Grow the forest on good documents and set the path length that ``good_kept`` of them reach.

    At most ``max_rated`` rated documents are read, chosen by a hash of their id; of each only five
    numbers reach the driver. If no document is rated good, every text is kept.
    """
    rated = rated_statistics(docs, labels, max_rated).toPandas()
    rated = rated[rated["n_words"] >= 50]  # here, as Spark would measure all texts to filter before the join
    good, poor = proportions(rated[rated["quality"] > 0]), proportions(rated[rated["quality"] == 0])
    forest = grow_forest(good)
    if len(good):
        reached = forest.path_lengths(good)
        forest.least = float(np.quantile(reached, 1 - good_kept))
        if len(poor):  # no stricter than it takes to reject what is rated poor
            forest.least = min(forest.least, float(forest.path_lengths(poor).max()) + 1e-9)
    return forest


def apply_quality_rules(
    docs: DataFrame, forest: IsolationForest, least_words: int = 50, most_repeated_percent: int = 50
) -> DataFrame:
    """Add the statistics, ``base_failed``, ``path_length`` and ``kept`` to every document.

    ``base_failed`` holds for fewer than ``least_words`` words, or more than ``most_repeated_percent``
    percent of them in repeated 3-word windows; so it holds for null and empty texts. ``kept`` is false
    for those and for texts that the forest isolates too soon. All rows stay; columns of these names
    are replaced.
    """

    @F.pandas_udf("double")
    def path_length(stats: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.path_lengths(proportions(stats)))

    # two steps, so that the texts are measured once
    found = docs.select(packed(docs).alias("row"), measured(column(docs, "text")).alias("s"))
    found = found.select("row", "s", path_length("s").alias("path_length"))
    failed = (F.col("s.n_words") < least_words) | (
        100 * F.col("s.n_repeat_words") > most_repeated_percent * F.col("s.n_words")
    )
    names = [field.split()[0] for field in STATISTICS.split(", ")]
    return found.select(
        *unpacked(
            "row",
            docs.columns,
            **{name: F.col(f"s.{name}") for name in names},
            base_failed=failed,
            path_length=F.col("path_length"),
            kept=~failed & (F.col("path_length") >= forest.least),
        )
    )
