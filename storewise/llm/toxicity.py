"""Severity of toxic language, by ordinal regression on sparse word features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.llm.ordinal import OrdinalModel, fit_on_sample, grade_texts
from storewise.llm.rows import column, packed, unpacked

#: Rated documents that the model is fitted on, at most.
MAX_RATED = 10_000


def fit_severity(
    docs: DataFrame, labels: DataFrame, grade: str = "toxic", max_rated: int = MAX_RATED
) -> OrdinalModel:
    """Fit on ``labels`` (``doc_id`` and a grade of 0 for harmless, 1, 2, ... for ever more severe)."""
    return fit_on_sample(docs, labels, F.col(grade), share=False, max_rated=max_rated)


def rate_severity(docs: DataFrame, model: OrdinalModel, toxic_from: float = 0.5) -> DataFrame:
    """Add ``severity`` (expected grade), ``toxic_probability`` (of grade 1 or more) and ``toxic``.

    A null or empty text has no toxic word and gets the severity of the thresholds alone. Columns of
    these names are replaced; all other columns and all rows stay, repeated rows included.
    """
    found = docs.select(packed(docs).alias("row"), grade_texts(column(docs, "text"), model).alias("graded"))
    chance = F.coalesce(F.get("graded.above", F.lit(0)), F.lit(0.0))
    return found.select(
        *unpacked(
            "row",
            docs.columns,
            severity=F.col("graded.expected"),
            toxic_probability=chance,
            toxic=chance >= toxic_from,
        )
    )
