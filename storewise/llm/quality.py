"""Selection of documents by expected quality grade, by ordinal regression on hashed words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.llm.ordinal import OrdinalModel, fit_on_sample, grade_texts
from storewise.llm.rows import column, packed, unpacked

#: Rated documents that the model is fitted on, at most.
MAX_RATED = 10_000


def rating() -> Column:
    """Grade of a label row: 0 for poor text, 1 for good but toxic text, 2 for good text."""
    return F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))


def fit_quality(docs: DataFrame, ratings: DataFrame, grade: Column, max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit on ``ratings`` (``doc_id`` and the columns of ``grade``, which gives 0 for the worst)."""
    return fit_on_sample(docs, ratings, grade, share=True, max_rated=max_rated)


def select_quality(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade above the worst) and ``accepted``.

    ``accepted`` holds where the tail probability is at least ``least``. A null or empty text gives no
    evidence and gets the grade of the thresholds alone. A model without ratings accepts everything.
    Columns of these names are replaced; all other columns and all rows stay.
    """
    found = docs.select(packed(docs).alias("row"), grade_texts(column(docs, "text"), model).alias("graded"))
    tail = F.coalesce(F.get("graded.above", F.lit(0)), F.lit(1.0))
    return found.select(
        *unpacked(
            "row",
            docs.columns,
            expected_grade=F.col("graded.expected"),
            tail_probability=tail,
            accepted=tail >= least,
        )
    )
