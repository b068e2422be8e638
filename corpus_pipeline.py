"""From raw documents to a mixed training corpus, in stages that each write their result.

Every stage takes the documents its predecessor kept. All but the last return the columns of
``documents``, whatever their names; the last adds the place of each document in the mix. Documents with a null
or empty text and repeated rows are judged like others, and no documents give no mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.llm import decontamination, mixing, near_duplicates, quality, secrets
from storewise.llm.rows import column, packed, unpacked
from storewise.sources.workspace import run_folder


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), quality.rating())
    return quality.select_quality(_rows(docs), model).where("accepted").select(*unpacked("row", docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_per_group(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; documents with nothing else are dropped."""
    found = decontamination.find_benchmark_text(_rows(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    rest = found.where("not contaminated or n_hit < n_words")
    return _with_text(rest, decontamination.without_runs(F.col("text"), F.col("hit_runs")), docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    found = secrets.find_secrets(_rows(docs))
    return _with_text(found, secrets.mask_secrets(F.col("text"), F.col("secrets")), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its place in a mix that evens out the sizes of the sources."""
    return mixing.mix_sources(docs, *mixing.tempered_weights(docs))


STAGES = [
    ("quality classifier", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_text),
    ("secret scan", mask_credentials),
    ("source mixing", mix),
]


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as one column beside its text, so that what the operators add cannot clash with it."""
    return docs.select(packed(docs).alias("row"), column(docs, "text").alias("text"))


def _with_text(found: DataFrame, text, columns: list[str]) -> DataFrame:
    """The documents in ``row`` with a new text and, where the text changed, its new length."""
    changed = found.select("row", "text", text.alias("new"))
    length = F.when(F.col("new").eqNullSafe(F.col("text")), F.col("row.n_chars")).otherwise(F.length("new").cast("long"))
    new = {"text": F.col("new").alias("text"), "n_chars": length.alias("n_chars")}
    return changed.select([new.get(c, F.col("row").getField(c).alias(c)) for c in columns])


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; results go to a new shared folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
