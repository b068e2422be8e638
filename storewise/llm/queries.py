"""The corpus operators applied to the tables of a data folder, as jobs of ``(spark, data_dir)``.

``data_dir`` holds ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storewise.llm import (
    decontamination,
    mixing,
    near_duplicates,
    packing,
    quality,
    ranked_search,
    repeated_text,
    rule_outliers,
    secrets,
    source_divergence,
    toxicity,
    warc,
)
from storewise.sources.workspace import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _spans(found: str, names: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.expr(f"array_join(transform({found}, s -> concat_ws(':', s.name, s.start, s.end)), ',')").alias(names)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known kind, a digest of those spans, and all spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", "secrets", F.expr("filter(secrets, s -> s.name != 'entropy')").alias("known"))
    return found.select(
        "doc_id",
        *[
            F.expr(f"cast(size(filter(known, s -> s.name = '{p.kind}')) as long)").alias(f"n_{p.kind}")
            for p in secrets.KNOWN
        ],
        F.sha2(_spans("known", "known").cast("binary"), 256).alias("base_sha256"),
        _spans("secrets", "spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, with a model fitted on the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, _table(spark, data_dir, "labels"))
    return toxicity.rate_severity(docs, model).drop("text")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether the rules and the outlier forest keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    forest = rule_outliers.fit_outlier_rule(docs, _table(spark, data_dir, "labels"))
    return rule_outliers.apply_quality_rules(docs, forest).drop("text")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.group_documents(docs).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is accepted for training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels"), quality.rating())
    return quality.select_quality(docs, model).drop("text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeated_text(docs).drop("kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark text, and the items they are from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    archives = warc.write_archives(_table(spark, data_dir, "pages"), run_folder(spark, "warc"))
    records = warc.read_archives(archives, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their place in a mix that evens out the sizes of the sources."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, *mixing.tempered_weights(docs))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every piece of a document in sequences of 1024 tokens, with a checksum of its token ids.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        packed = packing.pack_texts(_table(spark, data_dir, "documents"), f.read())
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset"
    )


def benchmark_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item, by the words they share."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the words that set each of them off."""
    return source_divergence.compare_sources(_table(spark, data_dir, "documents"))
