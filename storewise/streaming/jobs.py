"""Streaming jobs over arriving staging rows and CSV records.

Sources are Structured Streaming file sources over a landing folder, so a
delivery arrives as files and ``max_files`` bounds each micro-batch.
Aggregations keep their state in Spark's checkpointed state store (no
watermark: late and back-dated rows always count).  Results leave through
``upsert_batches``: every micro-batch writes the keys it changed into its own
``batch_id=N`` folder, replacing that folder if the batch is replayed after a
failure, so the sink is exactly-once; ``read_upserts`` takes the newest row
of every key.  Now and then all batches so far are merged into one folder, so
that neither readers nor later batches go through the whole past.  Each job runs with ``availableNow`` and returns its final
table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewise.functions.columns import line_revenue, safe_ratio, trim_spaces
from storewise.sources import csv_records
from storewise.sources.staging import CSV_LINES_SCHEMA, STAGING_NAMES, STAGING_SCHEMA

_BATCH = "batch_id"
MERGE_EVERY = 20


# ---- sources and sinks ----------------------------------------------------


def _arriving(spark: SparkSession, schema: T.StructType, landing: str, max_files: int | None) -> DataFrame:
    """Files under ``landing`` as a stream, at most ``max_files`` per micro-batch if given."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(landing)


def staging_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Staging rows arriving as Parquet files under ``landing``."""
    return _arriving(spark, STAGING_SCHEMA, landing, max_files)


def records_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed CSV records arriving as Parquet files under ``landing``."""
    return _arriving(spark, CSV_LINES_SCHEMA, landing, max_files)


def upsert_batches(sink: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer storing each micro-batch's changed rows under ``sink/batch_id=N``.

    After every ``MERGE_EVERY`` batches the newest row of every key goes to ``sink-merged/batch_id=N``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{_BATCH}={batch_id}")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merged = read_upserts(batch.sparkSession, sink, keys, batch.schema)
            merged.write.mode("overwrite").parquet(f"{sink}-merged/{_BATCH}={batch_id}")

    return write


def _nothing_stored(spark: SparkSession, schema: T.StructType, error: AnalysisException) -> DataFrame:
    """An empty table if no batch has written the folder yet; any other error is raised."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error
    return spark.createDataFrame([], schema)


def _stored_batches(spark: SparkSession, folder: str) -> set[int]:
    """The numbers of the batches with files in ``folder``, from their names alone."""
    try:
        files = spark.read.schema("any int").parquet(folder).inputFiles()
    except AnalysisException as error:
        files = _nothing_stored(spark, T.StructType(), error).inputFiles()
    return {int(f.rsplit(f"{_BATCH}=", 1)[1].split("/")[0]) for f in files}


def read_upserts(
    spark: SparkSession, sink: str, keys: Sequence[str], schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The newest row of every key across all stored micro-batches (NULL keys are keys too).

    ``before`` leaves out that batch and later ones: a batch that is run again after a stop must not find its own
    rows. Reads the last merged batches and those after them; only a merge that another batch has followed is
    known to be whole.
    """
    batches = {b for b in _stored_batches(spark, sink) if before is None or b < before}
    if not batches:
        return spark.createDataFrame([], schema)
    until = max((b for b in _stored_batches(spark, f"{sink}-merged") if b < (before or max(batches))), default=-1)
    folders = {f"{sink}/{_BATCH}={b}": b for b in sorted(batches) if b > until}
    if until >= 0:
        folders[f"{sink}-merged/{_BATCH}={until}"] = until
    with_batch = T.StructType([*schema.fields, T.StructField(_BATCH, T.LongType())])
    stored = None
    for root in (sink, f"{sink}-merged"):
        paths = [f for f in folders if f.startswith(f"{root}/")]
        if paths:
            rows = spark.read.schema(with_batch).option("basePath", root).parquet(*paths)
            stored = rows if stored is None else stored.unionByName(rows)
    values = [c for c in stored.columns if c not in keys and c != _BATCH]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(_BATCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_to_end(writer, checkpoint: str):
    """Start a stream over everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---- monthly mart ---------------------------------------------------------

_MONTH_KEYS = ["year", "month", "id"]


def monthly_sales_updates(rows: DataFrame) -> DataFrame:
    """Streaming state per (year, month, id): revenue and rows; months of NULL dates are (NULL, NULL)."""
    return (
        rows.select(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "id",
                    line_revenue().alias("rev"))
        .groupBy(*_MONTH_KEYS)
        .agg(F.sum("rev").alias("revenue"), F.count(F.lit(1)).alias("items"))
    )


def start_monthly_sales(spark: SparkSession, landing: str, work: str, max_files: int | None = None):
    """Start (or resume from ``work``) the monthly mart stream without waiting for it."""
    updates = monthly_sales_updates(staging_stream(spark, landing, max_files))
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(_monthly_batch(work))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def _monthly_batch(work: str) -> Callable[[DataFrame, int], None]:
    """Store a micro-batch's changed (month, id) rows, then the new mart rows of the months they touch."""
    store_rows = upsert_batches(f"{work}/state-rows", _MONTH_KEYS)
    store_months = upsert_batches(f"{work}/mart", ["year", "month"])

    def write(batch: DataFrame, batch_id: int) -> None:
        store_rows(batch, batch_id)
        spark = batch.sparkSession
        changed = spark.read.schema(batch.schema).parquet(f"{work}/state-rows/{_BATCH}={batch_id}")
        touched = changed.select(F.col("year").alias("y"), F.col("month").alias("m")).distinct()
        stored = read_upserts(spark, f"{work}/state-rows", _MONTH_KEYS, batch.schema)
        same = F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m"))
        store_months(_months(stored.join(touched, same, "left_semi")), batch_id)

    return write


def monthly_sales_mart(spark: SparkSession, work: str) -> DataFrame:
    """The stored monthly mart."""
    schema = _months(monthly_sales_updates(spark.createDataFrame([], STAGING_SCHEMA))).schema
    return read_upserts(spark, f"{work}/mart", ["year", "month"], schema)


def _months(per_id: DataFrame) -> DataFrame:
    """Mart rows from (month, id) rows: distinct non-NULL ids are the orders."""
    return (
        per_id.groupBy("year", "month")
        .agg(
            F.sum("revenue").cast("decimal(31,2)").alias("total_revenue"),
            F.count("id").alias("order_count"),
            F.sum("items").alias("item_count"),
        )
        .select("year", "month", "total_revenue", "order_count", "item_count",
                safe_ratio("item_count", "order_count").alias("avg_items_per_order"))
    )


def stream_monthly_sales(spark: SparkSession, landing: str, work: str, max_files: int | None = None) -> DataFrame:
    """Maintain the monthly mart over arriving staging rows; returns it after all input."""
    start_monthly_sales(spark, landing, work, max_files).awaitTermination()
    return monthly_sales_mart(spark, work)


# ---- daily store revenue --------------------------------------------------

_STORE_DAY = ["store_name", "city", "sale_date"]


def daily_store_updates(rows: DataFrame) -> DataFrame:
    return (
        rows.select(trim_spaces("store_name").alias("store_name"), trim_spaces("store_city").alias("city"),
                    "sale_date", line_revenue().alias("rev"), "sale_quantity")
        .groupBy(*_STORE_DAY)
        .agg(F.sum("rev").alias("revenue"), F.sum("sale_quantity").cast("bigint").alias("units"),
             F.count(F.lit(1)).alias("row_count"))
    )


def stream_daily_store_revenue(spark: SparkSession, landing: str, work: str, max_files: int | None = None) -> DataFrame:
    """Daily revenue, units and rows per store; back-dated rows update their day whenever they arrive."""
    updates = daily_store_updates(staging_stream(spark, landing, max_files))
    run_to_end(updates.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{work}/rows", _STORE_DAY)),
               f"{work}/checkpoint")
    schema = daily_store_updates(spark.createDataFrame([], STAGING_SCHEMA)).schema
    return read_upserts(spark, f"{work}/rows", _STORE_DAY, schema)


# ---- customer spend -------------------------------------------------------


def customer_spend_updates(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.col("sale_customer_id").isNotNull())
        .groupBy("sale_customer_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("sale_quantity").cast("bigint").alias("units"),
            F.sum(line_revenue()).alias("spend"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )


def stream_customer_spend(spark: SparkSession, landing: str, work: str, max_files: int | None = None) -> DataFrame:
    """Per-customer rows, units, spend and first/last sale, upserted by customer id each batch."""
    updates = customer_spend_updates(staging_stream(spark, landing, max_files))
    run_to_end(updates.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{work}/rows", ["sale_customer_id"])),
               f"{work}/checkpoint")
    schema = customer_spend_updates(spark.createDataFrame([], STAGING_SCHEMA)).schema
    return read_upserts(spark, f"{work}/rows", ["sale_customer_id"], schema)


# ---- buying spells --------------------------------------------------------

SPELL_GAP_DAYS = 30
_SPELL = ["spell_start", "spell_end", "row_count", "revenue"]
_SPELLS_SCHEMA = T.StructType().add("sale_customer_id", T.IntegerType()).add(
    "spells",
    T.ArrayType(
        T.StructType()
        .add("spell_start", T.DateType())
        .add("spell_end", T.DateType())
        .add("row_count", T.LongType())
        .add("revenue", T.DecimalType(31, 2))
    ),
)


def join_spells(spells: DataFrame, gap_days: int = SPELL_GAP_DAYS) -> DataFrame:
    """One spell for all that lie at most ``gap_days`` apart, per customer.

    A customer's window holds spells and single days, whose number the calendar bounds.
    """
    in_order = Window.partitionBy("sale_customer_id").orderBy("spell_start", "spell_end")
    reached = F.max("spell_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.datediff("spell_start", reached) <= gap_days, 0).otherwise(1)
    return (
        spells.withColumn("begins", begins)
        .withColumn("spell", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("sale_customer_id", "spell")
        .agg(F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"),
             F.sum("row_count").alias("row_count"), F.sum("revenue").cast("decimal(31,2)").alias("revenue"))
        .drop("spell")
    )


def _spells_batch(sink: str) -> Callable[[DataFrame, int], None]:
    """Join a micro-batch's days to the stored spells of the same customers and store these anew."""
    store = upsert_batches(sink, ["sale_customer_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        days = (
            batch.where("sale_customer_id is not null and sale_date is not null")
            .groupBy("sale_customer_id", F.col("sale_date").alias("spell_start"), F.col("sale_date").alias("spell_end"))
            .agg(F.count("*").alias("row_count"), F.sum(line_revenue()).alias("revenue"))
        )
        new = days.groupBy("sale_customer_id").agg(F.collect_list(F.struct(*_SPELL)).alias("days"))
        stored = read_upserts(batch.sparkSession, sink, ["sale_customer_id"], _SPELLS_SCHEMA, before=batch_id)
        known = F.coalesce("spells", F.array().cast(_SPELLS_SCHEMA["spells"].dataType))
        touched = new.join(stored, "sale_customer_id", "left").select("sale_customer_id", F.inline(F.concat("days", known)))
        spells = join_spells(touched).groupBy("sale_customer_id").agg(F.collect_list(F.struct(*_SPELL)).alias("spells"))
        store(spells.select([F.col(f.name).cast(f.dataType) for f in _SPELLS_SCHEMA]), batch_id)

    return write


def stream_buying_spells(spark: SparkSession, landing: str, work: str, max_files: int | None = None) -> DataFrame:
    """Spells of purchases per customer, at most 30 days apart; returns them after all input.

    A late row may extend a spell or join two, however late it is, so there is no watermark that a mistyped date
    could move: the state is the spells of each customer, stored with every batch that changes them.
    """
    rows = staging_stream(spark, landing, max_files)
    run_to_end(rows.writeStream.foreachBatch(_spells_batch(f"{work}/spells")), f"{work}/checkpoint")
    stored = read_upserts(spark, f"{work}/spells", ["sale_customer_id"], _SPELLS_SCHEMA)
    return stored.select("sale_customer_id", F.inline("spells"))


# ---- deduplication --------------------------------------------------------


def stream_distinct_rows(spark: SparkSession, landing: str, work: str, max_files: int | None = None) -> DataFrame:
    """Pass each distinct full staging row on once; seen rows are kept in streaming state."""
    rows = staging_stream(spark, landing, max_files).dropDuplicates(STAGING_NAMES)
    run_to_end(rows.writeStream.outputMode("append").format("parquet").option("path", f"{work}/rows"),
               f"{work}/checkpoint")
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{work}/rows")


# ---- CSV records ----------------------------------------------------------


def _ingest_batch(work: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_records.parse_records(batch).persist()
        csv_records.good_rows(parsed).write.mode("overwrite").parquet(f"{work}/staging/{_BATCH}={batch_id}")
        csv_records.bad_rows(parsed).write.mode("overwrite").parquet(f"{work}/quarantine/{_BATCH}={batch_id}")
        parsed.unpersist()

    return write


def stream_csv_ingest(spark: SparkSession, landing: str, work: str, max_files: int | None = None) -> DataFrame:
    """Parse arriving CSV records into staging rows and a quarantine, exactly once per record."""
    lines = records_stream(spark, landing, max_files)
    run_to_end(lines.writeStream.foreachBatch(_ingest_batch(work)), f"{work}/checkpoint")
    try:
        return spark.read.schema(STAGING_SCHEMA).parquet(f"{work}/staging").select(*STAGING_NAMES)
    except AnalysisException as error:
        return _nothing_stored(spark, STAGING_SCHEMA, error)


def file_audit_updates(lines: DataFrame) -> DataFrame:
    parsed = csv_records.parse_records(lines, include_headers=True)
    outcome = (
        F.when(F.col("line_no") == 1, "header").when(F.col("reason").isNull(), "good").otherwise("bad")
    )
    judged = parsed.select("file_name", "received_at", outcome.alias("outcome"))
    return judged.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("outcome") == "header", 1)).alias("header_records"),
        F.count(F.when(F.col("outcome") == "good", 1)).alias("good_records"),
        F.count(F.when(F.col("outcome") == "bad", 1)).alias("bad_records"),
    )


def stream_file_arrival_audit(spark: SparkSession, landing: str, work: str, max_files: int | None = None) -> DataFrame:
    """Per arriving file: first arrival time, records, headers, good and bad records."""
    updates = file_audit_updates(records_stream(spark, landing, max_files))
    run_to_end(updates.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{work}/rows", ["file_name"])),
               f"{work}/checkpoint")
    schema = file_audit_updates(spark.createDataFrame([], CSV_LINES_SCHEMA)).schema
    return read_upserts(spark, f"{work}/rows", ["file_name"], schema)
