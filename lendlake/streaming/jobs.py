"""Structured Streaming jobs: per-minute request counters, running request
totals, and the loan change feed into the fact table.

Each job keeps its state and progress in a checkpoint folder, so a stopped
query restarts where it stopped; the sinks are written through ``foreachBatch``
with idempotent writes, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.operators import telemetry as tm
from lendlake.operators import warehouse as wh
from lendlake.operators.quality import error_rows, validate_loans
from lendlake.sources.schemas import LOAN, REQUEST_EVENTS
from lendlake.functions.columns import instant_to_ntz, ntz_to_instant
from lendlake.sources.sinks import VersionedTable, is_folder
from lendlake.sources.tables import read_table, table_path

# Events may arrive this late; later ones would be dropped, earlier state is released.
LATENESS = "3 hours"
# Folders of micro-batches that a table may have before they are merged.
MOST_FOLDERS = 64


def read_stream(spark: SparkSession, base: str, name: str, schema: StructType,
                max_files: int | None = None) -> DataFrame:
    """Stream source table ``name`` of folder ``base``: a folder of files, or one file among the tables."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(base, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def event_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Request events in event time with repeats dropped within the lateness bound."""
    events = read_stream(spark, base, "request_events", REQUEST_EVENTS, max_files)
    events = events.withColumn("ts", ntz_to_instant("ts"))
    return events.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["event_id"])


def _run(query_builder, checkpoint: str):
    """Process what is there; state lies on disk, in memory only what is in use."""
    conf = query_builder._spark.conf
    store = "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(store, None)
    conf.set(store, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.unset(store) if before is None else conf.set(store, before)
    q.awaitTermination()
    return q


def _append(table: VersionedTable, rows: DataFrame) -> None:
    """Add a micro-batch's rows, and merge the folders of earlier ones when they have become many."""
    table.publish(rows, append=True)
    if len(table.folders()) > MOST_FOLDERS:
        table.compact()


def request_metrics_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Per-minute request counters by operation from the event stream, in event time.

    Repeated events are dropped within the lateness bound. A window is written to the table once, when the
    watermark closes it, and its state is then released. Returns the table with the windows that are still open,
    which are counted from the latest events of the source.
    """
    counts = tm.request_counts(event_stream(spark, source, max_files))
    versions = VersionedTable(spark, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        _append(versions, batch.withColumn("window_start", instant_to_ntz("window_start")))

    _run(counts.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    closed = versions.read()
    events = read_table(spark, source, "request_events")
    if closed is None:
        return tm.request_counts(events.dropDuplicates(["event_id"]))
    closed = closed.dropDuplicates(["window_start", "operation"])  # a replayed micro-batch writes its windows again
    last = closed.agg(F.max("window_start")).first()[0]
    if last is not None:
        events = events.where(F.col("ts") >= F.lit(last + dt.timedelta(minutes=1)))
    return closed.unionByName(tm.request_counts(events.dropDuplicates(["event_id"])))


def request_totals_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Running all-time totals per operation kept in checkpointed state; each micro-batch
    publishes the updated totals with an overall row. Every event counts once, however late
    it arrives, so the ids seen stay in the state store, on disk."""
    events = read_stream(spark, source, "request_events", REQUEST_EVENTS, max_files).dropDuplicates(["event_id"])
    per_op = events.groupBy("operation").agg(*tm.outcome_counts())
    versions = VersionedTable(spark, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.publish(tm.with_hit_ratio(tm.totals_with_overall(batch)))

    _run(per_op.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return versions.read()


def loan_stream_load(spark: SparkSession, source: str, users: DataFrame, rates: DataFrame, as_of,
                     table: str, errors: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Origination facts from the loan change feed.

    Each micro-batch appends its valid rows as candidate facts. Readers get the
    candidate of each loan's earliest version, so every loan has one fact whatever
    the arrival order, and a replayed batch changes nothing. Invalid rows go to
    the error log, one folder per batch id (rewritten, not appended, on replay).
    """
    versions = VersionedTable(spark, table)
    loans = read_stream(spark, source, "loan", LOAN, max_files)
    user_ids = users.select("id")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        validated = validate_loans(batch, user_ids)
        (error_rows(validated.where(F.size("errors") > 0), "loan", batch_id)
         .write.mode("overwrite").parquet(f"{errors}/batch={batch_id}"))
        _append(versions, wh.loan_facts(batch, user_ids, rates, as_of, keep_source_version=True))
        batch.unpersist()

    _run(loans.writeStream.foreachBatch(write), checkpoint)
    return wh.earliest_fact(versions.read()).select(*wh.FACT_COLUMNS)
