"""Streaming ingest of event exports and streaming daily signup counts.

Both queries keep the ids of all events they have seen in streaming state, so an event that is exported
again, however late, is recognised without reading what was stored before: a batch costs as much as its
own events. The canonical event table is written by Spark's file sink, whose log makes a batch repeated
after a restart leave one copy. Daily counts are kept in state as well; each batch merges the new totals
of the days it touched into a fact store, which is harmless to repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carewatch import config as C
from carewatch.functions.values import decode
from carewatch.operators.tally import FACT_COLS
from carewatch.session import is_directory
from carewatch.sources import store as S
from carewatch.sources.tables import SCHEMAS

EVENT_MONTH = "event_month"
WRITERS = 16
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
MEMORY_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EVENT_COLS = [f.name for f in SCHEMAS["program_events"].fields]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can read: a folder as is; a single file as a pattern matching only it."""
    if is_directory(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Program events arriving as Parquet files under ``path``, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["program_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def new_events(stream: DataFrame) -> DataFrame:
    """Each event of the stream once, by event_id, whenever its repeats arrive.

    The ids stay in state on the executors' disks (RocksDB), which every batch only looks up.
    """
    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE, None) in (None, MEMORY_STORE):
        conf.set(STATE_STORE, DISK_STORE)
    return stream.select(*EVENT_COLS).dropDuplicates(["event_id"])


def read_canonical(spark: SparkSession, canonical: str) -> DataFrame:
    schema = T.StructType(list(SCHEMAS["program_events"].fields) + [T.StructField(EVENT_MONTH, T.DateType())])
    return spark.read.schema(schema).parquet(canonical)


def _started(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_event_ingest(stream: DataFrame, canonical: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each arriving event once to the table at ``canonical``, partitioned by month.

    Arrivals crowd into the current month, so a month is written by up to ``WRITERS`` tasks per batch.
    """
    rows = new_events(stream).withColumn(EVENT_MONTH, F.trunc(F.to_date("event_ts"), "month"))
    spread = rows.repartition(F.col(EVENT_MONTH), F.pmod("event_id", F.lit(WRITERS)))
    return _started(spread.writeStream.format("parquet").option("path", canonical).partitionBy(EVENT_MONTH), checkpoint, available_now)


def _signup_events(events: DataFrame, enrollments: DataFrame) -> DataFrame:
    return (events.filter(F.col("stage").isin(list(C.SIGNUP_METRICS)) & F.col("event_ts").isNotNull())
            .select("event_id", "enrollment_id", "stage", "org_unit_id", F.to_date("event_ts").alias("day"))
            .join(enrollments.select("enrollment_id"), "enrollment_id", "left_semi"))


def streamed_signups(spark: SparkSession, canonical: str, enrollments: DataFrame, store_path: str) -> DataFrame:
    """The store's daily signup facts that the streamed events account for.

    The store may hold other facts, also of these metrics and with text that is no number; only
    units and days with a streamed event are returned.
    """
    counted = (_signup_events(read_canonical(spark, canonical), enrollments)
               .select(decode(F.col("stage"), C.SIGNUP_METRICS).alias("metric"), F.col("day").alias("period_start"), "org_unit_id")
               .distinct().withColumnRenamed("org_unit_id", "__unit"))
    stored = S.read_store(spark, store_path).filter((F.col("period_type") == C.DAY) & (F.col("category") == "default"))
    same_unit = F.col("org_unit_id").eqNullSafe(F.col("__unit"))
    keys = (stored["metric"] == counted["metric"]) & (stored["period_start"] == counted["period_start"]) & same_unit
    return (stored.join(counted, keys, "left_semi")
            .select("metric", "category", "period_type", "period_start", "org_unit_id",
                    F.col("value").try_cast("bigint").alias("value")))


def start_daily_signups(stream: DataFrame, enrollments: DataFrame, store_path: str, series: DataFrame, checkpoint: str,
                        run_ts: dt.datetime, available_now: bool = True) -> StreamingQuery:
    """Keep daily signup counts current in the store at ``store_path`` while events arrive.

    State holds one total per series, unit and day. Late events change the total of their own day.
    """
    totals = (_signup_events(new_events(stream), enrollments)
              .groupBy(decode(F.col("stage"), C.SIGNUP_METRICS).alias("metric"), F.col("day").alias("period_start"), "org_unit_id")
              .agg(F.count(F.lit(1)).alias("value")))

    def merge_totals(batch: DataFrame, batch_id: int) -> None:
        tally = batch.withColumn("category", F.lit(C.DEFAULT_CATEGORY)).withColumn("period_type", F.lit(C.DAY)).select(*FACT_COLS)
        S.merge(batch.sparkSession, store_path, tally, series, run_ts)

    return _started(totals.writeStream.outputMode("update").foreachBatch(merge_totals), checkpoint, available_now)
