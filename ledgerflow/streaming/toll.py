"""Toll-plaza events from a message topic into typed tables.

Messages are ``"<ctime>,<vehicle_id>,<vehicle_type>,<plaza_id>"``. The same parse runs in
batch and streaming, so a stream and a batch over the same records give the same rows.
Valid records are appended to an events table, the others to a rejects table with the
reason.

Exactly-once without unbounded streaming state: a record is identified by its topic
partition and offset. Each micro-batch is de-duplicated on that key and anti-joined with
the rows already written before it is appended, and Spark's file commit makes each
append all-or-nothing. A replayed record, a re-run batch after a crash, or a restart
from the checkpoint therefore adds nothing, and nothing is lost because progress is
only committed after the batch is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.dates import parse_ctime
from ledgerflow.sources.tables import if_stored

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("vehicle_id", T.IntegerType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("plaza_id", T.ShortType()),
])

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
REJECT_COLUMNS = ["partition", "offset", "value", "reason"]
RECORD_KEY = ["partition", "offset"]
#: Partitions of a stored micro-batch for each of its input splits, as parsed records take more room than files.
PARTS_PER_SPLIT = 8
#: First and last id of the toll plazas.
PLAZAS = (4000, 4010)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed event columns plus ``reason`` (NULL for a valid record).

    The parse is staged in projections (split, then typed fields, then the verdict) so
    each field is computed once per record; folded into one expression, the time parse
    would be re-evaluated in every branch that tests it.
    """
    split = messages.select("partition", "offset", "value",
                            F.split(F.coalesce(F.col("value"), F.lit("")), ",", -1).alias("__f"))
    typed = split.select(
        "partition", "offset", "value", F.size("__f").alias("__n"),
        parse_ctime(F.get("__f", 0)).alias("__t"),
        F.trim(F.get("__f", 1)).try_cast("int").alias("__v"),
        F.get("__f", 2).alias("__type"),
        F.trim(F.get("__f", 3)).try_cast("smallint").alias("__p"))
    reason = (F.when(F.trim(F.coalesce(F.col("value"), F.lit(""))) == "", "empty")
              .when(F.col("__n") != 4, "field_count")
              .when(F.col("__t").isNull(), "bad_time")
              .when(F.col("__v").isNull(), "bad_vehicle_id")
              .when(~F.coalesce(F.col("__p").between(*PLAZAS), F.lit(False)), "bad_plaza_id"))
    judged = typed.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return judged.select(
        "partition", "offset", "value",
        F.when(valid, F.col("__t")).alias("event_time"),
        F.when(valid, F.col("__v")).alias("vehicle_id"),
        F.when(valid, F.col("__type")).alias("vehicle_type"),
        F.when(valid, F.col("__p")).alias("plaza_id"),
        "reason")


def one_per_record(parsed: DataFrame) -> DataFrame:
    """One row per record key; only records that did not parse keep their raw value."""
    value = F.when(F.col("reason").isNotNull(), F.col("value"))
    return parsed.withColumn("value", value).dropDuplicates(RECORD_KEY)


def split_parsed(once: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) of parsed records that have one row per record key."""
    events = once.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    rejects = once.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return events, rejects


def parse_batch(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch form of the ingest: (events, rejects)."""
    return split_parsed(one_per_record(parse_messages(messages)))


def _written_keys(spark: SparkSession, path: str) -> DataFrame | None:
    written = if_stored(lambda: spark.read.parquet(path))
    return None if written is None else written.select(*RECORD_KEY)


def _append_new(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append rows whose record key is not yet in the table at ``path``."""
    written = _written_keys(spark, path)
    if written is not None:
        rows = rows.join(written, RECORD_KEY, "left_anti")
    rows.write.mode("append").parquet(path)


def message_stream(spark: SparkSession, folder: str, file_filter: str | None = None) -> DataFrame:
    """Topic records landed as Parquet files in ``folder`` (optionally only files matching
    ``file_filter``), with the declared message schema. A Kafka source gives the same
    columns (``value`` cast to string)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(folder)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest") -> DataFrame:
    """The topic read with Spark's Kafka source (needs the Kafka connector on the
    classpath), in the same columns as the file source: value decoded as UTF-8 text and
    the broker timestamp without zone."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select("topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                      F.col("value").cast("string").alias("value"))


def start_toll_ingest(spark: SparkSession, folder: str, events_path: str, rejects_path: str,
                      checkpoint_path: str, file_filter: str | None = None,
                      available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming ingest of the message files in ``folder`` into the events and
    rejects tables, with progress kept at ``checkpoint_path``."""
    stream = message_stream(spark, folder, file_filter)
    parsed = parse_messages(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parts = PARTS_PER_SPLIT * max(batch.rdd.getNumPartitions(), 1)
        once = one_per_record(batch.repartition(parts, *RECORD_KEY)).persist()
        try:
            events, rejects = split_parsed(once)
            _append_new(spark, events, events_path)
            _append_new(spark, rejects, rejects_path)
        finally:
            once.unpersist()

    writer = parsed.writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def traffic_by_plaza_hour(events: DataFrame) -> DataFrame:
    """Passes and distinct vehicles per plaza, event hour and vehicle type; late records
    count in the hour of their event time."""
    return events.groupBy(
        "plaza_id", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour"),
        "vehicle_type").agg(F.count(F.lit(1)).alias("passes"),
                            F.count_distinct("vehicle_id").alias("vehicles"))
