"""Structured Streaming jobs over packet log files as they arrive.

Each job reads a folder of log files as a file stream with a declared
schema, keeps its progress (processed files, aggregation state) in a
checkpoint folder, and can be stopped and restarted at any time: the file
source hands each file to exactly one micro-batch, and every sink below
writes a micro-batch into its own partition with dynamic overwrite, so a
batch replayed after a failure replaces its earlier, partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.decode import decode_headers, decode_laps
from paddock.plans import incremental
from paddock.sources.packets import LOG_SCHEMA

# Rows whose receipt time is this far behind the newest row seen are still
# counted; older ones are dropped and their state released.
DEFAULT_LATENESS = "7 hours"


def read_log_stream(
    spark: SparkSession, source_dir: str, fmt: str = "json", max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(LOG_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def packet_stream_to_silver(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Decode and align log files continuously, appending to silver.

    Each micro-batch adds its packets to the packet stores and the silver
    rows that pair them with every packet stored before (see
    ``paddock.plans.incremental``), so a telemetry packet and its lap packet
    pair whatever batches they arrive in.  Returns the streaming query.
    """
    stream = read_log_stream(spark, source_dir, fmt, max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        incremental.add_batch(
            batch.sparkSession, batch, root, int(batch_id) + 1, f"epoch-{batch_id}", dedup=False
        )

    return _run(stream.writeStream.foreachBatch(add), checkpoint, available_now)


def stream_silver(spark: SparkSession, root: str) -> DataFrame:
    return incremental.stored_silver(spark, root)


def packet_counts_per_minute_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Count packets per type and minute of receipt as files arrive.

    A watermark on the receipt time keeps each minute's count open for
    ``lateness`` (at least six hours), so late rows still land in their own
    minute.  Every micro-batch writes the counts it changed; the latest
    written count of a minute is its current value.
    """
    stream = read_log_stream(spark, source_dir, fmt, max_files_per_trigger)
    headers = decode_headers(stream, keep_payload=False, keep=["received_at"])
    counts = (
        headers.withWatermark("received_at", lateness)
        .groupBy(F.window("received_at", "1 minute"), "packet_id")
        .agg(F.count(F.lit(1)).alias("packets"))
        .select(F.col("window.start").alias("minute"), "packet_id", "packets")
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, out_path, int(batch_id))

    return _run(counts.writeStream.outputMode("update").foreachBatch(save), checkpoint, available_now)


def latest_per_key(path: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    """Current rows of an update-mode sink: each key's row from its last batch."""
    written = spark.read.parquet(path)
    values = [c for c in written.columns if c not in keys + ["batch"]]
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def live_lap_board_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Each session's latest lap state, updated as lap packets arrive.

    The state per session is the lap packet with the largest overall frame
    id (ties: larger lap clock, then larger distance); a late packet older
    than the latest seen does not change it.  ``max`` over a struct is
    associative, so Spark keeps one row of state per session.
    """
    stream = read_log_stream(spark, source_dir, fmt, max_files_per_trigger)
    laps = decode_laps(
        stream,
        ["current_lap_num", "current_lap_time_in_ms", "lap_distance_meters", "car_position"],
        method="native",
    )
    board = laps.groupBy("session_uid").agg(
        F.max(
            F.struct(
                "overall_frame_id",
                "current_lap_time_in_ms",
                "lap_distance_meters",
                "current_lap_num",
                "car_position",
            )
        ).alias("s")
    ).select(
        "session_uid",
        F.col("s.current_lap_num").alias("current_lap_num"),
        F.col("s.current_lap_time_in_ms").alias("current_lap_time_in_ms"),
        F.col("s.lap_distance_meters").alias("lap_distance_meters"),
        F.col("s.car_position").alias("car_position"),
        F.col("s.overall_frame_id").alias("overall_frame_id"),
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, out_path, int(batch_id))

    return _run(board.writeStream.outputMode("update").foreachBatch(save), checkpoint, available_now)
