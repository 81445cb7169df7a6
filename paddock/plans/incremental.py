"""Incremental silver: pair newly arrived packets with everything stored.

New telemetry and lap packets of a batch are decoded once and kept in two
packet stores; the silver rows a batch adds are exactly the pairs that
involve at least one of its packets::

    new silver = align(new telemetry, earlier laps + new laps)
               + align(earlier telemetry, new laps)

so the union over all batches is the silver of the whole log, whatever the
order or batching of the rows and however far apart a telemetry packet and
its lap packet arrive.  Every table is partitioned by batch number and each
batch's partition is written with dynamic overwrite: replaying a batch
after a failure rewrites the same rows instead of adding them twice.

With ``dedup=True`` a packet is identified by the hash of its bytes and
packets already stored are skipped, so re-delivered packets and re-merged
batches count once.

The packet stores are also partitioned by a hash bucket of the session id.
A batch reads earlier packets only from the buckets of its own sessions, so
its cost follows the sessions it touches rather than the whole history.

Small batches would leave ever more small files, so when enough of them have come
they are written together as one larger batch, and enough of those as a larger one
still.  A row is rewritten a few times in all, and what a merge or a query has to
open stays bounded.

Gold follows silver without rewriting rows.  A batch stores the features of the
rows it added, and the largest lap time it saw of each lap.  The label of a lap is
the largest of those over all batches, joined to its rows when gold is read, so a
later batch corrects every earlier row of a lap that grew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.align import FRAME_KEYS, align_frames, silver_frames
from paddock.operators.decode import PACKET_HASH, decode_laps, decode_telemetry
from paddock.operators.features import (
    GOLD_COLUMNS,
    LAP_KEYS,
    feature_columns,
    lap_time_labels,
    with_lap_time_label,
)
from paddock.operators.layouts import SILVER_LAP_FIELDS
from paddock.plans.tables import packet_log
from paddock.session import join_path, stored, temporary_folder

BATCH = "batch"
BATCH_NOTES = "batch bigint, key string, finished boolean, undone boolean, replaced boolean, level int"
BATCH_KEY = "batch_key"
SESSION_BUCKET = "session_bucket"
SESSION_BUCKETS = 64
# So many batches of a level are written together as one of the next.
BATCHES_TOGETHER = 16
STAMPS = {BATCH_KEY: T.StringType(), SESSION_BUCKET: T.IntegerType(), BATCH: T.LongType()}


def _session_bucket():
    return F.pmod(F.xxhash64(F.col("session_uid")), F.lit(SESSION_BUCKETS)).cast("int")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def store_paths(root: str) -> dict[str, str]:
    return {
        "telemetry": join_path(root, "telemetry_packets"),
        "laps": join_path(root, "lap_packets"),
        "silver": join_path(root, "silver"),
        "gold": join_path(root, "gold_rows"),
        "labels": join_path(root, "lap_labels"),
        "batches": join_path(root, "batches"),
    }


def _stored(spark: SparkSession, path: str, like: T.StructType, batches: list[int] | None = None) -> DataFrame:
    """A store's rows, of all batches or of the given ones, whose folders alone are opened.

    The columns are declared, since a store holds no file while every batch so
    far had nothing for it.
    """
    schema = T.StructType(
        [f for f in like if f.name not in STAMPS] + [T.StructField(n, t) for n, t in STAMPS.items()]
    )
    folders = [path] if batches is None else [join_path(path, f"{BATCH}={n}") for n in batches]
    found = [folder for folder in folders if _path_exists(spark, folder)]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found)


def _write_batch(df: DataFrame, path: str, by_session: bool = True) -> None:
    partitions = [BATCH, SESSION_BUCKET] if by_session else [BATCH]
    (
        # Few files for each folder, but several for a session with very many rows.
        df.hint("rebalance", *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def batch_key(spark: SparkSession, paths: list[str]) -> str:
    """A name for a batch of input files as they are now.

    Size and time of change are part of it: a file that has grown makes a new
    batch, whose packets pair with all that is stored.
    """
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    versions = []
    for path in sorted(paths):
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        status = hpath.getFileSystem(configuration).getFileStatus(hpath)
        versions.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(versions).encode()).hexdigest()[:32]


def _note_batches(spark: SparkSession, root: str, *notes: dict) -> None:
    """Add notes on batches in one file, so that readers see all of them or none."""
    spark.createDataFrame(list(notes), BATCH_NOTES).coalesce(1).write.mode("append").parquet(store_paths(root)["batches"])


def batch_notes(spark: SparkSession, root: str) -> DataFrame:
    """One row per batch number, with all that was noted on it.

    ``finished``: merged to the end; ``undone``: taken back out; ``replaced``: written
    together with others as a batch of a higher ``level``.
    """
    path = store_paths(root)["batches"]
    notes = spark.read.schema(BATCH_NOTES).parquet(path) if _path_exists(spark, path) else spark.createDataFrame([], BATCH_NOTES)
    marks = [F.coalesce(F.max(name), F.lit(False)).alias(name) for name in ("finished", "undone", "replaced")]
    return notes.groupBy("batch").agg(F.max("key").alias("key"), *marks, F.coalesce(F.max("level"), F.lit(0)).alias("level"))


def live_batches(spark: SparkSession, root: str) -> dict[int, int] | None:
    """Number and level of every batch whose rows count; None if none was ever noted.

    Merges that stopped half way are not among them.
    """
    notes = batch_notes(spark, root).collect()
    return _live(notes) if notes else None


def _live(notes: list) -> dict[int, int]:
    return {r["batch"]: r["level"] for r in notes if r["finished"] and not (r["undone"] or r["replaced"])}


def add_batch(
    spark: SparkSession,
    log: DataFrame,
    root: str,
    batch: int,
    key: str,
    dedup: bool = False,
    column: str = "string",
    on_error: str = "drop",
    pair_with: list[int] | None = None,
) -> None:
    """Decode one batch of log rows and add its packets and silver rows.

    They pair with the packets of the batches in ``pair_with``, by default of all
    with a lower number.
    """
    paths = store_paths(root)
    bucket = _session_bucket()
    # Decoded once; the steps below read what is stored here.
    new_tel = stored(
        decode_telemetry(log, column=column, on_error=on_error, with_hash=dedup).withColumn(SESSION_BUCKET, bucket)
    )
    new_laps = stored(
        decode_laps(
            log, list(SILVER_LAP_FIELDS), column=column, on_error=on_error, with_hash=dedup
        ).withColumn(SESSION_BUCKET, bucket)
    )
    # The buckets this batch touches: at most SESSION_BUCKETS small values.
    touched = [
        r[SESSION_BUCKET]
        for r in new_tel.select(SESSION_BUCKET).unionByName(new_laps.select(SESSION_BUCKET)).distinct().collect()
    ]
    earlier = (F.col(BATCH) < batch) & F.col(SESSION_BUCKET).isin(touched)
    tel_schema, lap_schema = new_tel.schema, new_laps.schema
    old_tel = _stored(spark, paths["telemetry"], tel_schema, pair_with).where(earlier)
    old_laps = _stored(spark, paths["laps"], lap_schema, pair_with).where(earlier)
    # Joined by "merge": few columns of a well packed store look small enough to be
    # broadcast, but they grow with the history.
    if dedup:
        new_tel = new_tel.dropDuplicates([PACKET_HASH]).join(
            old_tel.select(PACKET_HASH).hint("merge"), PACKET_HASH, "left_anti"
        )
        new_laps = new_laps.dropDuplicates([PACKET_HASH]).join(
            old_laps.select(PACKET_HASH).hint("merge"), PACKET_HASH, "left_anti"
        )
    tel_cols = [c for c in new_tel.columns if c not in (PACKET_HASH, SESSION_BUCKET)]
    lap_cols = FRAME_KEYS + list(SILVER_LAP_FIELDS)
    stamp = [F.lit(key).alias(BATCH_KEY), F.lit(batch).cast("bigint").alias(BATCH)]
    # Store the new packets first, so silver's inputs are read back from
    # storage rather than decoded from the raw batch again.
    _write_batch(new_tel.select("*", *stamp), paths["telemetry"])
    _write_batch(new_laps.select("*", *stamp), paths["laps"])
    stored_tel = _stored(spark, paths["telemetry"], tel_schema, [batch]).where(F.col(SESSION_BUCKET).isin(touched))
    stored_laps = _stored(spark, paths["laps"], lap_schema, [batch]).where(F.col(SESSION_BUCKET).isin(touched))
    all_laps = old_laps.select(*lap_cols).unionByName(stored_laps.select(*lap_cols))
    added = align_frames(stored_tel.select(*tel_cols), all_laps.hint("merge")).unionByName(
        align_frames(old_tel.select(*tel_cols), stored_laps.select(*lap_cols).hint("merge"))
    )
    _write_batch(added.select("*", *stamp), paths["silver"], by_session=False)


def add_gold(spark: SparkSession, root: str, batch: int, key: str) -> None:
    """Store the features and the largest lap times of the silver rows of one batch."""
    paths = store_paths(root)
    rows = _stored(spark, paths["silver"], _silver_schema(spark), [batch])
    stamp = [F.lit(key).alias(BATCH_KEY), F.lit(batch).cast("bigint").alias(BATCH)]
    _write_batch(rows.select(*feature_columns(), *stamp), paths["gold"], by_session=False)
    _write_batch(lap_time_labels(rows).select("*", *stamp), paths["labels"], by_session=False)


def _silver_schema(spark: SparkSession) -> T.StructType:
    return silver_frames(spark.createDataFrame([], "string string")).schema


def stored_silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver rows of every batch that counts."""
    schema = _silver_schema(spark)
    live = live_batches(spark, root)
    return _stored(spark, store_paths(root)["silver"], schema, None if live is None else list(live)).select(*schema.names)


def stored_gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold table of silver as it now stands, from what the merges stored."""
    empty = spark.createDataFrame([], _silver_schema(spark))
    live, paths = list(live_batches(spark, root) or []), store_paths(root)
    rows = _stored(spark, paths["gold"], empty.select(*feature_columns()).schema, live)
    labels = _stored(spark, paths["labels"], lap_time_labels(empty).schema, live)
    highest = labels.groupBy(*LAP_KEYS).agg(F.max("time_to_predict").alias("time_to_predict"))
    return with_lap_time_label(rows, highest).select(*GOLD_COLUMNS)


def merge_batch(spark: SparkSession, log: DataFrame, root: str, key: str, column: str = "string") -> int | None:
    """Merge log rows into silver and gold unless a batch of this key was merged before.

    A packet counts once however often it was received.  Batches are numbered in a
    table of their own, before anything else is written, and count only once all is
    stored: readers see silver and gold both before or both after a merge.  A merge
    that was interrupted leaves rows that nothing reads, and starts over under a new
    number when it is repeated.  Returns the number of a batch that was merged.
    """
    # One row a batch, small beside the batches themselves.
    notes = batch_notes(spark, root).collect()
    if any(r["finished"] and not r["undone"] and r["key"] == key for r in notes):
        return None
    batch = max((r["batch"] for r in notes), default=0) + 1
    live = list(_live(notes))
    _note_batches(spark, root, {"batch": batch, "key": key, "finished": False})
    add_batch(spark, log, root, batch, key, dedup=True, column=column, pair_with=live)
    add_gold(spark, root, batch, key)
    _note_batches(spark, root, {"batch": batch, "key": key, "finished": True})
    compact_batches(spark, root)
    return batch


def compact_batches(spark: SparkSession, root: str, together: int = BATCHES_TOGETHER) -> None:
    """Write batches together where ``together`` of a level have come, changing no row.

    The latest batch is left alone, so that it can still be undone.  Readers go on with
    the old files, which stay until the owner of the lake removes them: no later merge
    or query opens them.  A compaction that breaks off changes nothing.
    """
    notes = batch_notes(spark, root).collect()
    live, batch = _live(notes), max((r["batch"] for r in notes), default=0)
    latest = max((n for n, level in live.items() if level == 0), default=None)
    level = -1
    while (level := level + 1) <= max(live.values(), default=-1):
        small = sorted(n for n, of in live.items() if of == level and n != latest)
        if len(small) < together:
            continue
        batch += 1
        _note_batches(spark, root, {"batch": batch, "finished": False})
        for name, path in store_paths(root).items():
            folders = [join_path(path, f"{BATCH}={n}") for n in small]
            found = [folder for folder in folders if _path_exists(spark, folder)]
            if name != "batches" and found:
                rows = spark.read.option("basePath", path).parquet(*found)
                _write_batch(rows.withColumn(BATCH, F.lit(batch).cast("bigint")), path, name in ("telemetry", "laps"))
        _note_batches(
            spark, root, {"batch": batch, "finished": True, "level": level + 1}, *[{"batch": n, "replaced": True} for n in small]
        )
        live = {batch: level + 1} | {n: of for n, of in live.items() if n not in small}


def merge_new_logs(
    spark: SparkSession,
    log: DataFrame,
    root: str,
    source_files: list[str],
    column: str = "string",
) -> DataFrame:
    """Merge one batch of newly arrived log files, idempotently; returns all of silver.

    Merging the same files again changes nothing.
    """
    merge_batch(spark, log, root, batch_key(spark, source_files), column)
    return stored_silver(spark, root)


def undo_last_batch(spark: SparkSession, root: str) -> int | None:
    """Take the latest batch back out of silver and gold; returns its number.

    One note is written and no row is touched.  Packets of the batch no longer count
    as received, so it can be merged again.  Nothing happens without a batch, or if the
    latest was already written together with others, which can befall all but one.
    """
    last = batch_notes(spark, root).where("finished and not undone and level = 0").orderBy(F.desc("batch")).first()
    if last is None or last["replaced"]:
        return None
    _note_batches(spark, root, {"batch": last["batch"], "undone": True})
    return last["batch"]


def by_month_received(log: DataFrame) -> list[tuple[str, DataFrame]]:
    """The log cut into one batch for each calendar month (UTC) of receipt, in order."""
    month = F.date_format(F.to_utc_timestamp("received_at", F.current_timezone()), "yyyy-MM")
    months = [r["month"] for r in log.select(month.alias("month")).distinct().orderBy("month").collect()]
    return [(name, log.where(month == name)) for name in months]


def merge_replay_report(spark: SparkSession, log: DataFrame, root: str, rounds: int = 2) -> DataFrame:
    """Merge the log month by month, and then all of it again, counting what each merge adds.

    One row for each round and month: rows of the log in the batch, silver rows that
    its merge added, and silver rows after it.  The second time every packet is known,
    so nothing may be added.  ``root`` is the folder of a lake without batches.
    """
    rows, before = [], 0
    batches = [(month, batch, batch.count()) for month, batch in by_month_received(log)]
    for number in range(1, rounds + 1):
        for month, batch, size in batches:
            # A key of its own, so that the packets are compared and not just the key.
            merge_batch(spark, batch, root, f"{month} round {number}")
            after = stored_silver(spark, root).count()
            rows.append((number, month, size, after - before, after))
            before = after
    return spark.createDataFrame(rows, "round int, batch string, log_rows bigint, rows_added bigint, silver_rows bigint")


def silver_merge_replay_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What merging the log of a lake folder month by month adds, the first and the second time."""
    with temporary_folder(spark, "merge-replay") as root:
        return merge_replay_report(spark, packet_log(spark, lake_dir), root)


def lake_undo_last_batch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge the log of a lake folder month by month and take the last month out again.

    One row for each of silver and gold: its rows before and after the undoing.
    """
    with temporary_folder(spark, "merge-undo") as root:
        for month, batch in by_month_received(packet_log(spark, lake_dir)):
            merge_batch(spark, batch, root, month)
        tables = {"silver": stored_silver, "gold": stored_gold}
        before = {name: read(spark, root).count() for name, read in tables.items()}
        undo_last_batch(spark, root)
        rows = [(name, before[name], read(spark, root).count()) for name, read in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")
