"""Spark session helpers.

Jobs never pick storage on their own: shared scratch space comes from the
session's ``spark.checkpoint.dir``, which a cluster points at a shared file
system.  ``local_session`` only fills that setting in when it is unset, as
when running on a laptop or in tests.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit every job in this package: adaptive execution for runtime
# re-planning (coalescing, skew splits, broadcast of small sides), UTC clocks.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Files of a stored result go once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "paddock",
) -> SparkSession:
    """Start or reuse a local session with the package defaults."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not shared_dir(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for scratch output.

    ``spark.checkpoint.dir`` when the session names one; otherwise a folder
    inside the warehouse, which a cluster also keeps on shared storage.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and required:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        value = f"{warehouse.rstrip('/')}/_scratch"
    return value


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared folder for as long as the block runs."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def materialize(df, name: str):
    """Write a result once to a new folder under the shared folder and read it back.

    Used where a plan would otherwise compute the same expensive input twice
    (for example a table and an aggregate of it joined back): the input is
    computed and stored once, and both uses scan the stored copy.  This also
    cuts the lineage, so a lost executor costs a re-read, not a recompute.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stored(df):
    """Compute a narrow result once, keep it in the shared folder, go on from there.

    For results that several later steps read, and for loops whose plan would
    grow with every turn.  All executors can read the files, so a lost one
    costs a re-read.  Spark removes them when the returned DataFrame is no
    longer in use and ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
