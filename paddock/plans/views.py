"""Every step from the raw log to a session's timeline as a view for SQL users.

Decoded packets and silver are stored once for all views, so no query decodes the
log again.  Whoever publishes the views releases them; that removes what was stored.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import align, decode, features
from paddock.operators.layouts import SILVER_LAP_FIELDS
from paddock.plans.tables import packet_log
from paddock.session import join_path, temporary_folder
from paddock.sources.lake import register_views


class StepViews:
    """Views ``packet_log``, ``packet_headers``, ``telemetry_decode``, ``lap_decode``,
    ``silver_frames``, ``lap_progress`` and ``session_timeline`` of one log.

    Malformed packets are left out of all but the first.  The timeline is that of the
    session with the most silver rows.  Also a context manager, which releases them.
    """

    def __init__(self, spark: SparkSession, log: DataFrame):
        self.spark = spark
        self._held = ExitStack()
        try:
            folder = self._held.enter_context(temporary_folder(spark, "step-views"))

            def kept(df: DataFrame, name: str) -> DataFrame:
                df.write.parquet(join_path(folder, name))
                return spark.read.parquet(join_path(folder, name))

            telemetry = kept(decode.decode_telemetry(log), "telemetry")
            laps = kept(decode.decode_laps(log), "laps")
            silver = kept(align.align_frames(telemetry, laps.select(*align.FRAME_KEYS, *SILVER_LAP_FIELDS)), "silver")
            self.steps = {
                "packet_log": log,
                "packet_headers": decode.decode_headers(log),
                "telemetry_decode": telemetry,
                "lap_decode": laps,
                "silver_frames": silver,
                "lap_progress": features.lap_progress(silver),
                "session_timeline": features.session_timeline(silver),
            }
            register_views(spark, **self.steps)
        except BaseException:
            self._held.close()
            raise

    def report(self) -> DataFrame:
        """Rows and distinct sessions of each view; a view without sessions has null."""

        def counts(name: str) -> DataFrame:
            view = self.spark.table(name)
            sessions = F.count_distinct("session_uid") if "session_uid" in view.columns else F.lit(None)
            return view.agg(F.count(F.lit(1)).alias("row_count"), sessions.cast("bigint").alias("sessions")).select(
                F.lit(name).alias("view_name"), "row_count", "sessions"
            )

        return reduce(DataFrame.unionByName, map(counts, self.steps))

    def release(self) -> None:
        """Remove the views and everything stored for them; a second time does nothing."""
        for name in self.steps:
            self.spark.catalog.dropTempView(name)
        self.steps = {}
        self._held.close()

    def __enter__(self) -> StepViews:
        return self

    def __exit__(self, *_) -> None:
        self.release()


# The views that ``lake_step_views`` published last.
_published: list[StepViews] = []


def lake_step_views(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Publish the steps of a lake folder's packet log as views and count their rows.

    The views answer SQL until ``release_step_views`` is called, or until this
    function publishes others in their place.
    """
    release_step_views()
    _published.append(StepViews(spark, packet_log(spark, lake_dir)))
    # Seven rows, counted now: the report outlives the views.
    return spark.createDataFrame(_published[-1].report().collect(), "view_name string, row_count bigint, sessions bigint")


def release_step_views() -> None:
    """Remove the published views and everything stored for them."""
    while _published:
        _published.pop().release()
