"""paddock: a Spark-native lakehouse for racing telemetry.

It decodes logs of base64 game packets into typed tables, aligns car
telemetry with lap state frame by frame (silver), derives per-lap features
and a lap-time label (gold), and answers session, lap and per-second
questions.  It also loads historical race tables from CSV, profiles and
checks them, and promotes them through bronze and silver layers.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so it composes with ``df.transform`` and is planned by
Catalyst.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
