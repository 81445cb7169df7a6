"""Historical race tables: typing, enrichment and season statistics.

The raw tables hold text as read from CSV: values may carry spaces, ``\\N``
marks a missing value and numbers are written as text.  ``typed`` turns a
raw table into typed columns once; every query below starts from it.
Dimension tables (circuits, drivers, constructors, statuses) are small
master tables, so Spark's size-checked broadcast join applies to them;
the transactional tables are joined and aggregated by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.clocks import clock_to_ms
from paddock.functions.scalars import MISSING_MARKER, clean_text, parse_double, parse_int, parse_long

# Typed columns of each historical table: (column, kind), in file order.
# Kinds: long/int/double numbers, or text (trimmed, missing marker as null).
SCHEMAS = {
    "circuits": [
        ("circuitId", "long"), ("circuitRef", "text"), ("name", "text"), ("location", "text"),
        ("country", "text"), ("lat", "double"), ("lng", "double"), ("alt", "long"), ("url", "text"),
    ],
    "drivers": [
        ("driverId", "long"), ("driverRef", "text"), ("number", "long"), ("code", "text"),
        ("forename", "text"), ("surname", "text"), ("dob", "text"), ("nationality", "text"),
        ("url", "text"),
    ],
    "constructors": [
        ("constructorId", "long"), ("constructorRef", "text"), ("name", "text"),
        ("nationality", "text"), ("url", "text"),
    ],
    "race_status": [("statusId", "long"), ("status", "text")],
    "races": [
        ("raceId", "long"), ("year", "int"), ("round", "int"), ("circuitId", "long"),
        ("name", "text"), ("date", "text"), ("time", "text"), ("url", "text"),
    ],
    "results": [
        ("resultId", "long"), ("raceId", "long"), ("driverId", "long"), ("constructorId", "long"),
        ("number", "long"), ("grid", "long"), ("position", "long"), ("positionText", "text"),
        ("positionOrder", "long"), ("points", "double"), ("laps", "long"), ("time", "text"),
        ("milliseconds", "long"), ("statusId", "long"),
    ],
    "lap_times": [
        ("raceId", "long"), ("driverId", "long"), ("lap", "int"), ("position", "int"),
        ("time", "text"), ("milliseconds", "int"),
    ],
    "pit_stops": [
        ("raceId", "long"), ("driverId", "long"), ("stop", "int"), ("lap", "int"),
        ("time", "text"), ("duration", "text"), ("milliseconds", "long"),
    ],
}

# Key of each table: the first column, or the composite key of the
# per-lap and per-stop tables.
KEYS = {
    "circuits": ["circuitId"],
    "drivers": ["driverId"],
    "constructors": ["constructorId"],
    "race_status": ["statusId"],
    "races": ["raceId"],
    "results": ["resultId"],
    "lap_times": ["raceId", "driverId", "lap"],
    "pit_stops": ["raceId", "driverId", "stop"],
}

# Foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS = [
    ("results", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("results", "statusId", "race_status", "statusId"),
    ("races", "circuitId", "circuits", "circuitId"),
]

_PARSERS = {"long": parse_long, "int": parse_int, "double": parse_double, "text": clean_text}


def typed(raw: DataFrame, table: str) -> DataFrame:
    """Typed view of a raw historical table: trimmed, ``\\N`` as null,
    numbers parsed (unparsable ones become null)."""
    return raw.select(*[_PARSERS[kind](F.col(name)).alias(name) for name, kind in SCHEMAS[table]])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows kept once."""
    return df.distinct()


def lap_times_dedup(lap_times: DataFrame) -> DataFrame:
    """One typed row per race, driver and lap; copies in the source appear once."""
    return typed(lap_times, "lap_times").dropDuplicates(KEYS["lap_times"])


def pit_stops_dedup(pit_stops: DataFrame) -> DataFrame:
    return typed(pit_stops, "pit_stops").dropDuplicates(KEYS["pit_stops"])


def _driver_name() -> F.Column:
    """Forename and surname; null for an unknown driver."""
    return F.concat(F.col("forename"), F.lit(" "), F.col("surname"))


def race_winners(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Winner of each race: its result with position order 1 (smallest id if several)."""
    res = typed(results, "results").where(F.col("positionOrder") == 1)
    first = res.groupBy("raceId").agg(
        F.min(F.struct("resultId", "driverId", "points")).alias("w")
    ).select("raceId", F.col("w.driverId").alias("driverId"), F.col("w.points").alias("points"))
    rac = typed(races, "races").select("raceId", "year")
    drv = typed(drivers, "drivers").select("driverId", "forename", "surname")
    return (
        first.join(rac, "raceId", "left")
        .join(drv, "driverId", "left")
        .select("raceId", "year", "driverId", _driver_name().alias("driver_name"), "points")
    )


def _season_results(results: DataFrame, races: DataFrame) -> DataFrame:
    res = typed(results, "results")
    rac = typed(races, "races").select("raceId", "year")
    return res.join(rac, "raceId", "inner")


def season_driver_points(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points, wins and starts per driver and season, dense-ranked by points."""
    per = _season_results(results, races).groupBy("year", "driverId").agg(
        F.sum("points").alias("points"),
        F.count_if(F.col("positionOrder") == 1).alias("wins"),
        F.count(F.lit(1)).alias("starts"),
    )
    season = Window.partitionBy("year").orderBy(F.col("points").desc())
    return per.withColumn("rank", F.dense_rank().over(season).cast("int"))


def season_constructor_points(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points per team and season, dense-ranked by points."""
    per = _season_results(results, races).groupBy("year", "constructorId").agg(
        F.sum("points").alias("points")
    )
    season = Window.partitionBy("year").orderBy(F.col("points").desc())
    return per.withColumn("rank", F.dense_rank().over(season).cast("int"))


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Fastest lap of each race; ties to the smaller lap, then driver."""
    laps = lap_times_dedup(lap_times).where(F.col("milliseconds").isNotNull())
    best = laps.groupBy("raceId").agg(
        F.min(F.struct("milliseconds", "lap", "driverId", "time")).alias("b")
    )
    return best.select(
        "raceId",
        F.col("b.driverId").alias("driverId"),
        F.col("b.lap").alias("lap"),
        F.col("b.milliseconds").alias("milliseconds"),
        F.col("b.time").alias("time"),
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total and longest stop time and first stop lap per race and driver."""
    stops = pit_stops_dedup(pit_stops)
    return stops.groupBy("raceId", "driverId").agg(
        F.count_distinct("stop").alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.min("lap").alias("first_lap"),
    )


def pit_stop_durations(pit_stops: DataFrame) -> DataFrame:
    """Durations in ms from either text form, checked against the ms column."""
    stops = typed(pit_stops, "pit_stops")
    duration_ms = clock_to_ms(F.col("duration"))
    return stops.select(
        "raceId",
        "driverId",
        "stop",
        duration_ms.alias("duration_ms"),
        "milliseconds",
        (duration_ms == F.col("milliseconds")).alias("agrees"),
    )


def driver_career_stats(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Career totals for every known driver; drivers without results get zeros."""
    res = typed(results, "results")
    per = res.groupBy("driverId").agg(
        F.count_distinct("raceId").alias("races"),
        F.count_if(F.col("positionOrder") == 1).alias("wins"),
        F.count_if(F.col("positionOrder").between(1, 3)).alias("podiums"),
        F.sum("points").alias("points"),
        F.count_if(F.col("position").isNotNull()).alias("finishes"),
    )
    drv = typed(drivers, "drivers").select("driverId")
    joined = drv.join(per, "driverId", "left")
    return joined.select(
        "driverId",
        F.coalesce("races", F.lit(0)).cast("bigint").alias("races"),
        F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
        F.coalesce("podiums", F.lit(0)).cast("bigint").alias("podiums"),
        F.coalesce("points", F.lit(0.0)).cast("double").alias("points"),
        F.coalesce("finishes", F.lit(0)).cast("bigint").alias("finishes"),
    )


def circuit_race_counts(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races held at each known circuit, with the first and last year."""
    per = typed(races, "races").groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("races"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    cir = typed(circuits, "circuits").select("circuitId", "name")
    joined = cir.join(per, "circuitId", "left")
    return joined.select(
        "circuitId",
        "name",
        F.coalesce("races", F.lit(0)).cast("bigint").alias("races"),
        "first_year",
        "last_year",
    )


def lap_position_changes(lap_times: DataFrame, results: DataFrame) -> DataFrame:
    """Positions gained between the grid and each driver's last lap."""
    laps = lap_times_dedup(lap_times)
    last = laps.groupBy("raceId", "driverId").agg(
        F.max(F.struct("lap", "position")).alias("l")
    )
    grid = typed(results, "results").groupBy("raceId", "driverId").agg(
        F.min_by("grid", "resultId").alias("grid")
    )
    joined = last.join(grid, ["raceId", "driverId"], "left")
    grid_int = F.col("grid").cast("int")
    return joined.select(
        "raceId",
        "driverId",
        grid_int.alias("grid"),
        F.col("l.lap").alias("last_lap"),
        F.col("l.position").alias("last_position"),
        F.when(grid_int.isNotNull() & (grid_int != 0), grid_int - F.col("l.position")).alias("gained"),
    )


def lap_time_consistency(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Spread of lap times per race and driver, without pit laps.

    The lap of a stop and the lap after it are left out; drivers need at
    least two remaining laps.
    """
    laps = lap_times_dedup(lap_times)
    stops = typed(pit_stops, "pit_stops").select("raceId", "driverId", "lap")
    pit_laps = stops.unionByName(stops.withColumn("lap", F.col("lap") + 1)).distinct()
    clean = laps.join(pit_laps, ["raceId", "driverId", "lap"], "left_anti")
    per = clean.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg(F.col("milliseconds").cast("double")).alias("mean_ms"),
        F.stddev_samp(F.col("milliseconds").cast("double")).alias("stddev_ms"),
        F.min("milliseconds").cast("bigint").alias("best_ms"),
    )
    return per.where(F.col("laps") >= 2)


def results_enriched(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    race_status: DataFrame,
) -> DataFrame:
    """Results with race, circuit, driver, team and status names."""
    res = typed(results, "results")
    rac = typed(races, "races").select("raceId", "year", F.col("name").alias("race_name"), "circuitId")
    cir = typed(circuits, "circuits").select("circuitId", F.col("name").alias("circuit_name"))
    drv = typed(drivers, "drivers").select("driverId", "forename", "surname")
    con = typed(constructors, "constructors").select(
        "constructorId", F.col("name").alias("constructor_name")
    )
    sta = typed(race_status, "race_status").select("statusId", "status")
    joined = (
        res.join(rac, "raceId", "inner")
        .join(cir, "circuitId", "left")
        .join(drv, "driverId", "left")
        .join(con, "constructorId", "left")
        .join(sta, "statusId", "left")
    )
    return joined.select(
        "resultId",
        "raceId",
        "year",
        "race_name",
        "circuit_name",
        _driver_name().alias("driver_name"),
        "constructor_name",
        "status",
        F.col("positionOrder").cast("int").alias("position_order"),
        "points",
    )


def standings_after_each_race(results: DataFrame, races: DataFrame) -> DataFrame:
    """Championship standings of drivers and teams as they stood after every race.

    Races of a year follow each other by round, date and id; those without
    results are left out.  Whoever misses a race keeps place and points.  A total
    holds from its own race until the competitor's next one and is repeated for
    the races between, so nothing is paired but a competitor and a year's races.
    """
    res = typed(results, "results").select("raceId", "driverId", "constructorId", "points", "positionOrder")
    joined = res.join(typed(races, "races").select("raceId", "year", "round", "date"), "raceId")
    competitors = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.col(column).alias("competitor_id"))
            for kind, column in (("driver", "driverId"), ("constructor", "constructorId"))
        ]
    )
    per_race = joined.select("*", F.inline(competitors)).groupBy("year", "raceId", "kind", "competitor_id").agg(
        F.sum("points").alias("points"), F.count_if(F.col("positionOrder") == 1).alias("wins")
    )
    in_order = Window.partitionBy("year").orderBy(F.asc_nulls_last("round"), F.asc_nulls_last("date"), "raceId")
    calendar = (
        joined.groupBy("year", "raceId")
        .agg(F.min("round").alias("round"), F.min("date").alias("date"))
        .select("year", "raceId", F.row_number().over(in_order).alias("place"), F.count("*").over(Window.partitionBy("year")).alias("races"))
    )
    season = Window.partitionBy("year", "kind", "competitor_id").orderBy("place")
    so_far = season.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = calendar.select(F.col("year").alias("_year"), F.col("raceId").alias("_race"), "place", "races")
    same_race = F.col("year").eqNullSafe(F.col("_year")) & (F.col("raceId") == F.col("_race"))
    totals = per_race.join(own, same_race).select(
        "year",
        "kind",
        "competitor_id",
        F.sum("points").over(so_far).alias("points"),
        F.sum("wins").over(so_far).alias("wins"),
        F.col("place").alias("first"),
        F.coalesce(F.lead("place").over(season) - 1, "races").cast("int").alias("last"),
    )
    totals = totals.withColumn("place", F.explode(F.sequence("first", "last")))
    later = calendar.select("raceId", F.col("year").alias("_year"), F.col("place").alias("_place"))
    ranked = Window.partitionBy("year", "raceId", "kind").orderBy(F.desc_nulls_last("points"))
    return totals.join(later, F.col("year").eqNullSafe(F.col("_year")) & (F.col("place") == F.col("_place"))).select(
        "raceId", "kind", "competitor_id", "year", "points", "wins", F.dense_rank().over(ranked).alias("standing")
    )


def missing_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids that rows refer to but that their master table lacks.

    Has a column ``_refs0``, ``_refs1``, ... for each of ``FOREIGN_KEYS``: the
    rows that refer to the id by it.  Every table is read once, and ids are
    counted where they are read, so a driver of every race is one row a task.
    """
    parts = []
    for name, raw in tables.items():
        ids = {(name, key, -1) for _, _, master, key in FOREIGN_KEYS if master == name}
        ids |= {(master, column, i) for i, (table, column, master, _) in enumerate(FOREIGN_KEYS) if table == name}
        entries = [
            F.struct(F.lit(master).alias("master"), F.col(column).alias("missing_id"), F.lit(i).alias("reference"))
            for master, column, i in sorted(ids)
            if master in tables
        ]
        if entries:
            parts.append(typed(raw, name).select(F.inline(F.array(*entries))).where("missing_id IS NOT NULL"))
    per_id = reduce(DataFrame.unionByName, parts).groupBy("master", "missing_id").agg(
        F.count_if(F.col("reference") == -1).alias("_known"),
        *[F.count_if(F.col("reference") == i).alias(f"_refs{i}") for i in range(len(FOREIGN_KEYS))],
    )
    return per_id.where("_known = 0").drop("_known")


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids with no row in their master table, with the rows that refer to them."""
    references = F.array(
        *[
            F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(f"_refs{i}").alias("rows"))
            for i, (table, column, _, _) in enumerate(FOREIGN_KEYS)
        ]
    )
    found = missing_ids(tables).select("missing_id", F.inline(references)).where("rows > 0")
    return found.select("table_name", "column_name", "missing_id", "rows")


def promote_results(bronze_results: DataFrame) -> DataFrame:
    """Silver results: typed, trimmed, ``\\N`` as null, exact repeats once."""
    return distinct_rows(typed(bronze_results, "results"))


# Reference SQL (DuckDB) over the raw tables registered as views under their
# own names.  Each typed view trims text, reads the missing marker as null
# and parses numbers, as ``typed`` does.
_SQL_TYPES = {"long": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}


def _typed_sql(table: str) -> str:
    columns = []
    for name, kind in SCHEMAS[table]:
        text = f"NULLIF(TRIM(CAST({name} AS VARCHAR)), '{MISSING_MARKER}')"
        value = text if kind == "text" else f"TRY_CAST({text} AS {_SQL_TYPES[kind]})"
        columns.append(f"{value} AS {name}")
    return f"SELECT {', '.join(columns)} FROM {table}"


TYPED_SQL = {table: _typed_sql(table) for table in SCHEMAS}

RACE_WINNERS_SQL = f"""
WITH res AS ({TYPED_SQL['results']}), rac AS ({TYPED_SQL['races']}), drv AS ({TYPED_SQL['drivers']}),
w AS (
  SELECT raceId, arg_min(driverId, resultId) AS driverId, arg_min(points, resultId) AS points
  FROM res WHERE positionOrder = 1 GROUP BY raceId
)
SELECT w.raceId, rac.year, w.driverId, drv.forename || ' ' || drv.surname AS driver_name, w.points
FROM w LEFT JOIN rac ON rac.raceId = w.raceId LEFT JOIN drv ON drv.driverId = w.driverId
"""

SEASON_DRIVER_POINTS_SQL = f"""
WITH res AS ({TYPED_SQL['results']}), rac AS ({TYPED_SQL['races']}),
per AS (
  SELECT rac.year, res.driverId, SUM(res.points) AS points,
         COUNT(*) FILTER (WHERE res.positionOrder = 1) AS wins, COUNT(*) AS starts
  FROM res JOIN rac ON rac.raceId = res.raceId GROUP BY rac.year, res.driverId
)
SELECT year, driverId, points, wins, starts,
       CAST(DENSE_RANK() OVER (PARTITION BY year ORDER BY points DESC NULLS LAST) AS INTEGER) AS rank
FROM per
"""

SEASON_CONSTRUCTOR_POINTS_SQL = f"""
WITH res AS ({TYPED_SQL['results']}), rac AS ({TYPED_SQL['races']}),
per AS (
  SELECT rac.year, res.constructorId, SUM(res.points) AS points
  FROM res JOIN rac ON rac.raceId = res.raceId GROUP BY rac.year, res.constructorId
)
SELECT year, constructorId, points,
       CAST(DENSE_RANK() OVER (PARTITION BY year ORDER BY points DESC NULLS LAST) AS INTEGER) AS rank
FROM per
"""

STANDINGS_AFTER_EACH_RACE_SQL = f"""
WITH res AS ({TYPED_SQL['results']}), rac AS ({TYPED_SQL['races']}),
joined AS (SELECT res.*, rac.year, rac.round, rac.date FROM res JOIN rac ON rac.raceId = res.raceId),
calendar AS (
  SELECT year, raceId, ROW_NUMBER() OVER (
    PARTITION BY year ORDER BY MIN(round) NULLS LAST, MIN(date) NULLS LAST, raceId) AS place
  FROM joined GROUP BY year, raceId
),
entries AS (
  SELECT year, raceId, 'driver' AS kind, driverId AS competitor_id, points, positionOrder FROM joined
  UNION ALL
  SELECT year, raceId, 'constructor', constructorId, points, positionOrder FROM joined
),
totals AS (
  SELECT shown.raceId, e.kind, e.competitor_id, shown.year, SUM(e.points) AS points,
         COUNT(*) FILTER (WHERE e.positionOrder = 1) AS wins
  FROM entries e
  JOIN calendar own ON own.raceId = e.raceId AND own.year IS NOT DISTINCT FROM e.year
  JOIN calendar shown ON shown.year IS NOT DISTINCT FROM own.year AND shown.place >= own.place
  GROUP BY ALL
)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY year, raceId, kind ORDER BY points DESC NULLS LAST) AS INTEGER) AS standing
FROM totals
"""

LAP_TIMES_DEDUP_SQL = f"""
SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds FROM ({TYPED_SQL['lap_times']})
"""

FASTEST_LAP_PER_RACE_SQL = f"""
WITH lt AS ({LAP_TIMES_DEDUP_SQL}),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY raceId ORDER BY milliseconds, lap, driverId, time) AS rn
  FROM lt WHERE milliseconds IS NOT NULL
)
SELECT raceId, driverId, lap, milliseconds, time FROM ranked WHERE rn = 1
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH ps AS (SELECT DISTINCT * FROM ({TYPED_SQL['pit_stops']}))
SELECT raceId, driverId, COUNT(DISTINCT stop) AS stops, SUM(milliseconds) AS total_ms,
       MAX(milliseconds) AS longest_ms, MIN(lap) AS first_lap
FROM ps GROUP BY raceId, driverId
"""

PIT_STOP_DURATIONS_SQL = f"""
WITH ps AS ({TYPED_SQL['pit_stops']}),
parsed AS (
  SELECT *, CASE
    WHEN strpos(duration, ':') > 0 THEN
      TRY_CAST(split_part(duration, ':', 1) AS BIGINT) * 60000
      + CAST(ROUND(TRY_CAST(split_part(duration, ':', 2) AS DECIMAL(20, 6)) * 1000) AS BIGINT)
    ELSE CAST(ROUND(TRY_CAST(duration AS DECIMAL(20, 6)) * 1000) AS BIGINT)
  END AS duration_ms
  FROM ps
)
SELECT raceId, driverId, stop, duration_ms, milliseconds, duration_ms = milliseconds AS agrees FROM parsed
"""

DRIVER_CAREER_STATS_SQL = f"""
WITH res AS ({TYPED_SQL['results']}), drv AS ({TYPED_SQL['drivers']}),
per AS (
  SELECT driverId, COUNT(DISTINCT raceId) AS races,
         COUNT(*) FILTER (WHERE positionOrder = 1) AS wins,
         COUNT(*) FILTER (WHERE positionOrder BETWEEN 1 AND 3) AS podiums,
         SUM(points) AS points, COUNT(position) AS finishes
  FROM res GROUP BY driverId
)
SELECT drv.driverId, COALESCE(per.races, 0) AS races, COALESCE(per.wins, 0) AS wins,
       COALESCE(per.podiums, 0) AS podiums, COALESCE(per.points, 0.0) AS points,
       COALESCE(per.finishes, 0) AS finishes
FROM drv LEFT JOIN per ON per.driverId = drv.driverId
"""

CIRCUIT_RACE_COUNTS_SQL = f"""
WITH rac AS ({TYPED_SQL['races']}), cir AS ({TYPED_SQL['circuits']}),
per AS (SELECT circuitId, COUNT(*) AS races, MIN(year) AS first_year, MAX(year) AS last_year FROM rac GROUP BY circuitId)
SELECT cir.circuitId, cir.name, COALESCE(per.races, 0) AS races, per.first_year, per.last_year
FROM cir LEFT JOIN per ON per.circuitId = cir.circuitId
"""

LAP_POSITION_CHANGES_SQL = f"""
WITH lt AS ({LAP_TIMES_DEDUP_SQL}), res AS ({TYPED_SQL['results']}),
last AS (
  SELECT raceId, driverId, MAX(lap) AS last_lap FROM lt GROUP BY raceId, driverId
),
pos AS (
  SELECT last.raceId, last.driverId, last.last_lap, MAX(lt.position) AS last_position
  FROM last LEFT JOIN lt ON lt.raceId = last.raceId AND lt.driverId = last.driverId AND lt.lap = last.last_lap
  GROUP BY last.raceId, last.driverId, last.last_lap
),
grid AS (SELECT raceId, driverId, arg_min(grid, resultId) AS grid FROM res GROUP BY raceId, driverId)
SELECT pos.raceId, pos.driverId, CAST(grid.grid AS INTEGER) AS grid, pos.last_lap, pos.last_position,
       CASE WHEN grid.grid IS NOT NULL AND grid.grid <> 0 THEN CAST(grid.grid AS INTEGER) - pos.last_position END AS gained
FROM pos LEFT JOIN grid ON grid.raceId = pos.raceId AND grid.driverId = pos.driverId
"""

LAP_TIME_CONSISTENCY_SQL = f"""
WITH lt AS ({LAP_TIMES_DEDUP_SQL}), ps AS ({TYPED_SQL['pit_stops']}),
pit AS (SELECT raceId, driverId, lap FROM ps UNION SELECT raceId, driverId, lap + 1 FROM ps),
clean AS (
  SELECT * FROM lt WHERE NOT EXISTS (
    SELECT 1 FROM pit WHERE pit.raceId = lt.raceId AND pit.driverId = lt.driverId AND pit.lap = lt.lap
  )
)
SELECT raceId, driverId, COUNT(*) AS laps, AVG(milliseconds) AS mean_ms,
       STDDEV_SAMP(milliseconds) AS stddev_ms, CAST(MIN(milliseconds) AS BIGINT) AS best_ms
FROM clean GROUP BY raceId, driverId HAVING COUNT(*) >= 2
"""

RESULTS_ENRICHED_SQL = f"""
WITH res AS ({TYPED_SQL['results']}), rac AS ({TYPED_SQL['races']}), cir AS ({TYPED_SQL['circuits']}),
drv AS ({TYPED_SQL['drivers']}), con AS ({TYPED_SQL['constructors']}), sta AS ({TYPED_SQL['race_status']})
SELECT res.resultId, res.raceId, rac.year, rac.name AS race_name, cir.name AS circuit_name,
       drv.forename || ' ' || drv.surname AS driver_name, con.name AS constructor_name, sta.status,
       CAST(res.positionOrder AS INTEGER) AS position_order, res.points
FROM res JOIN rac ON rac.raceId = res.raceId
LEFT JOIN cir ON cir.circuitId = rac.circuitId
LEFT JOIN drv ON drv.driverId = res.driverId
LEFT JOIN con ON con.constructorId = res.constructorId
LEFT JOIN sta ON sta.statusId = res.statusId
"""


def _orphan_sql(table: str, column: str, master: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, c.{column} AS missing_id, COUNT(*) AS rows "
        f"FROM ({TYPED_SQL[table]}) c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM ({TYPED_SQL[master]}) m WHERE m.{key} = c.{column}) GROUP BY c.{column}"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*fk) for fk in FOREIGN_KEYS)
