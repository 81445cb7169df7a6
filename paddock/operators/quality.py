"""Data profiling and rule checks.

A profile unpivots a table into ``(column, value)`` pairs and aggregates
them twice: by pair (combined on the map side, so a frequent value costs
one partial row per task), then by column.  That is one shuffle for all
columns, instead of one distinct count per column.

Rule checks count violations per rule in single aggregation passes and
return one row per rule checked, zeros included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.scalars import MISSING_MARKER, clean_text
from paddock.operators.history import FOREIGN_KEYS, KEYS, missing_ids


def _unpivot_text(df: DataFrame) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in df.columns
        ]
    )
    return df.select(F.inline(pairs))


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, missing values (null or ``\\N``), distinct other
    values, and the smallest and largest of those compared as text."""
    pairs = _unpivot_text(df)
    missing = F.col("value").isNull() | (F.col("value") == F.lit(MISSING_MARKER))
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.when(~missing, F.col("value"))
    summary = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count(present).alias("distinct_values"),
        F.min(present).alias("min_value"),
        F.max(present).alias("max_value"),
    )
    return summary.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        "nulls",
        "distinct_values",
        "min_value",
        "max_value",
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile(df, name) for name, df in tables.items()])


def _rule_rows(table: str, counts: dict[tuple[str, str], Column], df: DataFrame) -> DataFrame:
    """Evaluate named violation counts in one pass and return them as rows."""
    aliases = {key: f"_v{i}" for i, key in enumerate(counts)}
    totals = df.agg(*[expr.alias(aliases[key]) for key, expr in counts.items()])
    stacked = F.array(
        *[
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.coalesce(F.col(alias), F.lit(0)).cast("bigint").alias("violations"),
            )
            for (column, rule), alias in aliases.items()
        ]
    )
    return totals.select(F.inline(stacked)).select(
        F.lit(table).alias("table_name"), "column_name", "rule", "violations"
    )


def _extra_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first per key, as a one-row count."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))


def _violations(counts: DataFrame, rules: dict[tuple[str, str, str], str]) -> DataFrame:
    """One row for each (table, column, rule): the sum of the column of counts it names."""
    totals = counts.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in rules.values()])
    stacked = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(name).alias("violations"),
            )
            for (table, column, rule), name in rules.items()
        ]
    )
    return totals.select(F.inline(stacked))


def _is_integer_column(name: str) -> bool:
    return name.endswith("Id") or name in ("lap", "milliseconds")


def historical_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of not-null, unique-key, integer and foreign-key rules.

    One row per (table, column, rule) checked; composite key columns are
    joined with ``+``; for the unique rule, violations are rows beyond the
    first per key.
    """
    parts = []
    for table, raw in tables.items():
        values = raw.select(*[clean_text(F.col(c)).alias(c) for c in raw.columns])
        counts = {(table, c, "not_null"): F.count_if(F.col(c).isNull()) for c in raw.columns}
        for c in filter(_is_integer_column, raw.columns):
            counts[(table, c, "integer")] = F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("bigint").isNull())
        counts[(table, "+".join(KEYS[table]), "unique")] = F.count(F.lit(1)) - 1
        # Counted per key first, so that one scan serves all three rules.
        per_key = values.groupBy(*KEYS[table]).agg(*[count.alias(f"_v{i}") for i, count in enumerate(counts.values())])
        parts.append(_violations(per_key, {rule: f"_v{i}" for i, rule in enumerate(counts)}))
    references = {
        (table, column, "foreign_key"): f"_refs{i}"
        for i, (table, column, master, _) in enumerate(FOREIGN_KEYS)
        if table in tables and master in tables
    }
    if references:
        parts.append(_violations(missing_ids(tables), references))
    return reduce(DataFrame.unionByName, parts)


def check_quality(df: DataFrame, rules: list[tuple], table_name: str = "table") -> DataFrame:
    """Count violations of declared rules in one pass per kind of rule.

    Rules are tuples:

    * ``("not_null", column)``: null values;
    * ``("range", column, low, high)``: non-null values outside [low, high]
      (either bound may be None; NaN is outside every range);
    * ``("unique", [columns])``: rows beyond the first per key;
    * ``("foreign_key", column, other_df, other_column)``: non-null values
      with no match in the other table.

    Returns one row per rule: table_name, column_name (key columns joined by
    ``+``), rule, violations; zeros are kept.
    """
    counts: dict[tuple[str, str], Column] = {}
    parts = []
    for rule in rules:
        kind = rule[0]
        if kind == "not_null":
            counts[(rule[1], "not_null")] = F.count_if(F.col(rule[1]).isNull())
        elif kind == "range":
            _, name, low, high = rule
            value = F.col(name).cast("double")
            ok = ~F.isnan(value)
            if low is not None:
                ok = ok & (value >= low)
            if high is not None:
                ok = ok & (value <= high)
            counts[(name, "range")] = F.count_if(value.isNotNull() & ~ok)
        elif kind == "unique":
            keys = list(rule[1])
            parts.append(
                _extra_rows(df.select(*keys), keys).select(
                    F.lit(table_name).alias("table_name"),
                    F.lit("+".join(keys)).alias("column_name"),
                    F.lit("unique").alias("rule"),
                    "violations",
                )
            )
        elif kind == "foreign_key":
            _, name, other, other_name = rule
            child = df.select(F.col(name).alias("k")).where(F.col("k").isNotNull())
            per_id = child.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
            orphans = per_id.join(other.select(F.col(other_name).alias("k")), "k", "left_anti")
            parts.append(
                orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
                    F.lit(table_name).alias("table_name"),
                    F.lit(name).alias("column_name"),
                    F.lit("foreign_key").alias("rule"),
                    "violations",
                )
            )
        else:
            raise ValueError(f"unknown rule {kind!r}")
    if counts:
        parts.insert(0, _rule_rows(table_name, counts, df))
    return reduce(DataFrame.unionByName, parts)


# Value ranges silver samples must respect: (column, low, high); None means
# unbounded on that side.
SILVER_RANGES = [
    ("speed", 0, 400),
    ("throttle", 0, 1),
    ("brake", 0, 1),
    ("gear", -1, 8),
    ("current_lap_num", 1, None),
]


def silver_quality_report(silver: DataFrame, frames: DataFrame | None = None) -> DataFrame:
    """Violations of not-null, range and unique-key rules on silver.

    ``frames`` holds the same rows with only their keys, if those are cheaper
    to get than by reading silver again.
    """
    counts: dict[tuple[str, str], Column] = {}
    for name in silver.columns:
        counts[(name, "not_null")] = F.count_if(F.col(name).isNull())
    for name, low, high in SILVER_RANGES:
        value = F.col(name)
        ok = F.lit(True)
        if low is not None:
            ok = ok & (value >= low)
        if high is not None:
            ok = ok & (value <= high)
        if name in ("throttle", "brake"):
            ok = ok & ~F.isnan(value)
        counts[(name, "range")] = F.count_if(value.isNotNull() & ~ok)
    distance = F.col("lap_distance_meters").cast("double")
    finite = ~F.isnan(distance) & (F.abs(distance) != F.lit(float("inf")))
    counts[("lap_distance_meters", "range")] = F.count_if(distance.isNotNull() & ~(finite & (distance >= 0)))
    rules = _rule_rows("silver", counts, silver).select("rule", "column_name", "violations")
    frames = silver if frames is None else frames
    unique = _extra_rows(frames, ["session_uid", "frame_id"]).select(
        F.lit("unique_key").alias("rule"), F.lit("session_uid+frame_id").alias("column_name"), "violations"
    )
    return rules.unionByName(unique)
