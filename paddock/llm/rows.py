"""Columns computed from a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_from_text(
    df: DataFrame,
    text: str,
    fields: str,
    make: Callable[[], Callable[[str | None], tuple]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add one column for each of ``fields`` (a DDL string), computed row by row.

    ``make`` runs once a task and returns the function that turns a text into
    the values.  ``keep`` names the other columns to keep, all by default; kept
    columns named as a new one are replaced.  No row moves between tasks.
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    schema = StructType([*df.select(*kept).schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            values = [compute(t.as_py()) for t in batch.column(0)]
            columns = list(zip(*values)) if values else [[]] * len(added)
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *arrays], names)

    from pyspark.sql.pandas.types import to_arrow_type

    names = schema.names
    types = [to_arrow_type(f.dataType) for f in added.fields]
    return df.select(F.col(text).alias(free_name(df, "_text")), *kept).mapInArrow(run, schema)


def filter_by_text(df: DataFrame, text: str, make: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """Keep the rows whose text passes a test, with all their columns as they are.

    ``make`` runs once a task and returns the test.  No row moves between tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make()
        for batch in batches:
            yield batch.filter(pa.array([passes(t.as_py()) for t in batch.column(position)], pa.bool_()))

    position = df.columns.index(text)
    return df.mapInArrow(run, df.schema)


def document_key(df: DataFrame, key: str, text: str) -> Column:
    """Never null and, but for repeated rows, different for every row."""
    parts = [F.coalesce(df[c].cast("string"), F.lit("\0")) for c in (key, text)]
    return F.md5(F.concat_ws("\1", *parts).cast("binary"))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, picked by a hash of the key: the same ones each time.

    The rows are counted first, so that only about twice as many as are wanted
    get past the filter on the hash and meet in the task that puts them in order.
    """
    order = F.xxhash64(F.col(key).cast("string"))
    share = min(1.0, (2 * rows + 1000) / max(df.count(), 1))
    highest = min(int(share * 2**64) - 2**63, 2**63 - 1)
    return df.where(order <= F.lit(highest).cast("bigint")).orderBy(order, key).limit(rows)
